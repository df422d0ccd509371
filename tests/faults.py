"""Fault injection for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from simledger.sources import files


@contextmanager
def stopped_before(table: str, version: int) -> Iterator[None]:
    """Inject a failure between a table version's write and commit; expect the block to raise."""
    original_publish = files.publish_text

    def publish_or_fail(spark, path: str, text: str) -> None:
        if (
            path.endswith(f"/{table}/_versions/{version:08d}.json")
            and "/inbox/" not in path
        ):
            raise OSError("simulated stop")
        original_publish(spark, path, text)

    with mock.patch.object(files, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield
