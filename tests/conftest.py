import os
from itertools import count
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from simledger.primitives.slices import LONG_HISTORY_SETTING
from simledger.session import build_session
from simledger.sources.warehouse import Warehouse
from tests.stages import generate_edge_case_feeds, write_stage

pytest.register_assert_rewrite("tests.compare")

# Each example is a whole table and costs several Spark jobs, which makes shrinking too slow.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            # Limit UI history so that thousands of completed jobs don't fill the heap.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedStages": "50",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def scaled_out(spark):
    """Return a session that forces large-table code paths: shuffle joins and sliced histories."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set(LONG_HISTORY_SETTING, "2")
    return session


@pytest.fixture(scope="session")
def sample_stage():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled_stage(tmp_path_factory):
    return write_stage(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_feeds(seed=2)
    )


@pytest.fixture(scope="session")
def tangled_stage_with_nan(tmp_path_factory):
    return write_stage(
        tmp_path_factory.mktemp("nan"),
        **generate_edge_case_feeds(seed=3, with_nan=True),
    )


@pytest.fixture(scope="session")
def empty_stage(tmp_path_factory):
    return write_stage(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_stage(tmp_path):
    """Return a factory that writes a new stage from lists of rows keyed by feed name."""
    stage_ids = count()
    return lambda **rows_by_feed: write_stage(
        tmp_path / f"stage{next(stage_ids)}", **rows_by_feed
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
