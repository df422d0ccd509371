"""Read the staging directory, where each feed is a Parquet file or a directory of Parquet files."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.model import EVENTS, PLANS, QUOTES, RATES, TABLES, TableSpec
from simledger.primitives.concurrency import parallel_map
from simledger.sources import deliveries, files
from simledger.sources.base import Source
from simledger.sources.conform import conform, filter_raw_between, select_fields

EXPECTED_FILES = tuple(f"{spec.name}.parquet" for spec in TABLES)

# Feeds that only some jobs read.
PLAN_UPDATES = "sim_card_plan_updates"
REVISED_RATES = "rate_card_revision"
NEXT_EVENTS = "usage_events_next"
TEXT_EVENTS = "usage_events_text"


class Stage(Source):
    """Reader for staged feeds, raw or conformed. No rows are dropped on read."""

    def path(self, feed: str) -> str:
        return f"{self.folder}/{feed}.parquet"

    def raw(self, feed: str) -> DataFrame:
        """Read a feed as delivered, with its source schema."""
        return deliveries.read_raw(self.spark, self.path(feed))

    def raw_tables(self) -> dict[str, DataFrame]:
        names = [spec.name for spec in TABLES]
        return dict(zip(names, parallel_map(self.spark, self.raw, names)))

    def conformed(self, spec: TableSpec) -> DataFrame:
        return conform(self.raw(spec.name), spec)

    def events_between(self, start: datetime, end: datetime) -> DataFrame:
        return conform(
            filter_raw_between(self.raw(EVENTS.name), "evt_dttm", start, end), EVENTS
        )

    def event_parts(self) -> dict[str, deliveries.DeliveredFile]:
        return {
            f.version: f
            for f in deliveries.list_files(self.spark, self.path(EVENTS.name))
        }

    def events_in(self, parts: Sequence[deliveries.DeliveredFile]) -> DataFrame:
        return deliveries.read_conformed(self.spark, parts, EVENTS)

    def quotes(self) -> DataFrame:
        return self.conformed(QUOTES)

    def plan_updates(self) -> DataFrame:
        return conform(self.raw(PLAN_UPDATES), PLANS)

    def revised_rates(self) -> DataFrame:
        return conform(self.raw(REVISED_RATES), RATES)

    def text_events(self) -> DataFrame:
        """Read the reseller usage feed, in which every column is a string."""
        return select_fields(self.raw(TEXT_EVENTS), EVENTS.delivered_columns)

    def listing(self, expected_names: Iterable[str] = EXPECTED_FILES) -> DataFrame:
        """Report whether each expected feed has data, its size in bytes and last modified time."""
        expected_names = list(expected_names)
        files_df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(expected_names)).alias("name"),
            F.lit(0).cast("long").alias("length"),
            F.lit(None).cast("long").alias("modified_us"),
        )
        for name in set(expected_names).intersection(
            files.list_names(self.spark, self.folder)
        ):
            files_df = files_df.unionByName(self._data_files(name))
        return files_df.groupBy("name").agg(
            (F.sum("length") > 0).alias("present"),
            F.sum("length").alias("size_bytes"),
            clock.to_timestamp(F.max("modified_us")).alias("modified"),
        )

    def require_inputs(self) -> None:
        """Raise ``FileNotFoundError`` if any of the four required feeds is missing."""
        missing = sorted(
            row.name for row in self.listing().filter("not present").collect()
        )
        if missing:
            raise FileNotFoundError(f"missing from {self.folder}: {', '.join(missing)}")

    def _data_files(self, name: str) -> DataFrame:
        """Return a feed's file metadata. ``content`` is not selected, so no files are opened."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return (
            reader.load(files.literal_path(f"{self.folder}/{name}"))
            .filter((F.col("length") > 0) & ~F.col("path").rlike("/[._][^/]*$"))
            .select(
                F.lit(name).alias("name"),
                "length",
                F.unix_micros("modificationTime").alias("modified_us"),
            )
        )
