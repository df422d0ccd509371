"""Common interface for reading the four conformed tables from a stage or a warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from simledger.model import EVENTS, INSTALLS, PLANS, RATES, TABLES, Feeds, TableSpec
from simledger.primitives.concurrency import parallel_map


class Source(ABC):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def conformed(self, spec: TableSpec) -> DataFrame:
        """Read a table with the conformed schema that operators expect."""

    @abstractmethod
    def events_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the events in an inclusive time range, pruning data outside it from the scan."""

    @abstractmethod
    def event_parts(self) -> dict[str, Any]:
        """Return the stored event parts, keyed by an ID that changes whenever the part does."""

    @abstractmethod
    def events_in(self, parts: Sequence[Any]) -> DataFrame:
        """Read the events in a subset of ``event_parts``."""

    def events_on(self, start: date, end: date) -> DataFrame:
        """Read the events for the UTC dates from ``start`` to ``end``, inclusive."""
        return self.events_between(
            datetime.combine(start, time.min), datetime.combine(end, time.max)
        )

    def events(self) -> DataFrame:
        return self.conformed(EVENTS)

    def installs(self) -> DataFrame:
        return self.conformed(INSTALLS)

    def plans(self) -> DataFrame:
        return self.conformed(PLANS)

    def rates(self) -> DataFrame:
        return self.conformed(RATES)

    def feeds(self) -> Feeds:
        return Feeds(*parallel_map(self.spark, self.conformed, TABLES))
