"""Warehouse storage: a folder of named tables, reports, rejects, models and stream checkpoints."""

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from simledger.functions import clock
from simledger.model import EVENT_DATE, EVENTS, TableSpec
from simledger.sources import files
from simledger.sources.base import Source
from simledger.sources.conform import with_micros_columns
from simledger.sources.scratch import scratch_path
from simledger.sources.table import Table


class Warehouse(Source):
    """A job's output location. Defaults to scratch space that lasts until the application exits."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder or scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.overwrite(df, partition_by)
        return table.read()

    def conformed(self, spec: TableSpec) -> DataFrame:
        return with_micros_columns(self.table(spec.name).read())

    def events_between(self, start: datetime, end: datetime) -> DataFrame:
        events = self.table(EVENTS.name).read()
        bounds = [
            clock.to_timestamp(F.lit(clock.python_time_to_micros(bound)))
            for bound in (start, end)
        ]
        if EVENT_DATE in events.columns:
            events = events.filter(F.col(EVENT_DATE).between(*map(F.to_date, bounds)))
        return with_micros_columns(events.filter(F.col("evt_dttm").between(*bounds)))

    def event_parts(self) -> dict[str, str]:
        return {folder: folder for folder in self.table(EVENTS.name).current().folders}

    def events_in(self, parts: Sequence[str]) -> DataFrame:
        return with_micros_columns(self.table(EVENTS.name).read(parts))

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted model, replacing the previous version only once it is fully written."""
        folder = uuid4().hex
        model.save(self.path(f"models/{name}/{folder}"))
        self.table(f"models/{name}").create(StructType(), folder=folder)

    def load_model(self, name: str) -> PipelineModel:
        folder = self.table(f"models/{name}").properties()["folder"]
        return PipelineModel.load(self.path(f"models/{name}/{folder}"))

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name and return the names."""
        names = [
            n
            for n in files.list_names(self.spark, self.folder)
            if self.table(n).exists()
        ]
        for name in names:
            self.table(name).read().createOrReplaceTempView(name)
        return names
