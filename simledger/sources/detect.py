"""Detect the source type, so reports can read either staged feeds or warehouse tables."""

from pyspark.sql import SparkSession

from simledger.model import TABLES
from simledger.sources import files
from simledger.sources.base import Source
from simledger.sources.stage import EXPECTED_FILES, Stage
from simledger.sources.warehouse import Warehouse


def open_source(spark: SparkSession, folder: str) -> Source:
    """Open ``folder`` as a warehouse if it has typed tables and no feeds, otherwise as a stage."""
    names = set(files.list_names(spark, str(folder)))
    is_warehouse = names.isdisjoint(EXPECTED_FILES) and any(
        spec.name in names for spec in TABLES
    )
    return Warehouse(spark, folder) if is_warehouse else Stage(spark, folder)
