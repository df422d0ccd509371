"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files before writing the new ones, and a retried append
duplicates rows. Here each write goes to a new folder and is committed by publishing a small JSON
manifest that lists the table's current folders:

    usage_events/_versions/00000002.json
    usage_events/write=00000002-1f0c9a7e/part-....parquet

A failure at any point therefore leaves either the old or the new version, and job metadata (files
loaded, last batch) is committed atomically with the data. Concurrent writers are not supported.

After a commit, superseded folders are moved under ``_replaced``, which Parquet readers ignore. Any
Parquet reader can therefore read the table's folder directly, although for an upserted table it
will also see the older rows for each key.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from simledger.sources import files

_WRITE = "write"
_REPLACED = "_replaced"

# Once a table has this many folders, an upsert compacts it instead of adding another.
MAX_UPSERT_FOLDERS = 16


@dataclass(frozen=True)
class TableVersion:
    """Snapshot of a table's metadata after a write."""

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    rows_per_file: int = 0
    # Set when later folders may contain newer rows for the same key.
    upsert_key: Sequence[str] = ()
    # Names of the inputs ingested by this write, and the version that last replaced the table.
    inputs: Sequence[str] = ()
    replaced_in: int = 1
    properties: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table.

    Extra keyword arguments to the write methods are stored as table properties. Aggregate
    expressions, such as ``F.count("*")``, are evaluated over the rows written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> TableVersion:
        names = files.list_names(self.spark, f"{self.path}/_versions")
        numbers = [
            int(name.removesuffix(".json")) for name in names if name[0].isdigit()
        ]
        return self._version(max(numbers)) if numbers else TableVersion()

    def exists(self) -> bool:
        return self.current().number > 0

    def properties(self) -> dict:
        return self.current().properties

    def inputs(self) -> set[str]:
        """Return all inputs ingested since the table was last replaced."""
        version = self.current()
        numbers = range(version.replaced_in, version.number + 1)
        return {name for number in numbers for name in self._version(number).inputs}

    def paths(self) -> list[str]:
        """Return the paths of the current data folders, for use by external readers."""
        return [f"{self.path}/{folder}" for folder in self.current().folders]

    def partition_paths(self) -> dict[str, str]:
        """Map partition names like 'month=2024-01-01' to their paths in an overwritten table."""
        partitions = self._partitions(self.current())
        return {
            folder.partition("/")[2]: f"{self.path}/{folder}" for folder in partitions
        }

    def unused_folders(self) -> list[str]:
        """List folders orphaned by earlier or failed writes, for a retention policy to delete."""
        used = {folder.partition("/")[0] for folder in self.current().folders}
        names = set(files.list_names(self.spark, self.path)) - used
        return [
            f"{self.path}/{n}"
            for n in sorted(names)
            if n.startswith((_WRITE, _REPLACED))
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read all or some of the current folders. The result is valid until they are replaced."""
        version = self.current()
        return self._read(
            version if folders is None else replace(version, folders=folders)
        )

    def create(self, schema: StructType, **properties) -> None:
        """Create an empty table, replacing any existing one."""
        number = self.current().number + 1
        self._publish(
            TableVersion(
                number, schema.jsonValue(), replaced_in=number, properties=properties
            )
        )

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
        inputs: Sequence[str] = (),
        **properties,
    ) -> None:
        """Create or replace the table with ``df``, which may itself read from the table."""
        number = self.current().number
        empty_version = TableVersion(
            number,
            partition_by=partition_by,
            rows_per_file=rows_per_file,
            replaced_in=number + 1,
        )
        self._publish(self._write(empty_version, df, properties, inputs))

    def append(self, df: DataFrame, inputs: Sequence[str] = (), **properties) -> None:
        """Append rows, creating the table if it doesn't exist."""
        self._publish(self._write(self.current(), df, properties, inputs))

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        inputs: Sequence[str] = (),
        **properties,
    ) -> None:
        """Insert or replace rows by ``key``, which must be unique in ``df``.

        Uses merge-on-read: only changed rows are written, and reads select the latest row per key.
        """
        version = self._write(
            replace(self.current(), upsert_key=key), df, properties, inputs
        )
        if len(version.folders) > MAX_UPSERT_FOLDERS:
            empty_version = replace(version, number=version.number - 1, folders=())
            version = self._write(empty_version, self._read(version), {}, inputs)
        self._publish(version)

    def overwrite_partitions(
        self, df: DataFrame, column: str, values: Iterable
    ) -> None:
        """Overwrite only the given date or numeric partitions, clearing any absent from ``df``."""
        values = list(values)
        replaced = {f"{column}={value}" for value in values}
        version = self.current()
        if version.folders and list(version.partition_by) != [column]:
            raise ValueError(f"{self.path} is not partitioned by {column}")
        retained = [
            p for p in self._partitions(version) if p.partition("/")[2] not in replaced
        ]
        base = replace(version, folders=retained, partition_by=[column])
        self._publish(self._write(base, df.filter(F.col(column).isin(values)), {}))

    def _partitions(self, version: TableVersion) -> Iterator[str]:
        for folder in version.folders:
            if "/" in folder:
                yield folder
            else:
                names = files.list_names(self.spark, f"{self.path}/{folder}")
                yield from (f"{folder}/{name}" for name in names if "=" in name)

    def _read(self, version: TableVersion) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        df = (
            self.spark.read.schema(
                StructType([*schema, StructField(_WRITE, StringType())])
            )
            .option("basePath", self.path)
            .parquet(
                *(files.literal_path(f"{self.path}/{name}") for name in version.folders)
            )
        )
        if version.upsert_key and len(version.folders) > 1:
            value_columns = [
                name for name in schema.names if name not in version.upsert_key
            ]
            latest_values = F.max_by(F.struct(*value_columns), _WRITE).alias("newest")
            df = (
                df.groupBy(*version.upsert_key)
                .agg(latest_values)
                .select("*", "newest.*")
            )
        return df.select(*schema.names)

    def _write(
        self,
        base: TableVersion,
        df: DataFrame,
        properties: dict,
        inputs: Sequence[str] = (),
    ) -> TableVersion:
        """Write ``df`` to a new folder and return an uncommitted version that includes it."""
        schema = StructType.fromJson(base.schema) if base.schema else df.schema
        if dict(df.dtypes) != {f.name: f.dataType.simpleString() for f in schema}:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.dtypes}"
            )
        number = base.number + 1
        folder = f"{_WRITE}={number:08d}-{uuid4().hex[:8]}"
        metric_exprs = [
            v.alias(k) for k, v in properties.items() if isinstance(v, Column)
        ]
        # Observing a partitioned write makes Spark re-sort it, so read it back for metrics instead.
        observation = Observation() if metric_exprs and not base.partition_by else None
        df = df.select(*schema.names)
        if observation:
            df = df.observe(observation, *metric_exprs)
        writer = df.write.partitionBy(*base.partition_by)
        if base.rows_per_file:
            writer = writer.option("maxRecordsPerFile", base.rows_per_file)
        writer.parquet(f"{self.path}/{folder}")

        new_version = replace(
            base, number=number, schema=schema.jsonValue(), folders=[folder]
        )
        if metric_exprs:
            observed = observation and observation.get
            metrics = (
                observed or self._read(new_version).agg(*metric_exprs).first().asDict()
            )
            properties = properties | metrics
        return replace(
            new_version,
            folders=[*base.folders, folder],
            inputs=inputs,
            properties=base.properties | properties,
        )

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"

    def _version(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_path(number)))
        )

    def _publish(self, version: TableVersion) -> None:
        manifest = json.dumps(asdict(version))
        files.publish_text(self.spark, self._version_path(version.number), manifest)
        self._set_aside("", version)

    def _set_aside(self, parent: str, version: TableVersion) -> None:
        """Archive the data folders under ``parent`` that ``version`` does not reference."""
        referenced = set(version.folders)
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        for name in files.list_names(self.spark, f"{self.path}/{parent}"):
            folder = parent + name
            if folder in partially_referenced:
                self._set_aside(f"{folder}/", version)
            elif (
                folder.startswith(f"{_WRITE}=")
                and "=" in name
                and folder not in referenced
            ):
                archive_path = f"{self.path}/{_REPLACED}/{version.number:08d}/{folder}"
                files.move(self.spark, f"{self.path}/{folder}", archive_path)
