"""Schemas, source field mappings and declared keys of the four tables.

    usage_events -pid-> profile_installation -sim-> sim_card_plan_history -bundle_id-> rate_card

Keys are declared and audited but not enforced, so no job assumes that a key is unique.
"""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class FieldKind(Enum):
    """A column's logical type, which determines how its raw field is converted."""

    ID = auto()
    TEXT = auto()
    INTEGER = auto()
    REAL = auto()
    TIMESTAMP = auto()
    DATE = auto()


SPARK_TYPES = {
    FieldKind.ID: StringType(),
    FieldKind.TEXT: StringType(),
    FieldKind.INTEGER: LongType(),
    FieldKind.REAL: DoubleType(),
    FieldKind.TIMESTAMP: TimestampNTZType(),
    FieldKind.DATE: DateType(),
}

# Feeds normally deliver ids as integers, and timestamps and dates as epoch nanoseconds.
RAW_TYPES = SPARK_TYPES | dict.fromkeys(
    (FieldKind.ID, FieldKind.TIMESTAMP, FieldKind.DATE), LongType()
)


@dataclass(frozen=True)
class Field:
    """A table column. Generated columns have no raw field and are populated at load time."""

    name: str
    kind: FieldKind
    renamed_from: str | None = None
    required: bool = False
    generated: bool = False

    @property
    def raw_name(self) -> str:
        return self.renamed_from or self.name


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` to the primary key of ``parent``."""

    name: str
    column: str
    parent: "TableSpec"


@dataclass(frozen=True)
class TableSpec:
    """The definition of a typed table and its source feed of the same name."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(f.name, SPARK_TYPES[f.kind], not f.required)
                for f in self.fields
            ]
        )

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [StructField(f.raw_name, RAW_TYPES[f.kind]) for f in self.delivered]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def delivered(self) -> list[Field]:
        """The fields that come from the source feed."""
        return [field for field in self.fields if not field.generated]

    @property
    def delivered_columns(self) -> list[str]:
        return [field.name for field in self.delivered]

    @property
    def required_from_feed(self) -> list[str]:
        return [field.name for field in self.delivered if field.required]

    @property
    def constraints(self) -> dict:
        """The declared constraints as stored in the table properties."""
        return {
            "primary_key": self.primary_key,
            "foreign_keys": {
                key.name: f"{key.column} -> {key.parent.name}.{key.parent.primary_key}"
                for key in self.foreign_keys
            },
            "required": [field.name for field in self.fields if field.required],
        }


RATES = TableSpec(
    "rate_card",
    (
        Field("bundle_id", FieldKind.INTEGER, required=True),
        Field("cc1", FieldKind.TEXT),
        Field("cc2", FieldKind.TEXT),
        Field("tech_cd", FieldKind.TEXT),
        Field("beg_dttm", FieldKind.DATE),
        Field("end_dttm", FieldKind.DATE),
        Field("rt_amt", FieldKind.REAL),
        Field("curr_cd", FieldKind.TEXT),
        Field("prio_nbr", FieldKind.INTEGER),
        Field("crtd_dttm", FieldKind.TIMESTAMP, generated=True),
        Field("upd_dttm", FieldKind.TIMESTAMP, generated=True),
    ),
    primary_key="bundle_id",
)

PLANS = TableSpec(
    "sim_card_plan_history",
    (
        Field("asset_id", FieldKind.ID, required=True),
        Field("bundle_id", FieldKind.INTEGER, required=True),
        Field("eff_dttm", FieldKind.TIMESTAMP),
        Field("x_dttm", FieldKind.TIMESTAMP),
        Field("why_cd", FieldKind.TEXT),
        Field("upd_dttm", FieldKind.TIMESTAMP),
        Field("crtd_dttm", FieldKind.TIMESTAMP, generated=True),
    ),
    primary_key="asset_id",
    foreign_keys=(ForeignKey("fk_sim_rate_card", "bundle_id", RATES),),
)

INSTALLS = TableSpec(
    "profile_installation",
    (
        Field("profile", FieldKind.ID, renamed_from="pid", required=True),
        Field("sim", FieldKind.ID, renamed_from="asset_id"),
        Field("start_ts", FieldKind.TIMESTAMP, renamed_from="beg_dttm"),
        Field("end_ts", FieldKind.TIMESTAMP, renamed_from="end_dttm"),
        Field("src", FieldKind.TEXT, renamed_from="src_cd"),
        Field("crtd_dttm", FieldKind.TIMESTAMP, renamed_from="crt_dttm"),
        Field("upd_dttm", FieldKind.TIMESTAMP, generated=True),
    ),
    primary_key="profile",
    foreign_keys=(ForeignKey("fk_profile_sim", "sim", PLANS),),
)

EVENTS = TableSpec(
    "usage_events",
    (
        Field("event_id", FieldKind.INTEGER, required=True, generated=True),
        Field("sid", FieldKind.ID),
        Field("pid", FieldKind.ID),
        Field("evt_dttm", FieldKind.TIMESTAMP),
        Field("mb", FieldKind.REAL),
        Field("cc1", FieldKind.TEXT),
        Field("cc2", FieldKind.TEXT),
        Field("tech", FieldKind.TEXT),
        Field("apn_nm", FieldKind.TEXT),
        Field("src_nm", FieldKind.TEXT),
        Field("ld_dttm", FieldKind.TIMESTAMP),
        Field("crtd_dttm", FieldKind.TIMESTAMP, generated=True),
        Field("upd_dttm", FieldKind.TIMESTAMP, generated=True),
    ),
    primary_key="event_id",
    foreign_keys=(ForeignKey("fk_ue_profile", "pid", INSTALLS),),
)

TABLES = (RATES, PLANS, INSTALLS, EVENTS)

# Daily exchange rates in euros per currency unit. This feed is read but not loaded into a table.
QUOTES = TableSpec(
    "exchange_rates",
    (
        Field("curr_cd", FieldKind.TEXT),
        Field("quote_dttm", FieldKind.DATE),
        Field("eur_per_unit", FieldKind.REAL),
        Field("upd_dttm", FieldKind.TIMESTAMP),
    ),
    primary_key="curr_cd",
)

# The partition column added to the fact table when it is clustered for lookups.
EVENT_DATE = "event_date"


@dataclass(frozen=True)
class Feeds:
    """The four tables as conformed DataFrames, read from a stage or from a warehouse."""

    rates: DataFrame
    plans: DataFrame
    installs: DataFrame
    events: DataFrame

    def of(self, spec: TableSpec) -> DataFrame:
        return (self.rates, self.plans, self.installs, self.events)[TABLES.index(spec)]
