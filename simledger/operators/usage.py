"""Usage totals, rankings and sessions. Events are not deduplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.usage import (
    LEGACY_TECHS,
    TECHS,
    lowercase_tech,
    usage_aggregates,
)
from simledger.primitives.lookup import join_on
from simledger.primitives.ordering import sessionize_spans, top_k
from simledger.primitives.rows import all_not_null


def usage_ranking_order(total_col: str = "total_mb") -> list[Column]:
    """Return the sort order for all SIM rankings. SIMs with only null volumes must rank last."""
    return [F.desc_nulls_last(total_col), F.asc_nulls_last("sid")]


def usage_by_sim(events: DataFrame) -> DataFrame:
    """Sum megabytes per reporting SIM. Rows with a null ``sid`` form their own group."""
    return events.groupBy("sid").agg(F.sum("mb").alias("total_mb"))


def top_sims(events: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` SIMs by usage. Ties never add extra rows."""
    return usage_by_sim(events).orderBy(*usage_ranking_order()).limit(k)


def filter_tech(events: DataFrame, tech: str) -> DataFrame:
    """Filter events by technology, case-insensitively."""
    return events.filter(lowercase_tech() == tech.lower())


def count_tech_events(events: DataFrame, tech: str) -> DataFrame:
    """Count a technology's events, returning one row with a column like ``total_3g_events``."""
    return filter_tech(events, tech).agg(
        F.count("*").alias(f"total_{tech.lower()}_events")
    )


def build_usage_cube(events: DataFrame) -> DataFrame:
    """Build a cube of event counts, volume and distinct SIMs over month, technology and ``cc1``.

    ``level`` is the grouping ID, adding 4, 2 and 1 respectively for each rolled-up dimension.
    Events are pre-aggregated per SIM, so the cube's eightfold expansion applies to those totals
    rather than to raw events.
    """
    per_sim = events.groupBy(
        clock.utc_month("evt_us").alias("month"),
        lowercase_tech().alias("tech"),
        "cc1",
        "sid",
    ).agg(*usage_aggregates())
    cube = per_sim.cube("month", "tech", "cc1").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("event_count").alias("event_count"),
        F.sum("total_mb").alias("total_mb"),
        F.count_distinct("sid").alias("sims"),
    )
    return cube.select(
        "level", "month", "tech", "cc1", "event_count", "total_mb", "sims"
    )


def top_sims_by_month(events: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` SIMs per month and technology, with their share of positive volume."""
    group_keys = ["month", "tech"]
    per_sim = (
        events.filter(all_not_null("sid", "evt_us") & (F.col("mb") > 0))
        .groupBy(
            clock.utc_month("evt_us").alias("month"),
            lowercase_tech().alias("tech"),
            "sid",
        )
        .agg(F.sum("mb").alias("total_mb"))
    )
    group_totals = per_sim.groupBy(*group_keys).agg(F.sum("total_mb").alias("group_mb"))
    ranked_sims = top_k(per_sim, group_keys, usage_ranking_order(), k, "usage_rank")
    return join_on(ranked_sims, group_totals, group_keys, nulls_match=True).selectExpr(
        *group_keys, "usage_rank", "sid", "total_mb", "total_mb / group_mb as share"
    )


def usage_sessions(events: DataFrame, session_gap: timedelta) -> DataFrame:
    """Group each SIM's events into sessions, splitting on gaps longer than ``session_gap``.

    Events in the same time bucket of that length always share a session, so they are pre-aggregated
    before sorting. Even for a skewed SIM, the rows sorted are bounded by the time range covered.
    """
    gap_micros = clock.python_time_to_micros(session_gap)
    spans = (
        events.filter(all_not_null("sid", "evt_us"))
        .groupBy(
            "sid",
            clock.floor_div("evt_us", gap_micros + 1),
            lowercase_tech().alias("tech"),
        )
        .agg(
            F.min("evt_us").alias("first"),
            F.max("evt_us").alias("last"),
            *usage_aggregates(),
        )
    )
    sessions = (
        sessionize_spans(spans, ["sid"], gap_micros)
        .groupBy("sid", F.col("burst_start").alias("session_start"))
        .agg(
            clock.to_timestamp(F.max("last")).alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("total_mb").alias("total_mb"),
            F.count_distinct("tech").alias("techs"),
        )
    )
    return sessions.withColumn("session_start", clock.to_timestamp("session_start"))


def find_legacy_tech_sims(events: DataFrame) -> DataFrame:
    """Find SIMs seen on 2G or 3G but never on 4G or 5G. Unknown technologies are ignored."""
    tech = F.col("tech")
    return (
        events.withColumn("tech", lowercase_tech())
        .filter(all_not_null("sid") & tech.isin(*TECHS))
        .groupBy("sid")
        .agg(
            *(
                F.count_if(tech == name).alias(f"events_{name}")
                for name in LEGACY_TECHS
            ),
            F.sum("mb").alias("total_mb"),
            clock.to_timestamp(F.max("evt_us")).alias("last_seen"),
            F.every(tech.isin(*LEGACY_TECHS)).alias("only_legacy"),
        )
        .filter("only_legacy")
        .drop("only_legacy")
    )
