"""Helpers for building small staged datasets. All rows are synthetic test data."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from simledger.functions.clock import python_time_to_micros
from simledger.model import EVENTS, INSTALLS, PLANS, QUOTES, RATES

SECOND = 10**9
HOUR = 3600 * SECOND
DAY = 24 * HOUR

FEED_SCHEMAS = {
    "usage_events": to_arrow_schema(EVENTS.raw_schema),
    "profile_installation": to_arrow_schema(INSTALLS.raw_schema),
    "sim_card_plan_history": to_arrow_schema(PLANS.raw_schema),
    "sim_card_plan_updates": to_arrow_schema(PLANS.raw_schema),
    "rate_card": to_arrow_schema(RATES.raw_schema),
    "rate_card_revision": to_arrow_schema(RATES.raw_schema),
    "usage_events_next": to_arrow_schema(EVENTS.raw_schema),
    "exchange_rates": to_arrow_schema(QUOTES.raw_schema),
    "usage_events_text": pa.schema(
        [(name, pa.string()) for name in EVENTS.delivered_columns]
    ),
}


def day(day_of_year: int | None) -> int | None:
    """Return midnight on the given day of 2024 in epoch nanoseconds. Day 1 is January 1."""
    return (
        None
        if day_of_year is None
        else python_time_to_micros(datetime(2023, 12, 31)) * 1000 + day_of_year * DAY
    )


def make_event(
    timestamp_ns: int | None = day(10), mb: float | None = 1.0, sid=1, pid=1, **fields
) -> dict:
    return {"sid": sid, "pid": pid, "evt_dttm": timestamp_ns, "mb": mb, **fields}


def make_install(pid=1, sim=1, since: int | None = 1, until: int | None = None) -> dict:
    return {"pid": pid, "asset_id": sim, "beg_dttm": day(since), "end_dttm": day(until)}


def make_plan(
    bundle=1, since: int | None = 1, until: int | None = None, sim=1, **fields
) -> dict:
    validity = {"eff_dttm": day(since), "x_dttm": day(until)}
    return {"asset_id": sim, "bundle_id": bundle, **validity, **fields}


def rate(
    bundle=1, price=0.1, since: int | None = 1, until: int | None = None, **fields
) -> dict:
    validity = {"beg_dttm": day(since), "end_dttm": day(until)}
    return {
        "bundle_id": bundle,
        "rt_amt": price,
        "curr_cd": "EUR",
        **validity,
        **fields,
    }


def write_feed(path: Path, feed: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, FEED_SCHEMAS[feed]), path)


def write_stage(folder: Path, **rows_by_feed: list[dict]) -> str:
    """Write every feed to Parquet and return the stage path. Omitted feeds are written empty."""
    assert set(rows_by_feed) <= set(FEED_SCHEMAS)
    for feed in FEED_SCHEMAS:
        write_feed(folder / f"{feed}.parquet", feed, rows_by_feed.get(feed, []))
    return str(folder)


def generate_edge_case_feeds(
    seed: int, with_nan: bool = False
) -> dict[str, list[dict]]:
    """Generate random feeds from small sets of edge-case values to exercise ties and nulls."""
    rng = random.Random(seed)
    base_timestamps = [day(n) for n in (1, 20, 31, 32, 45, 60, 61, 62, 92, 100, 121)]
    offsets_ns = [0, 0, 0, -1, 999, 1000, SECOND, SECOND + 1000, 2 * SECOND]
    offsets_ns += [HOUR // 2, 3 * HOUR, DAY - 1]
    edge_case_timestamps = [
        None,
        None,
        0,
        -1,
        2**63 - 1,
        -(2**63),
        day(40) // SECOND,
        day(40) // 1000,
        10**17,
    ]

    def make_sampler(*values):
        return lambda: rng.choice(values)

    def sample_time():
        if rng.random() < 0.1:
            return rng.choice(edge_case_timestamps)
        return rng.choice(base_timestamps) + rng.choice(offsets_ns)

    def sample_end_time():
        return None if rng.random() < 0.2 else sample_time()

    def generate_rows(count, **samplers):
        rows = [
            {name: sampler() for name, sampler in samplers.items()}
            for _ in range(count)
        ]
        return [*rows, *rng.choices(rows, k=count // 5), dict.fromkeys(samplers)]

    ids = make_sampler(None, -3, *range(1, 13), *range(95, 105), 7, 7, 7, 7, 7, 7)
    bundles = make_sampler(None, 1, 2, 3, 10, 20)
    codes = make_sampler(None, None, "01", "1", "")
    techs = make_sampler(None, "2g", "3g", "3G", " 3g", "4g", "5G", "３Ｇ", "")
    names = make_sampler(None, "a", "A", "b", "", "é", "\U0001f4f6", "ｚ")
    usage_samplers = {
        "cc1": codes,
        "cc2": codes,
        "tech": techs,
        "apn_nm": names,
        "src_nm": names,
    }
    plan_samplers = {
        "asset_id": ids,
        "bundle_id": make_sampler(None, 1, 2, 3, 10, 20, 99),
        "eff_dttm": sample_time,
        "x_dttm": sample_end_time,
        "why_cd": names,
        "upd_dttm": make_sampler(None, day(1), day(2)),
    }
    rate_samplers = {
        "bundle_id": bundles,
        "cc1": make_sampler(None, None, None, "01", ""),
        "cc2": make_sampler(None, None, None, "1"),
        "tech_cd": make_sampler(None, None, None, "3G", "4g"),
        "beg_dttm": lambda: rng.choice([day(0), sample_time()]),
        "end_dttm": lambda: rng.choice([None, sample_time()]),
        "rt_amt": make_sampler(None, 0.0, 0.25, 0.5, 0.5, 3.0),
        "curr_cd": make_sampler(None, "EUR", "EUR", "eur", "USD"),
        "prio_nbr": make_sampler(None, -1, 1, 1, 2),
    }
    text_ids = make_sampler(
        None, "7", " 7", "007", "7.0", "7.", "-3", "-03", "0", "５", "7e0", "9" * 30, ""
    )
    text_times = make_sampler(
        *[str(day(9))] * 30, None, " +5 ", "-1", "", "5\n", "1e9", "5.0", "9" * 19
    )
    invalid_mb = ".", "1,5", "NaN", "1e999", "1d"
    text_mb = make_sampler(*["1.5"] * 30, None, ".5", "5.", "-1E-3", " 2 ", *invalid_mb)
    volumes = make_sampler(
        None, 0.0, -0.0, -2.5, 0.5, 0.5, 8.0, 700.0, float("nan") if with_nan else 0.25
    )

    def generate_usage_rows(count, keys, times, mb):
        return generate_rows(
            count,
            sid=keys,
            pid=keys,
            evt_dttm=times,
            mb=mb,
            ld_dttm=times,
            **usage_samplers,
        )

    return {
        "usage_events": generate_usage_rows(900, ids, sample_time, volumes),
        "profile_installation": generate_rows(
            45,
            pid=ids,
            asset_id=ids,
            beg_dttm=sample_time,
            end_dttm=sample_end_time,
            src_cd=names,
            crt_dttm=sample_time,
        ),
        "sim_card_plan_history": generate_rows(90, **plan_samplers),
        "sim_card_plan_updates": generate_rows(40, **plan_samplers),
        "rate_card": generate_rows(30, **rate_samplers),
        "rate_card_revision": generate_rows(30, **rate_samplers),
        "usage_events_text": [
            *generate_usage_rows(200, text_ids, text_times, text_mb),
            {"src_nm": "flawless", "mb": "1"},
        ],
        "usage_events_next": generate_usage_rows(300, ids, sample_time, volumes),
        "exchange_rates": generate_rows(
            60,
            curr_cd=make_sampler(None, "USD", "usd", " USD", "EUR"),
            quote_dttm=sample_time,
            eur_per_unit=make_sampler(
                None, 0.0, -1.0, 0.5, 0.75, 2.0, float("inf"), float("nan")
            ),
            upd_dttm=make_sampler(None, day(1), day(2)),
        ),
    }
