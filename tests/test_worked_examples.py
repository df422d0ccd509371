"""Hand-computed test cases for ties, nulls and boundaries in the billing and subscriber reports."""

from datetime import date

import pytest

from simledger.plans import billing, estimates, history, predictions, subscribers
from tests.stages import DAY, day, make_event, make_install, make_plan, rate

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def run(spark, make_stage):
    """Return a function that runs a job and collects its rows in sorted order.

    By default, profile 1 is installed on SIM 1, which is on bundle 1 from January 1.
    """

    def run_job(job, options=None, **feeds):
        default_feeds = {
            "profile_installation": [make_install()],
            "sim_card_plan_history": [make_plan()],
        }
        result = job(
            spark, make_stage(**default_feeds | feeds), **options or {}
        ).collect()
        return sorted(map(tuple, result), key=lambda row: [(v is None, v) for v in row])

    return run_job


def test_reconciliation_reports_cost_after_each_correction(run):
    assert run(
        billing.cost_reconciliation,
        usage_events=[make_event(day(10))] * 2,
        profile_installation=[make_install(), make_install(until=10)],
        sim_card_plan_history=[make_plan(1, 1, 10), make_plan(1, 10, 20)],
        rate_card=[
            rate(1, 1.0, prio_nbr=1),
            rate(1, 2.0, until=10),
            rate(1, 4.0, until=9),
        ],
    ) == [
        (1, "EUR", 24, 56.0),
        (2, "EUR", 12, 28.0),
        (3, "EUR", 6, 14.0),
        (4, "EUR", 3, 7.0),
        (5, "EUR", 2, 3.0),
        (6, "EUR", 1, 1.0),
    ]


def test_breakdown_keeps_earliest_loaded_duplicate_and_groups_tech_case_sensitively(
    run,
):
    duplicates = [
        make_event(tech=t, ld_dttm=day(n))
        for t, n in (("4g", None), ("3G", 11), ("2g", 12))
    ]
    assert run(
        billing.corrected_cost_breakdown,
        usage_events=[*duplicates, make_event(mb=2.0, tech="3g"), make_event(mb=None)],
        rate_card=[
            rate(price=0.5, tech_cd="3g", prio_nbr=9),
            rate(price=0.25, curr_cd=None),
        ]
        * 2,
    ) == [
        ("EUR", "3G", 1, 1.0, 0.5),
        ("EUR", "3g", 1, 2.0, 1.0),
        (None, None, 1, None, None),
    ]


def test_unbilled_usage_reports_first_matching_reason(run):
    dated_events = [make_event(day(n), mb=float(n)) for n in (10, 11, 20, 32)]
    assert run(
        billing.unbilled_usage,
        usage_events=[
            *dated_events,
            make_event(None, pid=None),
            make_event(pid=None),
            make_event(mb=None),
            dated_events[0],
        ],
        profile_installation=[make_install(until=32), make_install(sim=None)],
        sim_card_plan_history=[make_plan(until=20), make_plan(bundle=None)],
        rate_card=[rate(until=10)],
    ) == [
        (JANUARY, "billed", 1, 10.0),
        (JANUARY, "no_amount", 1, None),
        (JANUARY, "no_plan", 1, 20.0),
        (JANUARY, "no_rate", 1, 11.0),
        (JANUARY, "null_pid", 1, 1.0),
        (FEBRUARY, "no_installation", 1, 32.0),
        (None, "null_time", 1, 1.0),
    ]


def test_null_priorities_tie_and_null_price_counts_as_distinct(run):
    actual = run(
        billing.ambiguous_prices,
        usage_events=[make_event(day(10))] * 2 + [make_event(day(20))],
        sim_card_plan_history=[make_plan(1), make_plan(2)],
        rate_card=[
            rate(1, 0.5),
            rate(2, 0.5),
            rate(2, None),
            rate(1, 9.0, since=20, prio_nbr=7),
        ],
    )
    assert [row[4:] for row in actual] == [(None, 2, 2, 0.5, 0.5)] * 2


RATE_REVISION_FEEDS = {
    "usage_events": [make_event(day(n), mb=2.0) for n in (1, 2, 3, 4, 4, 32)],
    "rate_card": [rate(price=1.0, until=4)],
    "rate_card_revision": [
        rate(price=1.0, until=1),
        rate(price=1.0, since=2, until=2, curr_cd="USD"),
        rate(price=0.5, since=3, until=3),
        rate(price=0.0, since=32),
    ],
}


def test_rerating_lists_changed_removed_and_added_charges(run):
    assert [
        row[3:] for row in run(billing.rerate_revised_card, **RATE_REVISION_FEEDS)
    ] == [
        (1.0, "EUR", 2.0, 1.0, "USD", 2.0),
        (1.0, "EUR", 2.0, 0.5, "EUR", 1.0),
        (1.0, "EUR", 2.0, None, None, None),
        (None, None, None, 0.0, "EUR", 0.0),
    ]


def test_adjustments_net_per_currency_and_omit_zero_amounts(run):
    assert run(billing.bill_adjustments, **RATE_REVISION_FEEDS) == [
        ("1", JANUARY, "EUR", "credit", 3, 6.0, 1.0, -5.0),
        ("1", JANUARY, "USD", "debit", 1, 0.0, 2.0, 2.0),
    ]


def test_currency_conversion_uses_latest_valid_quote_as_of_charge_date(run):
    def make_quote(quoted_at, value, updated_at=None):
        return {
            "curr_cd": "Usd",
            "quote_dttm": quoted_at,
            "eur_per_unit": value,
            "upd_dttm": updated_at,
        }

    tied_quotes = [
        make_quote(day(10) + DAY - 1, value, day(10)) for value in (0.75, 0.5)
    ]
    assert run(
        billing.cost_in_one_currency,
        usage_events=[make_event(day(n)) for n in (9, 10, 31, 32)],
        rate_card=[
            rate(1, 2.0, until=31, curr_cd="usd"),
            rate(1, 3.0, since=32, curr_cd="eur"),
        ],
        exchange_rates=[
            *tied_quotes,
            make_quote(day(10), 0.25),
            make_quote(day(20), 0.0),
        ],
    ) == [(JANUARY, "USD", 3, 1, 6.0, 2.0, 5.0), (FEBRUARY, "EUR", 1, 0, 3.0, 3.0, 5.0)]


def test_cheapest_bundle_must_price_the_whole_month_in_one_currency(run):
    eligible_rates = [rate(10, 1.0), rate(9, 1.0 + 1e-12), rate(8, 2.0)]
    ineligible_rates = [rate(1, 0.1, until=10), rate(2, None), rate(3, 0.1, until=10)]
    assert run(
        billing.cheapest_bundle,
        usage_events=[
            make_event(day(10)),
            make_event(day(11)),
            make_event(day(11)),
            make_event(mb=-5.0),
        ],
        rate_card=[
            *eligible_rates,
            *ineligible_rates,
            rate(3, 0.1, since=11, curr_cd="USD"),
        ],
    ) == [("1", JANUARY, "EUR", 3, 9, 3.0)]


def test_group_id_is_lexicographic_min_and_profile_ids_do_not_collide_with_sim_ids(run):
    links = [(1, 9), (1, 10), (1, 10), (2, 10), (9, 1), (None, 5), (1, None)]
    assert run(
        subscribers.sim_profile_groups,
        profile_installation=[make_install(pid, sim) for pid, sim in links],
        usage_events=[make_event(sid=9), make_event(sid=9), make_event(sid=1, mb=None)],
    ) == [
        ("1", "1", 1, 1, 0),
        ("10", "10", 2, 2, 2),
        ("5", "5", 1, 0, 0),
        ("9", "10", 2, 2, 2),
    ]


def test_sims_are_counted_once_per_bundle_as_of_midnight(run):
    intraday_plan = make_plan(2, until=2) | {"eff_dttm": day(1) + 1000}
    actual = run(
        history.daily_sims_by_bundle,
        {"first": JANUARY, "last": date(2024, 1, 2)},
        sim_card_plan_history=[
            make_plan(1, 1, 2),
            make_plan(1, 1, 2),
            make_plan(1, 0, 1, sim=2),
            intraday_plan,
        ],
    )
    assert [row[1:] for row in actual] == [
        (1, 1, 1, 1),
        (2, 0, 0, 0),
        (1, 0, 0, 1),
        (2, 0, 0, 0),
    ]


def test_rate_card_gaps_use_only_wildcard_rates_with_inclusive_end_dates(run):
    rates = [
        rate(until=5),
        rate(since=6, until=9),
        rate(since=12, until=31),
        rate(cc1="01"),
    ]
    assert run(billing.rate_card_gaps, rate_card=rates) == [
        (1, date(2024, 1, 10), date(2024, 1, 11), 1),
        (1, FEBRUARY, None, 1),
    ]


def test_unused_rate_is_listed_without_charges(run):
    rates = [rate(price=2.0, prio_nbr=1)] * 2 + [rate(price=1.0), rate(bundle=None)]
    assert run(
        billing.rate_utilisation, usage_events=[make_event()] * 2, rate_card=rates
    ) == [
        (1, 1, 2.0, "EUR", 2, 1, 1.0, 2.0),
        (1, None, 1.0, "EUR", 1, 0, None, None),
    ]


def test_inactivity_model_trains_on_all_prior_months(run):
    active_sim_events = [make_event(day(30 * month + 15)) for month in range(7)]
    churned_sim_events = [make_event(day(15), sid=sid) for sid in range(2, 40)]

    def predict_risk(**options):
        options["month"], events = (
            date(2024, 6, 1),
            active_sim_events + churned_sim_events,
        )
        return run(predictions.predict_silent_sims, options, usage_events=events)

    assert predict_risk()[0][-1] > 10 * predict_risk(learn_from=FEBRUARY)[0][-1]


def test_approx_heavy_sims_rejects_share_below_sketch_minimum(run):
    with pytest.raises(ValueError, match="from 0.0002"):
        run(estimates.approx_heavy_sims, {"share": 0.0001})
