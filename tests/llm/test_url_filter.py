import re
from itertools import product

import pytest

from simledger.llm.url_filter import UrlFilter
from tests.llm.corpora import (
    make_df,
    sort_nulls_last,
    lower,
    collect_sorted_tuples,
    with_clashing_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("Example.org", "/en/1", "block"),
    ("a.example.org", "/e", "allow"),
    ("both.net", None, "allow"),
    ("both.net", "", "block"),
    ("com", "/é/", "block"),
]
INVALID_RULES = [(None, "/", "block"), ("", "", "block"), ("net", "/", None)]
HOSTS = ["example.org", "A.EXAMPLE.org", "notexample.org", "example.org:80"]
HOSTS += ["org", "É.com", "both.net", ""]
PATHS = ["", "/", "/es", "/es/x?y#z", "/ES/", "/en/12"]
PATHS += ["?/es/", "#/es/", "/é/\n", "/?u=http://both.net"]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.org/es/",
    "://" + "x." * 20_000 + "example.org/es/" + "y" * 100_000,
]
PAGES = [*enumerate(URLS), (3, URLS[3]), (None, URLS[3])]


def compute_expected_result(page_id, url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (
            len(rule_host + (prefix or "")),
            len(rule_host),
            lower(rule_host) + (prefix or ""),
            verdict,
        )
        for rule_host, prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{lower(rule_host)}") and path.startswith(prefix or "")
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def create_pages_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "page_id long, url string"))


@pytest.mark.parametrize(
    ("session", "bits_per_rule"), [("spark", 16), ("scaled_out", 0.1)]
)
def test_verdicts_match_brute_force_despite_bloom_false_positives(
    request, session, bits_per_rule
):
    spark = request.getfixturevalue(session)
    unrelated_rules = [(f"site{i}.test", "/", "block") for i in range(500)]
    rules_df = make_df(spark, URL_RULES + INVALID_RULES + unrelated_rules, RULE_SCHEMA)
    verdicts_df = UrlFilter(rules_df, bits_per_rule=bits_per_rule).judge(
        create_pages_df(spark, PAGES)
    )
    assert collect_sorted_tuples(verdicts_df) == sort_nulls_last(
        compute_expected_result(*page) for page in PAGES
    )
    assert not re.search(
        "Python|Arrow", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    sites_df = spark.range(20_000).selectExpr(
        "concat('s', id, '.test') as host", "'/' as path"
    )
    blocklist_df = sites_df.filter("length(host) <= 9").selectExpr(
        "*", "'block' as verdict"
    )
    candidates_df = UrlFilter(blocklist_df).possible_hits(sites_df)
    assert (
        candidates_df.join(blocklist_df, "host").count() == 1000
        and candidates_df.count() < 1100
    )


def test_allowed_rows_preserve_input_columns(spark):
    allowed_df = UrlFilter(make_df(spark, URL_RULES, RULE_SCHEMA)).allowed(
        create_pages_df(spark, PAGES)
    )
    expected = [page for page in PAGES if compute_expected_result(*page)[-1] == "allow"]
    assert collect_sorted_tuples(allowed_df) == collect_sorted_tuples(
        create_pages_df(spark, expected)
    )


def test_empty_tables(spark):
    block_all_filter = UrlFilter(make_df(spark, [], RULE_SCHEMA), default="block")
    assert block_all_filter.allowed(create_pages_df(spark, PAGES)).isEmpty()
    assert block_all_filter.judge(create_pages_df(spark, [])).isEmpty()
