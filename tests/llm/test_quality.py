import math

import pytest
from pyspark.sql import functions as F

from simledger.llm import quality, queries, text_classifier
from tests.llm.corpora import (
    make_df,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "doc_id long, url string, text string"


def test_predictions_match_held_out_labels(spark, sample_stage):
    documents_df = queries.read_table(spark, sample_stage, "documents")
    labels_df = queries.read_table(spark, sample_stage, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    quality_kwargs = queries.build_quality_arguments(
        documents_df, labels_df.filter(~is_held_out)
    )
    predictions_df = quality.assess_quality(documents_df, **quality_kwargs)
    rows = predictions_df.join(
        labels_df.filter(is_held_out).toDF("doc_id", "good", "rude"), "doc_id"
    ).collect()

    def compute_retention_rate(subset):
        return sum(row.kept for row in subset) / len(subset)

    assert (
        compute_retention_rate([row for row in rows if row.good and not row.rude])
        >= 0.97
    )
    assert compute_retention_rate([row for row in rows if not row.good]) <= 0.1
    assert compute_retention_rate([row for row in rows if row.rude]) <= 0.5


def test_site_priors_resolve_borderline_documents_and_smooth_sparse_sites(spark):
    sites = {
        ("spam", "/a/"): (60, 4),
        ("mixed", "/a/"): (60, 4),
        ("mixed", "/b/"): (60, -4),
    }
    sites |= {(f"fine{i}", None): (60, -4) for i in range(6)} | {(None, "/a/"): (1, 4)}
    rows = [
        ("other", *site, float(log_odds))
        for site, (n_docs, log_odds) in sites.items()
        for _ in range(n_docs)
    ]
    unseen_sites = [("spam", "/new/"), ("fine0", "/new/"), ("new", "/a/")]
    rows += [
        ("doubtful", *site, math.log(0.25 / 0.75)) for site in [*sites, *unseen_sites]
    ]
    rows.append(("clear", "spam", "/a/", -9.0))
    scored_df = make_df(
        spark, rows, "kind string, host string, path string, junk double"
    )
    predictions = {
        row[:3]: row
        for row in quality.apply_site_priors(scored_df, {"junk": 0.25}).collect()
    }

    priors = {
        key[1:]: row.junk_by_site
        for key, row in predictions.items()
        if key[0] == "doubtful"
    }
    global_mean = sum(1 / (1 + math.exp(-row[-1])) for row in rows) / len(rows)
    assert priors["new", "/a/"] == pytest.approx(global_mean)
    assert (
        priors["fine0", "/new/"]
        < global_mean
        < priors[None, "/a/"]
        < priors["spam", "/new/"]
    )
    assert predictions["doubtful", "spam", "/a/"].junk == pytest.approx(
        priors["spam", "/a/"]
    )
    assert (
        predictions["doubtful", "mixed", "/b/"].kept
        and not predictions["doubtful", "mixed", "/a/"].kept
    )
    assert predictions["clear", "spam", "/a/"].kept


def test_filter_handles_edge_case_rows_and_preserves_extra_columns(spark):
    # Synthetic symbol-heavy texts simulate low-quality documents.
    url = "http://a.example/x/"
    low_quality_rows = [
        (100 + seed, url, random_text(seed, 60).replace(" ", "$$$ "))
        for seed in range(30)
    ]
    clean_rows = [(seed, url, random_text(50 + seed, 60)) for seed in range(90)]
    labels = [
        (row[0], row in low_quality_rows) for row in low_quality_rows + clean_rows
    ]
    labels += [(0, None), (None, True), (999, True)]
    clean_rows += [
        clean_rows[0],
        (200, None, None),
        (201, "", ""),
        (None, "?", random_text(1, 60)),
    ]
    low_quality_rows += [
        (None, None, low_quality_rows[0][2]),
        (202, None, random_text(2, 50_000).replace(" ", "$$$ ")),
    ]
    documents_df = with_clashing_columns(
        make_df(spark, low_quality_rows + clean_rows, SCHEMA)
    )
    models = text_classifier.fit(
        documents_df, make_df(spark, labels, "doc_id long, junk boolean"), 100
    )
    filtered_df = quality.remove_low_quality(
        documents_df, models, **quality.parse_site("url")
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        with_clashing_columns(make_df(spark, clean_rows, SCHEMA))
    )


def test_filter_matches_predictions_without_shuffling_text(spark, sample_stage):
    documents_df = queries.read_table(spark, sample_stage, "documents")
    labels_df = queries.read_table(spark, sample_stage, "labels")
    quality_kwargs = queries.build_quality_arguments(documents_df, labels_df)
    filtered_df = quality.remove_low_quality(documents_df, **quality_kwargs)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan and "LeftAnti" not in plan
    predictions_df = quality.assess_quality(documents_df, **quality_kwargs)
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        predictions_df.filter("kept"), "doc_id"
    )


def test_keeps_all_rows_without_labels_and_handles_empty_table(spark):
    documents_df = make_df(spark, [(1, None, "$$$"), (2, None, None)], SCHEMA)
    models = text_classifier.fit(
        documents_df.limit(0), make_df(spark, [], "doc_id long, junk boolean")
    )
    assert (
        quality.remove_low_quality(documents_df, models, **quality.parse_site()).count()
        == 2
    )
    assert quality.assess_quality(
        documents_df.limit(0), models, **quality.parse_site()
    ).isEmpty()
