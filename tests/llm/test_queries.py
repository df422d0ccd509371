"""Test the report queries on the sample corpus, comparing with reference SQL where available."""

import duckdb
import pytest

from simledger.llm import queries
from tests.compare import assert_tables_equal

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.common_lines,
    queries.similar_documents,
    queries.archive_round_trip,
    queries.url_verdicts,
]


@pytest.mark.parametrize("report", QUERIES_WITH_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(scaled_out, sample_stage, report):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_stage}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(
            queries.get_reference_sql(report.__name__)
        ).to_arrow_table()
    assert_tables_equal(report(scaled_out, sample_stage), expected)


def test_source_mix_meets_targets_within_tolerance(scaled_out, sample_stage):
    report_pdf = queries.source_mix(scaled_out, sample_stage).toPandas()
    source_totals = report_pdf.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    assert (
        report_pdf["doc_id"].is_unique
        and (report_pdf["taken"] <= 2 * report_pdf["size"]).all()
    )
    assert source_totals["target"].sum() == pytest.approx(
        1.5 * source_totals["size"].sum()
    )
    assert source_totals["taken"].sum() == pytest.approx(
        source_totals["target"].sum(), rel=0.05
    )
