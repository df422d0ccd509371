"""Corpus-to-token-file pipeline: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the previous stage's output and the corpus directory, which holds its auxiliary
tables. Every stage except the last returns document rows with all columns unchanged. Null or empty
text passes the three filters unless its site is mostly low quality, and is encoded as a single
end-of-document token. Duplicate rows are removed in the second stage; copies created by mixing keep
their ID. Empty input produces empty output. See the operator docstrings for missing IDs and other
edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from simledger.cli import main
from simledger.llm import decontamination, jaccard_join, mixing, quality, queries
from simledger.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic, taking their site into account."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return quality.remove_low_quality(
        docs, **queries.build_quality_arguments(docs, labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID in each cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark matches cover at least 5 percent of the words."""
    return decontamination.remove_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source reaches its target share of words."""
    return mixing.mix_sources(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location in them."""
    return queries.tokenize(docs, target)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on a corpus directory, materializing each stage's output as Parquet.

    Token files are written to ``target``, which must be an empty directory. If it is omitted, they
    are temporary and last only for the session.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_stage(spark, docs, sf_dir, target))


if __name__ == "__main__":
    main(commands={"run": run})
