"""Reports that run each operator with its production settings on a full corpus table.

The corpus directory contains ``documents``, ``benchmark``, ``labels``, ``pages`` and
``embeddings``, each as ``<name>.parquet``. Reports return digests in place of long texts; call the
operators directly for the full texts.
"""

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm import (
    decontamination,
    embedding_dedup,
    mixing,
    passage_dedup,
    quality,
    text_classifier,
    token_files,
    warc,
)
from simledger.llm.jaccard_join import JaccardJoin
from simledger.llm.line_dedup import LineIndex
from simledger.llm.url_filter import ALLOW, BLOCK, UrlFilter
from simledger.primitives.lookup import lookup_join
from simledger.sources import files
from simledger.sources.scratch import materialize, scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.literal_path(f"{corpus_dir}/{name}.parquet"))


def get_reference_sql(name: str) -> str | None:
    """Return a report's DuckDB SQL over views of the tables, or None if it has no SQL equivalent."""
    sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
    return sql_file.read_text() if sql_file.is_file() else None


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    contamination = decontamination.measure_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def common_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report on each document after removing lines that occur in ten or more documents."""
    documents = read_table(spark, corpus_dir, "documents")
    cleaned = LineIndex.empty(spark).insert(documents).clean(documents)
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return JaccardJoin(read_table(spark, corpus_dir, "documents")).components()


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each row, with its source's target."""
    doc_sizes = materialize(
        read_table(spark, corpus_dir, "documents").select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "source",
            mixing.word_count().alias("size"),
            mixing.uniform_hash().alias("draw"),
        )
    )
    rates = mixing.compute_source_rates(doc_sizes, mixing.MixConfig(), F.col("size"))
    copies_by_row = mixing.repeat_documents(doc_sizes, rates, F.col("draw")).groupBy(
        "row_id"
    )
    sampled_totals = copies_by_row.agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    return (
        lookup_join(doc_sizes, rates, ["source"], nulls_match=True)
        .join(sampled_totals, "row_id", "left")
        .fillna(0, ["taken", "copies"])
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
    )


def archive_round_trip(
    spark: SparkSession, corpus_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and summarize each record."""
    pages = read_table(spark, corpus_dir, "pages")
    records = warc.read_archives(
        warc.write_archives(pages, target or scratch_path(spark))
    )
    digest = F.coalesce(
        F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)
    )
    return records.select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def tokenize(documents: DataFrame, target: str | None = None) -> DataFrame:
    """Write token files with the tokenizer in ``$TOKENIZER_DIR`` and return a document index."""
    manifest = token_files.write_token_files(
        documents,
        target or scratch_path(documents.sparkSession),
        Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER,
        END_ID,
    )
    return token_files.read_documents(manifest, with_ids=False)


def token_round_trip(
    spark: SparkSession, corpus_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and summarize each document."""
    return tokenize(read_table(spark, corpus_dir, "documents"), target)


def build_quality_arguments(documents: DataFrame, labels: DataFrame) -> dict:
    """Fit junk and toxicity models and return ``quality`` arguments for documents without a URL.

    A document's source is used as its host, and its language as its path.
    """
    defect_labels = labels.selectExpr(
        "doc_id", "quality = 0 as junk", "toxic = 1 as toxic"
    )
    models = text_classifier.fit(documents, defect_labels)
    return {"models": models, "host": F.col("source"), "path": F.col("lang")}


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's junk and toxicity probabilities and whether it is kept."""
    documents = read_table(spark, corpus_dir, "documents")
    quality_kwargs = build_quality_arguments(
        documents, read_table(spark, corpus_dir, "labels")
    )
    return quality.assess_quality(documents, **quality_kwargs).drop("text_hash")


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster within its label."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings")
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether ``URL_RULES`` allow each page. Pages that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return UrlFilter(rules).judge(read_table(spark, corpus_dir, "pages"))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the repeated passages removed from each document and their source documents."""
    cleaned = passage_dedup.remove_repeated_passages(
        read_table(spark, corpus_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("passages").cast("long").alias("n_passages"),
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "text",
    )


REPORTS = (
    benchmark_contamination,
    common_lines,
    similar_documents,
    source_mix,
    archive_round_trip,
    token_round_trip,
    document_quality,
    similar_embeddings,
    url_verdicts,
    repeated_passages,
)
