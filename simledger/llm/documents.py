"""Helpers for keying documents and filtering them by key while preserving any extra columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.primitives.lookup import join_on
from simledger.sources.scratch import materialize

# The text hash distinguishes rows with null or duplicate IDs.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_with_key(documents: DataFrame, *columns) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns followed by the given columns."""
    return documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *columns
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null ID."""
    return documents.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id is not null"
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the ``rejected`` documents using a null-safe anti join on ``DOCUMENT_KEY``."""
    keyed_docs = select_with_key(documents, F.struct("*").alias("row"))
    rejected_keys = materialize(rejected.select(*DOCUMENT_KEY))
    return join_on(
        keyed_docs, rejected_keys, DOCUMENT_KEY, "anti", nulls_match=True
    ).select("row.*")
