"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "row",
    "size",
    "count",
    "rate",
    "position",
    "text_hash",
    "kept",
    "host",
    "path",
    "digest",
    "n_words",
    "start",
    "id",
    "verdict",
    "payload",
    "dropped",
    "_salt",
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\x00",
    "one",
    "ONE",
    "Ünï çödé\xa0İ 字\u2003x 🙂",
    "?!",
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_words(seed: int, count: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed: int, count: int, vocabulary: int = 50_000) -> str:
    return " ".join(random_words(seed, count, vocabulary))


def replace_random_words(text: str, seed: int, edits: int) -> str:
    """Replace ``edits`` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(make_df(spark, rows, "doc_id long, text string"))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with a few partitions that can be read without starting Python workers."""
    table = spark.createDataFrame(list(rows), schema).coalesce(1).toArrow()
    return spark.createDataFrame(table, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_nulls_last(map(tuple, df.select(*columns or "*").collect()))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def min_id_by_component(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
