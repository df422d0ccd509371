"""Upsample and downsample documents so that each source has a target share of all tokens.

Token counts are summed per source to compute its sampling rate. A document is emitted
``floor(rate)`` times, plus once more if its hash is below the fractional part of the rate. Documents
are never grouped by source, so large sources don't cause skew, and the output is deterministic.

A null text has no tokens, and a null source is treated like any other source. A source with no
tokens has a rate of 0. Each row is counted and emitted separately. Rows with the same id get the
same hash, and rows with a null id are hashed by their text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.primitives.lookup import lookup_join
from simledger.primitives.ordering import add_row_numbers
from simledger.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration of the target source mix.

    ``weights`` maps source names to weights, and unlisted sources get 0. A sequence is assigned
    round-robin to the sources in code point order, nulls last. The token budget is ``budget`` times
    the total token count. Each source is capped at ``max_repeats`` times its own token count, and
    the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace."""
    n_words = F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("long")


def uniform_hash(seed: int = 0) -> Column:
    """Hash a document's id, or its text if the id is null, to a uniform value in [0, 1)."""
    hashed = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    return F.shiftrightunsigned(hashed, 11) / float(2**53)


def compute_source_rates(
    documents: DataFrame, config: MixConfig, token_count: Column
) -> DataFrame:
    """Return ``source_size`` and ``target`` in tokens, and the sampling ``rate``, per ``source``."""
    doc_sizes = documents.select(
        "source", F.coalesce(token_count, F.lit(0)).alias("size")
    )
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_assign_weights(totals, config.weights))
    token_cap = F.col("source_size") * float(config.max_repeats)
    allocation = F.col("weight") * _solve_tokens_per_weight(
        sources, token_cap, config.budget
    )
    rate = F.least(allocation / F.col("source_size"), F.lit(float(config.max_repeats)))
    return sources.select(
        "source",
        "source_size",
        F.least(allocation, token_cap).alias("target"),
        F.when(F.col("source_size") > 0, rate).otherwise(0.0).alias("rate"),
    )


def repeat_documents(documents: DataFrame, rates: DataFrame, draw: Column) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once if ``draw`` is below the fractional part."""
    rows = documents.select(draw.alias("draw"), "source", F.struct("*").alias("row"))
    with_rates = lookup_join(
        rows, rates.select("source", "rate"), ["source"], nulls_match=True
    )
    n_copies = F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("int")
    exploded = with_rates.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    )
    return exploded.select("row.*")


def mix_sources(
    documents: DataFrame,
    config: MixConfig = MixConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Resample the corpus to the configured source mix.

    Copies keep their original id. ``token_count`` defaults to the word count.
    """
    rates = compute_source_rates(
        documents, config, word_count() if token_count is None else token_count
    )
    return repeat_documents(documents, rates, uniform_hash(config.seed))


def _assign_weights(totals: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = totals.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return lookup_join(
            totals, weights_df, ["source"], "left", nulls_match=True
        ).fillna({"weight": 0.0})
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    numbered = add_row_numbers(totals, [F.asc_nulls_last("source")], "place")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_idx]
    )


def _solve_tokens_per_weight(
    sources: DataFrame, token_cap: Column, budget: float
) -> float:
    """Solve for the number of tokens per unit of weight by water-filling.

    The value is raised until the uncapped sources use up the budget left by the capped ones.
    """
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= token_cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, token_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (estimate := (total_tokens * budget - capped_tokens) / uncapped_weight)
            <= tokens_per_weight
        ):
            return tokens_per_weight
        tokens_per_weight = estimate
