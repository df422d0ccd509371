"""Document quality scoring from text and site-level priors, using hierarchical empirical Bayes.

A text classifier scores each document for each defect. The predicted probabilities are aggregated
by host and by (host, path), and modelled as draws from nested beta-binomial distributions. Host
rates are shrunk towards the corpus rate and path rates towards their host's rate, with more
shrinkage for smaller groups; the strength of each prior is estimated from the corpus. The path's
leave-one-out rate is then the document's prior, which is updated with its own classifier score.

A null or empty text provides no evidence, so it is scored by its site prior alone. A null host or
path is treated as a regular grouping key. Every row contributes to the priors and is scored,
including duplicates and rows with a null id.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.llm import text_classifier
from simledger.llm.documents import DOCUMENT_KEY, select_with_key
from simledger.llm.tasks import map_texts, apply_text_udf
from simledger.llm.text_classifier import DefectModel
from simledger.llm.url_filter import extract_host, extract_path
from simledger.primitives.lookup import lookup_join
from simledger.sources.scratch import materialize

# Bounds on prior strength, as an equivalent number of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 10_000.0
# Site priors stay at least this far from 0 and 1, so strong text evidence can always override them.
MIN_RATE = 0.001


def parse_site(url: Column | str = "url") -> dict[str, Column]:
    """Build the ``host`` and ``path`` arguments from a URL's host and top-level directory."""
    return {
        "host": extract_host(url),
        "path": F.regexp_extract(extract_path(url), "^/[^/]*/", 0),
    }


def assess_quality(
    documents: DataFrame, models: dict[str, DefectModel], host: Column, path: Column
) -> DataFrame:
    """Return each row's key, ``host``, ``path``, three probabilities per defect, and ``kept``.

    The probabilities are ``<defect>_by_text``, ``<defect>_by_site`` and the combined posterior
    ``<defect>``. A document is kept unless the posterior of any defect exceeds 0.5.
    """
    return apply_site_priors(
        _score_documents(documents, models, host, path), _trained_rates(models)
    )


def remove_low_quality(
    documents: DataFrame, models: dict[str, DefectModel], host: Column, path: Column
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept.

    After the site priors are estimated, each text is rescored in its own partition. Joining the
    scores back instead would shuffle the whole corpus, however few sites it has.
    """
    priors = _estimate_site_priors(
        _score_documents(documents, models, host, path), list(models)
    )
    log_odds = apply_text_udf(
        documents, partial(text_classifier.log_odds, models), _log_odds_schema(models)
    )
    nested = documents.select(
        F.struct("*").alias("row"), *_site_columns(host, path), log_odds.alias("odds")
    )
    scored = nested.select("row", "host", "path", "odds.*")
    return (
        _classify_documents(scored, priors, _trained_rates(models))
        .filter("kept")
        .select("row.*")
    )


def apply_site_priors(scored: DataFrame, trained_rates: dict[str, float]) -> DataFrame:
    """Like ``assess_quality``, but for any classifier's log odds and training base rates."""
    return _classify_documents(
        scored, _estimate_site_priors(scored, list(trained_rates)), trained_rates
    )


def _site_columns(host: Column, path: Column) -> list[Column]:
    return [host.cast("string").alias("host"), path.cast("string").alias("path")]


def _log_odds_schema(models: dict[str, DefectModel]) -> str:
    return ", ".join(f"{name} double" for name in models)


def _trained_rates(models: dict[str, DefectModel]) -> dict[str, float]:
    return {name: model.rate for name, model in models.items()}


def _score_documents(
    documents: DataFrame, models: dict[str, DefectModel], host: Column, path: Column
) -> DataFrame:
    """Materialize each row's key, host and path with the classifier's log odds per defect."""

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        passthrough = {name: chunk[name] for name in [*DOCUMENT_KEY, "host", "path"]}
        return passthrough | text_classifier.log_odds(models, chunk["text"])

    schema = f"doc_id long, text_hash long, host string, path string, {_log_odds_schema(models)}"
    return materialize(
        map_texts(
            select_with_key(documents, *_site_columns(host, path), "text"),
            score_chunk,
            schema,
        )
    )


def _classify_documents(
    scored: DataFrame, priors: DataFrame, trained_rates: dict[str, float]
) -> DataFrame:
    defects = list(trained_rates)
    with_priors = lookup_join(scored, priors, ["host", "path"], nulls_match=True)
    probs = {}
    for defect, base_rate in trained_rates.items():
        text_prob = _sigmoid(F.col(defect))
        prior = F.col(f"{defect}_site")
        site_prob = _clamp(
            prior["rate"] - prior["own_weight"] * text_prob, MIN_RATE, 1 - MIN_RATE
        )
        log_likelihood_ratio = F.col(defect) - math.log(base_rate / (1 - base_rate))
        probs[f"{defect}_by_text"], probs[f"{defect}_by_site"] = text_prob, site_prob
        probs[defect] = _sigmoid(
            log_likelihood_ratio + F.log(site_prob / (1 - site_prob))
        )
    prob_columns = (prob.alias(name) for name, prob in probs.items())
    is_kept = F.array_max(F.array(*defects)) <= 0.5
    return with_priors.select(*scored.drop(*defects).columns, *prob_columns).withColumn(
        "kept", is_kept
    )


def _estimate_site_priors(scored: DataFrame, defects: Sequence[str]) -> DataFrame:
    """Estimate the prior for each (host, path) and defect.

    A document's leave-one-out prior is ``rate`` minus ``own_weight`` times its text probability.
    """
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("n"),
            *(F.sum(_sigmoid(F.col(d))).alias(d) for d in defects),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(*(F.sum(c).alias(c) for c in ["n", *defects]))
    )
    corpus_stats = host_stats.agg(
        *((F.sum(d) / F.sum("n")).alias(d) for d in defects)
    ).first()
    corpus_rates = {defect: F.lit(corpus_stats[defect] or 0.0) for defect in defects}
    host_strength = _estimate_prior_strengths(host_stats, corpus_rates)

    host_totals = host_stats.select("host", F.struct("n", *defects).alias("of_host"))
    path_stats = lookup_join(path_stats, host_totals, ["host"], nulls_match=True)
    host_sum = {
        d: F.col("of_host")[d] + host_strength[d] * corpus_rates[d] for d in defects
    }
    host_size = {d: F.col("of_host.n") + host_strength[d] for d in defects}
    path_strength = _estimate_prior_strengths(
        path_stats, {d: host_sum[d] / host_size[d] for d in defects}
    )

    def build_prior(defect: str) -> Column:
        host_weight = path_strength[defect] / (host_size[defect] - 1)
        size = F.col("n") - 1 + path_strength[defect]
        rate = (F.col(defect) + host_weight * host_sum[defect]) / size
        own_weight = (1 + host_weight) / size
        return F.struct(rate.alias("rate"), own_weight.alias("own_weight")).alias(
            f"{defect}_site"
        )

    return materialize(path_stats.select("host", "path", *map(build_prior, defects)))


def _estimate_prior_strengths(
    group_stats: DataFrame, expected_rates: dict[str, Column]
) -> dict[str, float]:
    """Estimate each beta prior's strength, in documents, from the overdispersion across groups.

    With intraclass correlation r, a group's sum has variance n p (1 - p) (1 + (n - 1) r).
    """

    def estimate_correlation(defect: str) -> Column:
        size, rate = F.col("n"), expected_rates[defect]
        binomial_var = size * rate * (1 - rate)
        excess_var = (F.col(defect) - size * rate) ** 2 - binomial_var
        return F.try_divide(
            F.sum(F.when(size > 1, excess_var)), F.sum(binomial_var * (size - 1))
        )

    correlations = (
        group_stats.agg(*(estimate_correlation(d).alias(d) for d in expected_rates))
        .first()
        .asDict()
    )
    min_corr = 1 / (MAX_STRENGTH + 1)
    return {
        d: max(1 / max(corr or 0, min_corr) - 1, MIN_STRENGTH)
        for d, corr in correlations.items()
    }


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
