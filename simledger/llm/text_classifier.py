"""A supervised classifier that detects document defects from text alone.

One logistic regression is fitted per defect. Its features are text statistics (character classes,
word length and repetition) and the number of marker terms: words or word stems that occur almost
exclusively in that defect's positive examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.llm import arrays
from simledger.llm.documents import select_texts_with_id
from simledger.llm.tasks import map_texts
from simledger.llm.words import ALPHANUMERIC_TABLE, Words
from simledger.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_MARKERS = 10_000

_STEM_BYTES = 5
_MIN_MARKER_PRECISION = 0.9
# Margin, in nats, that a marker needs above the Bonferroni correction of log(number of terms).
_MIN_MARKER_SIGNIFICANCE = 2.0
# Defect rate assumed when there are few or no training examples.
_PRIOR_RATE = 0.05
_RIDGE = 0.01
# Added to the denominators of ratio features, so that very short texts give only a weak signal.
_SMOOTHING_BYTES, _SMOOTHING_WORDS = 20, 10

_CHAR_CLASSES = [ascii_lowercase, ascii_uppercase, digits, " ", "\n", ".,"]
_OTHER_ASCII = len(_CHAR_CLASSES)
_BEYOND_ASCII = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    (
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            _OTHER_ASCII,
        )
        if byte < 128
        else _BEYOND_ASCII
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class DefectModel:
    """The fitted model for one defect. ``rate`` is its base rate in the training examples."""

    markers: np.ndarray
    weights: np.ndarray
    rate: float


def fit(
    documents: DataFrame, defect_labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> dict[str, DefectModel]:
    """Fit a model for each boolean label column of ``defect_labels``, which is keyed by ``doc_id``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids and
    deduplicated by MinHash. Null labels are treated as unknown, and conflicting labels for an id
    resolve to true. A model with no training examples classifies every text as negative.
    """
    defects = defect_labels.drop("doc_id").columns
    examples = _select_training_examples(
        select_texts_with_id(documents), defect_labels, defects, max_examples
    )
    markers = _select_marker_terms(examples, defects)

    def extract_features(chunk: pa.RecordBatch) -> dict:
        text_features = _TextFeatures(chunk["text"])
        stacked = np.hstack(
            [text_features.features(markers[defect]) for defect in defects]
        )
        offsets = np.arange(len(chunk) + 1) * stacked.shape[1]
        return {
            "labels": chunk["labels"],
            "features": arrays.to_list_array(stacked.ravel(), offsets),
        }

    table = map_texts(
        examples, extract_features, "labels array<int>, features array<double>"
    ).toArrow()
    labels = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(defects))
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(*labels.shape, _TextFeatures.WIDTH)
    )
    models = {}
    for i, defect in enumerate(defects):
        has_label = labels[:, i] >= 0
        targets = labels[has_label, i]
        weights = _fit_logistic_regression(features[has_label, i], targets)
        rate = (targets.sum() + _PRIOR_RATE) / (len(targets) + 1)
        models[defect] = DefectModel(markers[defect], weights, float(rate))
    return models


def log_odds(models: dict[str, DefectModel], texts: pa.Array) -> dict[str, np.ndarray]:
    """Return each text's log odds per defect. Null or empty texts fall back to the base rate."""
    text_features = _TextFeatures(texts)
    return {
        name: np.where(
            text_features.n_bytes > 0,
            text_features.features(model.markers) @ model.weights,
            np.log(model.rate / (1 - model.rate)),
        )
        for name, model in models.items()
    }


class _TextFeatures:
    """Features for a batch of texts, scaled to roughly [0, 1]. The first is the intercept."""

    WIDTH = 16

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.flatten_strings(texts)
        self.n_bytes = np.diff(offsets)
        self._words = words = Words(texts, ALPHANUMERIC_TABLE)
        self._stems = words.stem_hashes(_STEM_BYTES)
        self._n_words = np.maximum(words.counts, 1)

        class_ids = np.frombuffer(
            data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
        )
        class_counts = np.array(
            [
                np.bincount(ids, minlength=8)
                for ids in np.split(class_ids, offsets[1:-1])
            ]
        )
        mean_word_length = (
            arrays.sum_segments(words.lengths, words.offsets) / self._n_words
        )
        self._shape = np.column_stack(
            [
                np.ones(len(texts)),
                class_counts / (self.n_bytes[:, None] + _SMOOTHING_BYTES),
                np.minimum(
                    class_counts[:, _OTHER_ASCII] / (words.counts + _SMOOTHING_WORDS), 1
                ),
                np.log1p(mean_word_length) / 4,
                _repetition_ratio(words.hashes, words.offsets) ** 4,
                _repetition_ratio(*words.shingles(3)),
            ]
        )

    def features(self, markers: np.ndarray) -> np.ndarray:
        marker_set = pa.array(markers)
        is_marker = pc.or_(
            pc.is_in(self._words.hashes, marker_set), pc.is_in(self._stems, marker_set)
        )
        hits = arrays.sum_segments(
            is_marker.to_numpy(zero_copy_only=False), self._words.offsets
        )
        density = np.minimum(100 * hits / self._n_words, 1)
        return np.column_stack([self._shape, hits > 0, hits > 1, density])


def _repetition_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier one in the same text."""
    packed_keys = np.sort(
        arrays.offsets_to_segment_ids(offsets).astype(np.uint64) << 40 | hashes >> 24
    )
    is_duplicate = np.diff(packed_keys, prepend=~packed_keys[:1]) == 0
    return arrays.sum_segments(is_duplicate, offsets) / (np.diff(offsets) + 1)


def _select_training_examples(
    texts: DataFrame, defect_labels: DataFrame, defects: Sequence[str], limit: int
) -> DataFrame:
    """Sample deduplicated ``text`` and ``labels``: 1 is positive, 0 negative and -1 unknown."""
    labels = F.array(
        *(F.coalesce(F.max(defect).cast("int"), F.lit(-1)) for defect in defects)
    )
    sampled_labels = (
        defect_labels.groupBy("doc_id")
        .agg(labels.alias("labels"))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    examples = materialize(
        texts.filter("text != ''")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("example", F.monotonically_increasing_id())
    )
    deduplicated_ids = (
        map_texts(
            examples, _compute_min_hashes, "doc_id long, example long, min_hash long"
        )
        .groupBy("min_hash")
        .agg(F.min(F.struct("doc_id", "example")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.min_by("first.example", "min_hash").alias("example"))
    )
    return examples.join(F.broadcast(materialize(deduplicated_ids)), "example", "semi")


def _compute_min_hashes(chunk: pa.RecordBatch) -> dict:
    shingles, offsets = Words(chunk["text"], ALPHANUMERIC_TABLE).shingles(5)
    min_hashes = np.full(len(chunk), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes, arrays.offsets_to_segment_ids(offsets), shingles.view(np.int64)
    )
    return {
        "doc_id": chunk["doc_id"],
        "example": chunk["example"],
        "min_hash": min_hashes,
    }


def _select_marker_terms(
    examples: DataFrame, defects: Sequence[str]
) -> dict[str, np.ndarray]:
    """Select the terms significantly associated with each defect, using a Chernoff bound."""
    count_columns = [
        f"{prefix}{i}" for i in range(len(defects)) for prefix in ("known", "flawed")
    ]
    schema = ", ".join(f"{column} long" for column in ["term", *count_columns])
    term_counts = materialize(
        map_texts(examples, partial(_count_terms, n_flaws=len(defects)), schema)
        .groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )
    totals = term_counts.agg(
        F.count("*").alias("terms"), *(F.sum(c).alias(c) for c in count_columns)
    ).first()
    markers = {defect: np.empty(0, np.uint64) for defect in defects}
    for i, defect in enumerate(defects):
        labelled_col = f"known{i}"
        positive_col = f"flawed{i}"
        if not totals[positive_col] or totals[positive_col] == totals[labelled_col]:
            continue
        base_rate = totals[positive_col] / totals[labelled_col]
        precision = F.try_divide(positive_col, labelled_col)
        n_negative = F.col(labelled_col) - F.col(positive_col)
        significance = F.col(positive_col) * F.log(precision / base_rate) + F.coalesce(
            n_negative * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
        )
        top_terms = (
            term_counts.filter(precision >= max(_MIN_MARKER_PRECISION, base_rate))
            .filter(
                significance
                >= float(np.log(totals["terms"])) + _MIN_MARKER_SIGNIFICANCE
            )
            .orderBy(significance.desc(), "term")
            .limit(MAX_MARKERS)
        )
        markers[defect] = np.array(
            [row.term for row in top_terms.collect()], np.int64
        ).view(np.uint64)
    return markers


def _count_terms(chunk: pa.RecordBatch, n_flaws: int) -> dict:
    """Count the labelled and positive documents containing each word or stem, per defect."""
    words = Words(chunk["text"], ALPHANUMERIC_TABLE)
    terms = np.column_stack([words.hashes, words.stem_hashes(_STEM_BYTES)]).ravel()
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    doc_indices = arrays.offsets_to_segment_ids(2 * words.offsets)[order]
    distinct_indices = arrays.run_offsets(terms, doc_indices)[:-1]
    terms = terms[distinct_indices]
    doc_indices = doc_indices[distinct_indices]
    term_offsets = arrays.run_offsets(terms)
    columns = {"term": terms[term_offsets[:-1]].view(np.int64)}
    for i, labels in enumerate(
        chunk["labels"].flatten().to_numpy().reshape(-1, n_flaws).T
    ):
        columns[f"known{i}"] = arrays.sum_segments(
            labels[doc_indices] >= 0, term_offsets
        )
        columns[f"flawed{i}"] = arrays.sum_segments(
            labels[doc_indices] > 0, term_offsets
        )
    return columns


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with step halving and a ridge penalty towards the prior rate."""
    prior_mean = np.zeros(features.shape[1])
    prior_mean[0] = np.log(_PRIOR_RATE / (1 - _PRIOR_RATE))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return log_loss + _RIDGE / 2 * np.sum((weights - prior_mean) ** 2)

    weights = prior_mean
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - targets) + _RIDGE * (weights - prior_mean)
        hessian = (features.T * probs * (1 - probs)) @ features + _RIDGE * np.eye(
            len(prior_mean)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
