"""Document quality classifier using an SVM with naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each feature is scaled by its log-count ratio
between high- and low-quality documents, and a linear hinge-loss model is fitted on the scaled
vectors by dual coordinate descent. A sigmoid fitted on cross-validated margins calibrates the
margins into probabilities (Platt scaling).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from latebird.llm.batches import text_chunks, limit_arrow_batch_size
from latebird.llm.hinge import fit_hinge, fit_sigmoid, sigmoid
from latebird.llm.tables import document_texts, deduplicate_by_id
from latebird.llm.words import (
    NON_WHITESPACE,
    hash_ngrams,
    hash_words,
    mix64,
    split_words,
)
from latebird.operators.joins import LookupTable

_FEATURE_BITS = 18
_FEATURES = 2**_FEATURE_BITS
_FOLDS = 3
_COUNT_SLICES = 64

_IS_PUNCTUATION = np.array([chr(byte) in punctuation for byte in range(256)])
_TOKEN_CLASSES = NON_WHITESPACE + _IS_PUNCTUATION
_LETTER_KINDS = sum(
    np.array([char_class * (chr(byte) in chars) for byte in range(256)], np.uint64)
    for char_class, chars in enumerate((ascii_lowercase, ascii_uppercase, digits), 1)
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a log-count ratio and a weight per hashed n-gram. Margins are log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the margin of each feature set delimited by ``offsets``."""
        n_docs = len(offsets) - 1
        doc_indices = np.repeat(np.arange(n_docs), np.diff(offsets))
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(doc_indices, values * values, n_docs))
        dot_products = np.bincount(doc_indices, values * self.weights[features], n_docs)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_fit_rows: int = 6000,
    max_fit_bytes: int = 24 * 2**20,
) -> QualityModel:
    """Fit a model that predicts ``labels`` (``doc_id``, ``label`` 0 or 1) from document text only.

    N-grams are counted over all labelled documents. The SVM is fitted on the driver, on a
    deterministic sample of at most ``max_fit_rows`` full texts and ``max_fit_bytes`` in total.

    Labels that are null, are not 0 or 1, or have no matching document are ignored, and conflicting
    labels resolve to 0. Ids are handled as in ``deduplicate_by_id`` and other columns are ignored.
    If only one class is present, every text is scored as that class. With no labels, every text
    scores 1, since there is no evidence of low quality.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").try_cast("double")
    )
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("label").cast("int").alias("label"))
    # Assign folds by text hash so that duplicates cannot leak between training and validation.
    labelled = (
        LookupTable.of_aggregate(valid_labels, ["doc_id"])
        .attach(document_texts(docs), "inner")
        .withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
    )
    feature_sets, targets, folds = _sample_training_data(
        labelled, max_fit_rows, max_fit_bytes
    )
    if len(set(targets)) < 2:
        zeros = np.zeros(_FEATURES)
        return QualityModel(zeros, zeros, np.inf if targets.all() else -np.inf)

    def fit(counts: np.ndarray, train_mask: np.ndarray) -> QualityModel:
        ratios = _log_count_ratios(counts)
        weights, bias = fit_hinge(
            feature_sets[train_mask], ratios, 2.0 * targets[train_mask] - 1, cost
        )
        return QualityModel(ratios, weights, bias)

    counts = _count_features(labelled)
    margins = np.zeros(len(feature_sets))
    for fold in range(_FOLDS):
        model = fit(counts.sum(0) - counts[fold], folds != fold)
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(
                feature_sets[i], np.array([0, len(feature_sets[i])])
            )[0]
    slope, intercept = fit_sigmoid(margins, targets)
    model = fit(counts.sum(0), folds >= 0)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1 given the full text.

    Null and empty texts are scored from the bias alone. Ids are handled as in
    ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty result. Text
    is never shuffled.
    """
    return document_texts(docs).select(
        "doc_id", _make_scorer(docs, model)("text").alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.7
) -> DataFrame:
    """Keep documents whose ``score_quality`` score is at least ``min_score``, with all columns."""
    score = _make_scorer(docs, model)(col("text").cast("string"))
    return deduplicate_by_id(docs, "doc_id", "text").filter(score >= min_score)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as one flat array, plus per-text offsets.

    Tokens are words and runs of punctuation. The features are token 1- and 2-grams, plus 1- to
    3-grams of token shapes (case, digits, repetition of the previous token), which generalise to
    unseen words.
    """
    words = split_words(texts, _TOKEN_CLASSES)
    tokens = hash_words(words)
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    is_repeat = np.append(tokens == np.roll(tokens, 1), False)
    is_repeat[words.offsets] = False
    shape_codes = (
        1
        + _LETTER_KINDS[first_bytes]
        + 4 * _LETTER_KINDS[last_bytes]
        + np.uint64(16) * is_repeat[:-1]
    )
    shapes = mix64(np.where(_IS_PUNCTUATION[first_bytes], tokens, shape_codes))

    key_type = np.min_scalar_type((len(texts) + 1) * _FEATURES)
    keys = []
    for symbols, width in (
        (tokens, 1),
        (tokens, 2),
        (shapes, 1),
        (shapes, 2),
        (shapes, 3),
    ):
        hashes, doc_indices, _ = hash_ngrams(symbols, words.offsets, width)
        features = (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(key_type)
        keys.append(doc_indices.astype(key_type) << _FEATURE_BITS | features)
    keys = np.sort(np.concatenate(keys))
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_BITS
    )
    return (keys & _FEATURES - 1).astype(np.int32), offsets


def _small_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return text_chunks(batches, limit=2**18)


def _make_scorer(docs: DataFrame, model: QualityModel):
    limit_arrow_batch_size(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted_model = QualityModel(*model_broadcast.value)
        chunks = _small_chunks(pa.table({"text": texts}).to_batches())
        margins = [
            fitted_model.margins(*ngram_features(chunk["text"])) for chunk in chunks
        ]
        return pa.array(sigmoid(np.concatenate([[], *margins])))

    return score


def _count_features(labelled: DataFrame) -> np.ndarray:
    """Count documents per fold, class and feature. Each task emits one fixed-size array."""
    shape = (_FOLDS, 2, _FEATURES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64).ravel()
        for chunk in _small_chunks(batches):
            features, offsets = ngram_features(chunk["text"])
            fold_class_indices = (
                2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            )
            np.add.at(
                totals,
                np.repeat(fold_class_indices * _FEATURES, np.diff(offsets)) + features,
                1,
            )
        if totals.any():
            slices = [part.tobytes() for part in totals.reshape(_COUNT_SLICES, -1)]
            yield pa.record_batch(
                [np.arange(_COUNT_SLICES), slices], ["slice", "counts"]
            )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (part.as_py() for batch in batches for part in batch["counts"])
        total = sum(np.frombuffer(part, np.int64) for part in partial_counts)
        yield pa.record_batch(
            [[key[0].as_py()], [total.tobytes()]], ["slice", "counts"]
        )

    schema = "slice long, counts binary"
    slice_totals = (
        labelled.mapInArrow(count_partition, schema)
        .groupBy("slice")
        .applyInArrow(merge_counts, schema)
    )
    counts = np.zeros(shape, np.int64).reshape(_COUNT_SLICES, -1)
    for row in slice_totals.collect():
        counts[row.slice] = np.frombuffer(row.counts, np.int64)
    return counts.reshape(shape)


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, smoothed in proportion to class size so unseen features get 0."""
    neg_total, pos_total = counts.sum(1) + 1
    pos_fraction = pos_total / (neg_total + pos_total)
    return np.log1p(counts[1] / (2 * pos_fraction)) - np.log1p(
        counts[0] / (2 - 2 * pos_fraction)
    )


def _sample_training_data(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample documents in hash order up to the limits; return their feature sets, labels and folds.

    The bytes counted for each text are capped at the number of features, so a single very large
    document cannot exhaust the byte budget.
    """
    hashed = labelled.withColumn("draw", xxhash64("doc_id"))
    capped_size = least(octet_length("text"), lit(_FEATURES)).alias("size")
    candidates = (
        hashed.select("draw", capped_size).orderBy("draw").limit(max_rows).toArrow()
    )
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    sampled_docs = hashed.filter(
        col("draw") <= int(hashes[-1]) if len(hashes) else lit(False)
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _small_chunks(batches):
            features, offsets = ngram_features(chunk["text"])
            feature_sets = [
                features[start:end].tobytes() for start, end in pairwise(offsets)
            ]
            yield chunk.select(["draw", "label", "fold"]).append_column(
                "set", pa.array(feature_sets)
            )

    sample = sampled_docs.mapInArrow(
        featurise, "draw long, label int, fold long, set binary"
    )
    sample = sample.toArrow().sort_by("draw")
    feature_sets = (np.frombuffer(row.as_py(), np.int32) for row in sample["set"])
    return (
        np.fromiter(feature_sets, object),
        sample["label"].to_numpy(),
        sample["fold"].to_numpy(),
    )
