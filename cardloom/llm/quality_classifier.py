"""Document quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features for its hashed token n-grams. Features are scaled by their log-count
ratio between the two classes, the vector is L2-normalised, and a linear hinge-loss model is fitted by dual coordinate
descent (Hsieh et al., 2008). Feature counts use all labelled documents. SVM training and Platt scaling, which converts
margins to probabilities, use a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    transform,
    xxhash64,
)

from cardloom.llm.arrays import combine_hashes, chunk_by_size, find_runs
from cardloom.llm.documents import extract_matches
from cardloom.llm.linear_svm import fit_hinge, fit_platt_scaling, sigmoid
from cardloom.operators.tasks import Batches, map_batches

# Above this many labels, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_LABELS = 2_000_000

# A run of letters and digits, or of other visible characters. Case is preserved because all caps is a quality signal.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
# Sentinel for a token equal to the previous one, so that repetition is encoded the same way for every word.
_REPEAT_MARKER = 1 << 32
_TOKENS_PER_BATCH = 1 << 16
_COUNT_SLICES = 64
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters and training limits for the quality classifier.

    ``max_fit_rows`` and ``max_fit_bytes`` (of text) limit the sample of whole documents used for training in a
    single task. ``cost`` weights the hinge loss against the regularisation term, and ``smoothing`` is added to
    every count.
    """

    max_ngram: int = 3
    hash_bits: int = 20
    smoothing: float = 4.0
    cost: float = 1.0
    max_fit_rows: int = 20_000
    max_fit_bytes: int = 32 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram. The calibration is folded into ``weights`` and ``bias``."""

    settings: ClassifierSettings
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``docs``.

        Each row is scored independently on its full text. Null and empty texts have no n-grams and are scored from
        the bias alone. L2 normalisation keeps the scores of very long texts comparable. Duplicate rows are each
        scored, other columns are ignored, and empty input produces empty output.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            (self.ratios * self.weights, self.ratios**2)
        )
        settings, bias = self.settings, self.bias

        def score_partition(batches: Batches) -> Batches:
            for batch, row_ids, features in _featurise_batches(batches, settings):
                dot_products, squared_norms = (
                    np.bincount(row_ids, values[features], len(batch))
                    for values in broadcast_params.value
                )
                margins = (
                    dot_products
                    / np.sqrt(np.where(squared_norms > 0, squared_norms, 1))
                    + bias
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(margins)}
                )

        tokenised = docs.select(col("doc_id").cast("bigint"), _hash_tokens())
        return map_batches(tokenised, score_partition, "doc_id bigint, score double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train on the documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Other labels, null ids and ids with conflicting labels are ignored. Duplicate labels count once, while duplicate
    documents count once per occurrence. If either class is missing, as with empty input, every text is scored with
    the smoothed prior of label 1. The model depends on the rows and the seed, not on row order or partitioning.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("share"))
    )
    valid_labels = valid_labels.filter("share IN (0, 1)").selectExpr(
        "doc_id", "int(share) AS label"
    )
    if labels.count() <= MAX_BROADCAST_LABELS:
        valid_labels = broadcast(valid_labels)
    examples = docs.select("doc_id", "text").join(valid_labels, "doc_id")
    counts = docs.sparkSession.sparkContext.broadcast(
        _count_features_by_class(examples.select("label", _hash_tokens()), settings)
    )

    def fit_partition(batches: Batches) -> Batches:
        vectors, sample_labels = [], []
        for batch, row_ids, features in _featurise_batches(batches, settings):
            vectors += np.split(
                features.astype(np.int32),
                np.searchsorted(row_ids, np.arange(1, len(batch))),
            )
            sample_labels += batch["label"].to_pylist()
        ratios, weights, bias = _fit_sample(
            vectors, np.array(sample_labels, int), counts.value, settings
        )
        yield pa.record_batch(
            {
                "ratios": [ratios.tobytes()],
                "weights": [weights.tobytes()],
                "bias": [bias],
            }
        )

    sample = (
        _sample_examples(examples, settings)
        .select("ticket", "label", _hash_tokens())
        .repartition(1)
    )
    model_df = map_batches(
        sample.sortWithinPartitions("ticket"),
        fit_partition,
        "ratios binary, weights binary, bias double",
    )
    ratios, weights, bias = model_df.first() or (
        bytes(4 << settings.hash_bits),
    ) * 2 + (0.0,)
    return QualityModel(
        settings,
        np.frombuffer(ratios, np.float32),
        np.frombuffer(weights, np.float32),
        bias,
    )


def _hash_tokens() -> Column:
    return transform(
        extract_matches("text", _TOKEN_PATTERN), lambda token: F.hash(token)
    ).alias("tokens")


def _featurise_batches(
    batches: Batches, settings: ClassifierSettings
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches with the row and feature indices of their nonzero features, sorted by row, then feature."""
    for input_batch in batches:
        for row_slice in chunk_by_size(
            input_batch["tokens"].value_lengths().to_numpy(), _TOKENS_PER_BATCH
        ):
            batch = input_batch[row_slice]
            tokens = (
                batch["tokens"].flatten().to_numpy().view(np.uint32).astype(np.uint64)
            )
            row_ids = np.repeat(np.arange(len(batch)), batch["tokens"].value_lengths())
            tokens[1:][
                (tokens[1:] == tokens[:-1]) & (row_ids[1:] == row_ids[:-1])
            ] = _REPEAT_MARKER
            ngram_hashes = np.zeros(len(tokens) + 1, np.uint64)
            keys = []
            for offset in range(settings.max_ngram):
                ngram_hashes = combine_hashes(ngram_hashes[:-1], tokens[offset:])
                packed_keys = row_ids[offset:] << settings.hash_bits | (
                    ngram_hashes >> 64 - settings.hash_bits
                ).view(np.int64)
                keys.append(
                    packed_keys[row_ids[offset:] == row_ids[: len(ngram_hashes)]]
                )
            keys = np.sort(np.concatenate(keys))
            keys = keys[find_runs(keys)[0]]
            yield batch, keys >> settings.hash_bits, keys & (
                1 << settings.hash_bits
            ) - 1


def _count_features_by_class(
    examples: DataFrame, settings: ClassifierSettings
) -> np.ndarray:
    """Compute each feature's document frequency per class. Partial counts from each task are summed by slice."""
    size = 2 << settings.hash_bits
    schema = "slice bigint, counts binary"

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for batch, row_ids, features in _featurise_batches(batches, settings):
            np.add.at(
                counts,
                batch["label"].to_numpy()[row_ids] << settings.hash_bits | features,
                1,
            )
        slices = [part.tobytes() for part in np.split(counts, _COUNT_SLICES)]
        yield pa.record_batch({"slice": np.arange(_COUNT_SLICES), "counts": slices})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size // _COUNT_SLICES, np.int64)
        for batch in batches:
            total += sum(
                np.frombuffer(part, np.int64) for part in batch["counts"].to_pylist()
            )
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "counts": [total.tobytes()]}
        )

    totals = np.zeros((_COUNT_SLICES, size // _COUNT_SLICES), np.int64)
    for slice_id, counts in (
        map_batches(examples, count_partition, schema)
        .groupBy("slice")
        .applyInArrow(merge_counts, schema)
        .collect()
    ):
        totals[slice_id] = np.frombuffer(counts, np.int64)
    return totals.reshape(2, -1)


def _sample_examples(examples: DataFrame, settings: ClassifierSettings) -> DataFrame:
    """Sample the distinct examples with the lowest seeded hash (``ticket``), up to the row and byte limits."""
    hashed = examples.withColumn(
        "ticket", xxhash64(lit(settings.seed), "doc_id", "text")
    )
    sizes = hashed.select("ticket", coalesce(octet_length("text"), lit(0))).distinct()
    hashes, sizes = (
        np.array(sizes.orderBy("ticket").take(settings.max_fit_rows), np.int64)
        .reshape(-1, 2)
        .T
    )
    selected = hashes[np.cumsum(sizes) - sizes < settings.max_fit_bytes]
    return hashed.filter(
        col("ticket") <= int(selected[-1]) if len(selected) else lit(False)
    ).dropDuplicates(["ticket"])


def _fit_sample(
    vectors: list[np.ndarray],
    labels: np.ndarray,
    counts: np.ndarray,
    settings: ClassifierSettings,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model and return its ratios, weights and bias.

    Calibration rows are held out from SVM training when both classes have enough examples.
    """
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        zeros = np.zeros(counts.shape[1], np.float32)
        return zeros, zeros, float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))

    train_idx = calibration_idx = np.arange(len(labels))
    if class_sizes.min() >= _CALIBRATION_STRIDE:
        calibration_idx = np.concatenate(
            [np.flatnonzero(labels == label)[::_CALIBRATION_STRIDE] for label in (0, 1)]
        )
        train_idx = np.setdiff1d(train_idx, calibration_idx)
    totals = counts.sum(axis=1)

    def scale_features(row: int) -> tuple[np.ndarray, np.ndarray]:
        """Scale a row's features using leave-one-out counts, so that its rare n-grams do not leak its label."""
        loo_counts = counts[:, vectors[row]]
        loo_counts[labels[row]] -= 1
        values = log_count_ratios(loo_counts, totals, settings.smoothing)
        return vectors[row], values / (np.linalg.norm(values) or 1)

    train_rows = [scale_features(row) for row in train_idx]
    weights, bias = fit_hinge(
        train_rows,
        2 * labels[train_idx] - 1,
        counts.shape[1],
        settings.cost,
        settings.seed,
    )
    margins = np.array(
        [
            weights[features] @ values + bias
            for features, values in map(scale_features, calibration_idx)
        ]
    )
    slope, intercept = fit_platt_scaling(margins, labels[calibration_idx])
    ratios = log_count_ratios(counts, totals, settings.smoothing)
    return ratios, (slope * weights).astype(np.float32), slope * bias + intercept


def log_count_ratios(
    counts: np.ndarray, totals: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency under label 1 to that under label 0.

    Smoothing is split between the classes in proportion to their ``totals``, so an unseen feature has log ratio 0.
    """
    frequencies = counts / np.maximum(totals, 1)[:, None] + 2 * smoothing / max(
        totals.sum(), 1
    )
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)
