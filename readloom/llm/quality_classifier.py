"""Score documents with an ordinal regression on hashed text features, trained on graded ratings.

All grades share one weight vector, which maps a text to a latent score. Ordered thresholds bin that score into grades:
P(grade >= k) = sigmoid(score - threshold_k) (McCullagh, "Regression Models for Ordinal Data"). The tail probabilities
are therefore monotonic in k, and one model supports filtering at any minimum grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readloom.llm.arrays import (
    as_lists,
    list_offsets,
    mix64,
    segment_ids,
    split_batches,
)
from readloom.llm.documents import labelled_sample, select_texts
from readloom.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from readloom.llm.words import WHITESPACE_TABLE, Words
from readloom.llm.workers import WorkerSingleton

# Character class of each byte: "a" for lowercase and non-ASCII, "A" for uppercase, "0" for digits, otherwise itself.
_KINDS = np.arange(256)
_KINDS[ord("a") : ord("z") + 1] = _KINDS[128:] = ord("a")
_KINDS[ord("A") : ord("Z") + 1], _KINDS[ord("0") : ord("9") + 1] = ord("A"), ord("0")
_REPEATED_PAIR, _LENGTH = 1 << 24, 1 << 25


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending training grades, a threshold between adjacent grades, and a weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def _extract_features(texts: pa.Array, num_buckets: int) -> SparseRows:
    """Hash words, word shapes, repeated bigrams and the length bin into features, each as sqrt(count / word count)."""
    words = Words(texts, WHITESPACE_TABLE)
    hashes = words.hashes()
    rows = segment_ids(words.counts)
    word_counts = words.counts
    shape_positions = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    )
    shapes = sum(
        _KINDS[words.original[positions]] << 8 * i
        for i, positions in enumerate(shape_positions)
    )
    bigrams = rows[1:] << 40 | (mix64(mix64(hashes[:-1]) + hashes[1:]) >> 24).astype(
        np.int64
    )
    bigrams = np.sort(bigrams[rows[1:] == rows[:-1]])
    repeat_rows = bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 40
    length_rows = segment_ids(np.maximum(word_counts, 1))
    length_bins = _LENGTH + np.log2(word_counts + 1).astype(np.int64)

    feature_keys = [
        hashes,
        shapes,
        np.full(len(repeat_rows), _REPEATED_PAIR),
        length_bins[length_rows],
    ]
    columns = np.concatenate(
        [(mix64(keys) >> 32) * num_buckets >> 32 for keys in feature_keys]
    ).astype(np.int64)
    cells = (
        np.concatenate([rows, rows, repeat_rows, length_rows]) * num_buckets + columns
    )
    cells, feature_counts = np.unique(cells, return_counts=True)
    row, column = np.divmod(cells, num_buckets)
    values = np.sqrt(feature_counts / np.maximum(word_counts, 1)[row]).astype(
        np.float32
    )
    return SparseRows(
        np.searchsorted(row, np.arange(len(word_counts) + 1)),
        column.astype(np.int32),
        values,
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    num_buckets: int = 1 << 18,
    penalty: float = 0.05,
) -> QualityModel:
    """Train a model on ``ratings`` (doc_id, grade). Grades are integers and need not be evenly spaced.

    At most ``max_examples`` rated documents are used (see ``labelled_sample``). Features are extracted on the executors
    and the model is fitted on the driver, with an L2 ``penalty`` on the weights. Without ratings, its only grade is 0.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            offsets, columns, values = _extract_features(batch["text"], num_buckets)
            feature_arrays = {
                "columns": as_lists(columns, offsets),
                "values": as_lists(values, offsets),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **feature_arrays}
            )

    sample = labelled_sample(docs, ratings, "grade", max_examples)
    schema = "doc_id bigint, label int, columns array<int>, values array<float>"
    examples = sample.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
    grades, ranks = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1, np.int32),
            np.empty(0),
            np.zeros(num_buckets),
        )
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    features = SparseRows(
        list_offsets(columns), columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return QualityModel(
        grades, *fit_cumulative_link(features, num_buckets, ranks, penalty)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score each row's full text without a shuffle and return (doc_id, expected_grade, tail_probability, kept).

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least ``min_probability``.
    A null text is scored as empty. Duplicate rows and null ids pass through, other columns are ignored, and empty
    input gives empty output.
    """
    shared_model = WorkerSingleton(docs.sparkSession, QualityModel, *astuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            local_model = shared_model.get()
            latent = _extract_features(batch["text"], len(local_model.weights)).times(
                local_model.weights
            )
            tail_probs = sigmoid(
                latent[:, None]
                - np.concatenate([[-np.inf], local_model.thresholds, [np.inf]])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": (-np.diff(tail_probs) * local_model.grades).sum(
                        axis=1
                    ),
                    "tail_probability": tail_probs[
                        :, np.searchsorted(local_model.grades, min_grade)
                    ],
                }
            )

    scores = select_texts(docs).mapInArrow(
        score_batches, "doc_id bigint, expected_grade double, tail_probability double"
    )
    return scores.withColumn("kept", scores["tail_probability"] >= min_probability)
