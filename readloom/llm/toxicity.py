"""Score toxicity with a k-nearest-neighbour (k-NN) classifier using TF-IDF cosine similarity.

With a full vocabulary, similarity is dominated by topic, and a few insults have little effect. So, as is usual for
k-NN text classification (Yang and Pedersen, "A Comparative Study on Feature Selection in Text Categorization"), only
terms correlated with the label are selected as features; all others share one out-of-vocabulary (OOV) dimension. Terms
are words and word stems. Their document frequencies are computed over the whole corpus.

The search is exact. Each posting list is split into blocks that store their maximum weight (Ding and Suel, "Faster
Top-k Document Retrieval Using Block-Max Indexes"), and blocks whose upper bound is below the k-th best score are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.llm.arrays import (
    as_lists,
    list_offsets,
    offsets_of,
    segment_ids,
    concat_ranges,
    split_batches,
)
from readloom.llm.documents import labelled_sample, select_texts
from readloom.llm.ordinal import SparseRows, fit_cumulative_link
from readloom.llm.words import PUNCTUATION_TABLE, Words
from readloom.llm.workers import WorkerSingleton
from readloom.storage import materialize, scratch_scope

BLOCK_SIZE = 128
STEM_LETTERS = 5
# Z-score of the Wilson interval: how many standard errors a term's toxic rate must lie above the selection threshold.
_CONFIDENCE = 3.0
# Added to a neighbour's cosine distance, so that an identical example does not get an infinite weight.
_SMOOTHING = 0.05
_DIGITS = 12
_VOTES_SCHEMA = """doc_id bigint, vote double, terms array<string>,
            neighbours array<struct<doc_id: bigint, toxic: int, cosine: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: the selected terms, their IDF weights, the example vectors and the calibration parameters.

    ``examples`` has doc_id, label, columns and values. Its row order breaks ties between neighbours.
    """

    terms: pa.Array
    idf: np.ndarray
    examples: pa.Table
    k: int
    slope: float = 0.0
    intercept: float = 0.0


class BlockMaxIndex:
    """An inverted index over unit vectors that stores the maximum weight of each term per block of vectors."""

    def __init__(self, vectors: SparseRows, num_features: int, block: int = BLOCK_SIZE):
        rows = segment_ids(np.diff(vectors.offsets))
        self._block = block
        self._blocks = (len(vectors.offsets) - 1) // block + 1
        keys = vectors.columns.astype(np.int64) * self._blocks + rows // block
        order = np.argsort(keys, kind="stable")
        self._slots = rows[order] % block
        self._weights = vectors.values[order]
        self._starts = offsets_of(
            np.bincount(keys, minlength=num_features * self._blocks)
        )
        self._maxima = np.zeros((num_features, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), keys, vectors.values)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and cosines of the ``k`` nearest vectors sharing a query term. Ties go to the earlier row."""
        upper_bounds = weights @ self._maxima[terms] + 10.0**-_DIGITS
        pending, batch_size = np.argsort(-upper_bounds), 4
        rows = np.empty(0, np.int64)
        cosines = np.empty(0)
        threshold = 2 * 10.0**-_DIGITS
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            keys = (terms[:, None].astype(np.int64) * self._blocks + blocks).ravel()
            lengths = self._starts[keys + 1] - self._starts[keys]
            postings, (term_idx, block_idx) = concat_ranges(
                self._starts[keys], lengths
            ), np.divmod(segment_ids(lengths), len(blocks))
            scores = np.bincount(
                block_idx * self._block + self._slots[postings],
                self._weights[postings] * weights[term_idx],
            )
            scores = scores.round(_DIGITS)
            hits = np.flatnonzero(scores >= threshold)
            rows = np.append(
                rows, blocks[hits // self._block] * self._block + hits % self._block
            )
            cosines = np.append(cosines, scores[hits])
            top_k = np.lexsort((rows, -cosines))[:k]
            rows, cosines = rows[top_k], cosines[top_k]
            threshold = cosines[-1] if len(rows) == k else threshold
        return rows, cosines


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and term id of each occurrence, plus the vocabulary. Stems have a ``*`` suffix."""
    words = Words(pc.utf8_lower(texts), PUNCTUATION_TABLE)
    rows = segment_ids(words.counts)
    tokens = words.strings().dictionary_encode()
    stems = pc.utf8_replace_slice(
        tokens.dictionary, STEM_LETTERS, 1 << 30, "*"
    ).dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    has_stem = (pc.utf8_length(tokens.dictionary).to_numpy() > STEM_LETTERS)[token_ids]
    stem_ids = stems.indices.to_numpy()[token_ids[has_stem]] + len(tokens.dictionary)
    terms = pa.concat_arrays([tokens.dictionary, stems.dictionary])
    return np.append(rows, rows[has_stem]), np.append(token_ids, stem_ids), terms


def _build_tfidf_vectors(
    texts: pa.Array, terms: pa.Array, idf: np.ndarray
) -> SparseRows:
    """Build L2-normalized TF-IDF vectors with sublinear TF. The last dimension is OOV and is set for every text."""
    rows, term_ids, batch_terms = _extract_terms(texts)
    oov_idx = len(terms)
    feature_ids = (
        pc.index_in(batch_terms, terms).fill_null(oov_idx).to_numpy()[term_ids]
    )
    keys = np.append(
        rows * (oov_idx + 1) + feature_ids,
        np.arange(len(texts)) * (oov_idx + 1) + oov_idx,
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_idx, col_idx = np.divmod(keys, oov_idx + 1)
    values = (1 + np.log(counts)) * idf[col_idx]
    values /= np.sqrt(np.bincount(row_idx, values**2))[row_idx]
    return SparseRows(
        np.searchsorted(row_idx, np.arange(len(texts) + 1)),
        col_idx.astype(np.int32),
        values,
    )


def _select_discriminative_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> pa.Array:
    """Select the terms that at least double the odds of the toxic label, based on the Wilson lower bound."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 << 20):
            rows, term_ids, terms = _extract_terms(batch["text"])
            term_idx, row_idx = np.divmod(
                np.unique(term_ids * np.int64(len(batch)) + rows, return_counts=True)[
                    0
                ],
                len(batch),
            )
            toxic_counts = np.bincount(
                term_idx[batch["label"].to_numpy()[row_idx] > 0], minlength=len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "seen": np.bincount(term_idx, minlength=len(terms)),
                    "toxic": toxic_counts,
                }
            )

    z = _CONFIDENCE
    lower_bound = f"(toxic + {z * z / 2} - {z} * sqrt(toxic * (1 - toxic / seen) + {z * z / 4})) / (seen + {z * z})"
    selected_terms = (
        examples.mapInArrow(count_terms, "term string, seen bigint, toxic bigint")
        .filter("seen > 0")
        .groupBy("term")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .selectExpr("term", f"{lower_bound} AS least_share")
        .filter(F.col("least_share") > 2 * toxic_rate / (1 + toxic_rate))
        .orderBy(F.desc("least_share"), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in selected_terms.collect()], pa.string())


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _build_tfidf_vectors(
                    batch["text"], terms, np.ones(len(counts))
                ).columns,
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"dimension": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    totals = (
        select_texts(docs)
        .mapInArrow(count_doc_freqs, "dimension bigint, seen bigint")
        .groupBy("dimension")
        .sum("seen")
    )
    doc_freqs = np.zeros(len(terms) + 1)
    for feature_id, doc_count in totals.collect():
        doc_freqs[feature_id] = doc_count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))


def _build_example_vectors(
    examples: DataFrame, terms: pa.Array, idf: np.ndarray
) -> pa.Table:
    """Vectorize the examples and sort by top-weighted term (to tighten block bounds), term count and text hash."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            offsets, columns, values = _build_tfidf_vectors(batch["text"], terms, idf)
            output_batch = batch.drop_columns("text").append_column(
                "columns", as_lists(columns, offsets)
            )
            yield output_batch.append_column("values", as_lists(values, offsets))

    vectors = examples.selectExpr(
        "doc_id", "label", "xxhash64(text) AS lot", "text"
    ).mapInArrow(
        vectorize,
        "doc_id bigint, label int, lot bigint, columns array<int>, values array<double>",
    )
    vectors = vectors.selectExpr(
        "*", "columns[array_position(values, array_max(values)) - 1] AS heaviest"
    )
    sort_keys = [("heaviest", "ascending"), ("size", "ascending"), ("lot", "ascending")]
    table = vectors.withColumn("size", F.size("columns")).toArrow().sort_by(sort_keys)
    return table.select(["doc_id", "label", "columns", "values"]).combine_chunks()


class _KnnVoter:
    def __init__(self, terms: pa.Array, idf: np.ndarray, examples: pa.Table, k: int):
        self._terms, self._idf, self._k = terms, idf, k
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["label"].to_numpy()
        columns, values = (
            examples[name].combine_chunks() for name in ("columns", "values")
        )
        vectors = SparseRows(
            list_offsets(columns),
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )
        self._index = BlockMaxIndex(vectors, len(idf))

    def vote(self, batch: pa.RecordBatch, leave_own_out: bool) -> pa.RecordBatch:
        offsets, columns, values = _build_tfidf_vectors(
            batch["text"], self._terms, self._idf
        )
        cache, neighbours = {}, []
        for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), pairwise(offsets)):
            cache_key = (columns[start:end].tobytes(), values[start:end].tobytes())
            if cache_key not in cache:
                cache[cache_key] = self._index.nearest(
                    columns[start:end], values[start:end], self._k + leave_own_out
                )
            rows, cosines = cache[cache_key]
            selection = (
                np.flatnonzero(self._ids[rows] != doc_id)[: self._k]
                if leave_own_out
                else slice(None)
            )
            neighbours.append((rows[selection], cosines[selection]))

        counts = np.array([len(rows) for rows, _ in neighbours])
        rows, cosines = map(np.concatenate, zip(*neighbours))
        weights = 1 / (1 - cosines + _SMOOTHING)
        query_idx = segment_ids(counts)
        toxic_weight, total_weight = (
            np.bincount(query_idx, w, len(batch))
            for w in (weights * self._labels[rows], weights)
        )
        fields = {
            "doc_id": self._ids[rows],
            "toxic": self._labels[rows],
            "cosine": cosines,
        }
        matched_terms = self._terms.take(columns[columns < len(self._terms)])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "vote": toxic_weight / np.where(counts, total_weight, 1),
                "terms": as_lists(matched_terms, offsets - np.arange(len(offsets))),
                "neighbours": as_lists(
                    pa.record_batch(fields).to_struct_array(), offsets_of(counts)
                ),
            }
        )


def _compute_votes(
    docs: DataFrame, model: ToxicityModel, leave_own_out: bool = False
) -> DataFrame:
    voter = WorkerSingleton(
        docs.sparkSession, _KnnVoter, model.terms, model.idf, model.examples, model.k
    )

    def vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            voter.get().vote(batch, leave_own_out) for batch in split_batches(batches)
        )

    return select_texts(docs).mapInArrow(vote_batches, _VOTES_SCHEMA)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic curve (Platt scaling) to the examples' leave-one-out votes, plus one pseudo-example per class."""
    loo_votes = (
        _compute_votes(examples, model, leave_own_out=True)
        .select("doc_id", "vote")
        .toArrow()
        .sort_by("doc_id")
    )
    votes = np.append(loo_votes["vote"].to_numpy(), [0, 1])
    labels = np.append(model.examples.sort_by("doc_id")["label"].to_numpy(), [0, 1])
    features = SparseRows(
        np.arange(len(votes) + 1), np.zeros(len(votes), np.int32), votes
    )
    thresholds, weights = fit_cumulative_link(
        features, 1, labels, penalty=0.01, tolerance=1e-10
    )
    return replace(model, slope=float(weights[0]), intercept=-float(thresholds[0]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit the model on ``labels`` (doc_id, toxic), where a value above 0 means toxic.

    The model holds at most ``max_examples`` examples (see ``labelled_sample``) and ``max_terms`` terms, which bounds
    the data collected and broadcast. Examples are deduplicated by text and labelled toxic if at least half of the
    duplicates are.
    """
    with scratch_scope(docs.sparkSession):
        by_text = labelled_sample(docs, labels, "toxic", max_examples).groupBy("text")
        deduplicated = by_text.agg(
            F.min("doc_id").alias("doc_id"),
            F.expr("int(avg(int(label > 0)) >= 0.5) AS label"),
        )
        examples = materialize(deduplicated, "examples")
        terms = _select_discriminative_terms(
            examples, examples.agg(F.avg("label")).first()[0] or 0.0, max_terms
        )
        idf = _compute_idf(docs, terms)
        return _calibrate(
            ToxicityModel(terms, idf, _build_example_vectors(examples, terms, idf), k),
            examples,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, vote, terms, neighbours, score) for every row, using only its full text and without a shuffle.

    ``vote`` is the toxic fraction of the nearest examples, weighted by inverse distance, and ``score`` is the
    calibrated probability. ``terms`` (the discriminative terms in the text) and ``neighbours`` (with their labels and
    cosine similarities) explain the score. The vote is 0 if the model has no examples.

    A null or empty text is scored like any other text without discriminative terms. Duplicate rows and null ids pass
    through, other columns are ignored, and empty input produces empty output.
    """
    return _compute_votes(docs, model).withColumn(
        "score", 1 / (1 + F.exp(-model.intercept - model.slope * F.col("vote")))
    )
