"""Document scoring with an n-gram model smoothed by deleted interpolation.

Based on Jelinek and Mercer, "Interpolated estimation of Markov source parameters from sparse data"
(1980). A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimates of each order. The weights depend on the *bucket* of its context: the longest context
seen in training, and that context's count on a log2 scale. They are fitted by
expectation-maximisation on a fold of the training documents that is held out from the counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.documents import select_texts
from tillstream.llm.ngram_counts import (
    CorpusStats,
    CountedDocuments,
    NgramCounts,
    DocumentRole,
)

_FREQUENCY_BUCKETS = 64

# Held-out tokens are grouped by their estimates, each quantised to a quarter of a bit and stored in
# one byte. This bounds a bucket's histogram regardless of fold size. Scores are not quantised.
_LEVELS_PER_BIT = 4
_ZERO_LEVEL = 255


class InterpolatedModel:
    """An n-gram model of the given ``order``, trained on ``docs`` where ``is_training`` is true.

    One in ``folds`` training documents, chosen by a hash of ``doc_id``, is held out to tune the
    weights and then added back to the counts. Tokens are split on ASCII whitespace, with A to Z
    lower-cased, plus one end token per text. All out-of-vocabulary tokens share one entry in the
    uniform distribution. ``shard_bytes`` of text are counted at a time; higher values produce
    fewer, larger shuffle records.

    ``weights[k, f]`` holds the weights of the uniform distribution and of orders 1 and up, for a
    context seen up to order k with a count in ``[2 ** (f - 1), 2 ** f)``.
    """

    def __init__(
        self,
        docs: DataFrame,
        is_training: Column,
        order: int = 3,
        folds: int = 10,
        shard_bytes: int = 2 << 20,
    ):
        in_tuning_fold = (
            F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(folds)) == 0
        )
        role = (
            F.when(is_training & in_tuning_fold, DocumentRole.TUNING.value)
            .when(is_training, DocumentRole.RETAINED.value)
            .otherwise(DocumentRole.UNCOUNTED.value)
        )
        self._counts = NgramCounts(
            select_texts(docs, role.alias("role")), order, shard_bytes
        )
        self.weights = _fit_weights(self._counts)

    def scores(self) -> DataFrame:
        """Return one row per document with its ``score``, the log10 probability of the full text.

        ``trained`` marks documents in the training set. ``n_known`` of a document's ``n_tokens``
        occur among the ``train_tokens``. ``base_score`` is a baseline score from a unigram model
        with add-one smoothing.

        Null or empty texts have only the end token, and long texts are not truncated. Rows with a
        null ``doc_id`` are dropped. Duplicate rows are each counted and reported. A null
        ``is_training`` is treated as false, and all scores are 0 if there is no training text.
        Other columns are ignored, and empty input gives empty output.
        """
        score_fn = partial(
            _score,
            corpus=self._counts.training,
            distinct_tokens=self._counts.distinct_tokens,
            weights=self.weights,
        )
        return self._counts.map_all(
            score_fn,
            "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting rows by ``counts``.

    Each column gets a pseudocount of one, so no weight is ever 0.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = weights * (counts / (estimates @ weights) @ estimates) + 1
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < 1e-7:
            return weights


def _estimate_token_probabilities(
    docs: CountedDocuments, corpus: CorpusStats
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's highest usable order, frequency bucket and per-order estimates."""
    context_counts = docs.context_counts(corpus)
    max_order = np.count_nonzero(context_counts, axis=0)
    _, freq_bucket = np.frexp(context_counts[max_order - 1, np.arange(len(max_order))])
    return max_order, freq_bucket, docs.counts / np.maximum(context_counts, 1)


def _fit_weights(counts: NgramCounts) -> np.ndarray:
    retained_stats = counts.retained
    uniform_prob = 1 / (counts.distinct_tokens + 1)

    def count_events(docs: CountedDocuments) -> pa.Table:
        max_order, freq_bucket, estimates = _estimate_token_probabilities(
            docs, retained_stats
        )
        levels = np.zeros((len(max_order), 8), np.uint8)
        bits = -np.log2(np.maximum(estimates, 2 ** (-_ZERO_LEVEL / _LEVELS_PER_BIT)))
        levels[:, : len(estimates)] = np.rint(bits.T * _LEVELS_PER_BIT)
        events = {
            "longest": max_order,
            "frequency": freq_bucket,
            "levels": levels.view("<i8").ravel(),
        }
        return (
            pa.table(events)
            .group_by(events, use_threads=False)
            .aggregate([([], "count_all")])
        )

    def fit_bucket(events: pa.Table) -> pa.Table:
        events = events.sort_by("levels")
        levels = events["levels"].to_numpy().view(np.uint8).reshape(-1, 8)
        levels = levels[:, : events["longest"][0].as_py()]
        estimates = np.where(
            levels == _ZERO_LEVEL, 0, 0.5 ** (levels / _LEVELS_PER_BIT)
        )
        weights = fit_mixture(
            np.insert(estimates, 0, uniform_prob, axis=1), events["count"].to_numpy()
        )
        bucket = events.select(["longest", "frequency"]).slice(0, 1)
        return bucket.append_column("weights", pa.array([weights]))

    fitted_buckets = (
        counts.map_tuning(
            count_events, "longest long, frequency int, levels long, count_all long"
        )
        .groupBy("longest", "frequency", "levels")
        .agg(F.sum("count_all").alias("count"))
        .groupBy("longest", "frequency")
        .applyInArrow(fit_bucket, "longest long, frequency int, weights array<double>")
    )
    # Orders with no tuning data keep equal weights. Within an order, a bucket with no tuning data
    # is forward-filled from the nearest lower-frequency bucket.
    order_mask = np.tri(counts.order + 1)
    weights = np.repeat(
        (order_mask / order_mask.sum(axis=1)[:, None])[:, None],
        _FREQUENCY_BUCKETS,
        axis=1,
    )
    for max_order, freq_bucket, bucket_weights in sorted(fitted_buckets.collect()):
        weights[max_order, freq_bucket:, : max_order + 1] = bucket_weights
    return weights


def _score(
    docs: CountedDocuments,
    corpus: CorpusStats,
    distinct_tokens: int,
    weights: np.ndarray,
) -> pa.Table:
    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(docs.lengths)[:-1])

    max_order, freq_bucket, estimates = _estimate_token_probabilities(docs, corpus)
    interpolated_probs = sum(
        weights[max_order, freq_bucket, order] * estimate
        for order, estimate in enumerate([1 / (distinct_tokens + 1), *estimates])
    )
    add_one_probs = (docs.counts[0] + 1) / (corpus.tokens + distinct_tokens + 1)
    return pa.table(
        {
            "doc_id": docs.doc_ids,
            "trained": np.full(len(docs.doc_ids), docs.role != DocumentRole.UNCOUNTED),
            "n_tokens": docs.lengths,
            "n_known": sum_per_doc(np.sign(docs.counts[0])),
            "train_tokens": np.full(len(docs.doc_ids), corpus.tokens),
            "base_score": sum_per_doc(np.log10(add_one_probs)),
            "score": sum_per_doc(np.log10(interpolated_probs)),
        }
    )
