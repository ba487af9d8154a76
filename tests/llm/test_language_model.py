import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.building import documents, normalise_rows, make_edge_case_rows, words
from tillstream.llm.language_model import InterpolatedModel, fit_mixture

START, END = "start", "end"


def extract_ngrams(text: str, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + text.encode().lower().split() + [END]
    return list(zip(*(tokens[shift:] for shift in range(order))))


class ReferenceModel:
    """Dictionary-based reference implementation of ``InterpolatedModel`` with supplied weights."""

    def __init__(self, texts: list[str], weights: np.ndarray):
        self.weights = weights
        self.order = len(weights) - 1
        ngrams = [ngram for text in texts for ngram in extract_ngrams(text, self.order)]
        self.grams = Counter(ngram[i:] for ngram in ngrams for i in range(self.order))
        self.contexts = Counter(
            ngram[i:-1] for ngram in ngrams for i in range(self.order)
        )
        self.vocabulary = {ngram[-1] for ngram in ngrams}

    def probability(self, ngram: tuple) -> float:
        suffixes = [
            ngram[i:] for i in reversed(range(self.order)) if self.contexts[ngram[i:-1]]
        ]
        estimates = [
            self.grams[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes
        ]
        weights = self.weights[
            len(suffixes), self.contexts[suffixes[-1][:-1]].bit_length()
        ]
        return sum(
            map(math.prod, zip(weights, [1 / (len(self.vocabulary) + 1), *estimates]))
        )

    def report(self, text: str) -> tuple:
        ngrams = extract_ngrams(text, self.order)
        total = self.contexts[()]
        counts = [self.grams[ngram[-1:]] for ngram in ngrams]
        base_score = math.fsum(
            math.log10((c + 1) / (total + len(self.vocabulary) + 1)) for c in counts
        )
        score = math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, counts)), total, base_score, score


def make_markov_texts(count: int) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows from a noisy second-order Markov chain."""
    rng = random.Random(0)
    vocabulary = words("vocabulary", 13)

    def generate_text() -> str:
        word_ids = [rng.randrange(13), rng.randrange(13)]
        for _ in range(rng.randrange(80)):
            word_ids.append(
                sum(word_ids[-2:]) % 13 if rng.random() < 0.8 else rng.randrange(13)
            )
        return " ".join(
            rng.choice([str.title, str])(vocabulary[word_id]) for word_id in word_ids
        )

    return [(doc_id, generate_text()) for doc_id in range(count)]


@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 1 << 20), (3, 5000)])
def test_scores_match_reference_model(spark, order, shard_bytes):
    rows = make_markov_texts(300) + make_edge_case_rows()
    is_training = F.pmod("doc_id", F.lit(3)) != 1
    model = InterpolatedModel(
        documents(spark, rows), is_training, order, shard_bytes=shard_bytes
    )
    reference = ReferenceModel(
        [text for doc_id, text in normalise_rows(rows) if doc_id % 3 != 1],
        model.weights,
    )
    expected = [
        (doc_id, doc_id % 3 != 1, *reference.report(text))
        for doc_id, text in normalise_rows(rows)
    ]
    assert_same_rows(model.scores(), expected)

    ngrams = extract_ngrams(rows[0][1], order)
    for context in (
        ngrams[0][:-1],
        ngrams[-1][:-1],
        ("unknown", *ngrams[-1][1:-1])[: order - 1],
    ):
        next_tokens = [*reference.vocabulary, "unknown"]
        assert sum(
            reference.probability((*context, token)) for token in next_tokens
        ) == pytest.approx(1)


def test_weights_favour_ngram_order_that_predicts_held_out_text(spark):
    model = InterpolatedModel(
        documents(spark, make_markov_texts(800)), F.col("doc_id") >= 100
    )
    assert model.weights[3, 8, 3] > 0.85
    assert model.weights.sum(axis=2) == pytest.approx(1)
    held_out_df = (
        model.scores().filter("NOT trained").agg(F.sum("score"), F.sum("base_score"))
    )
    score, base_score = held_out_df.first()
    assert score > 0.6 * base_score


def test_expectation_maximisation_recovers_a_known_mixture():
    distributions = np.random.default_rng(0).dirichlet(np.ones(50), 3).T
    counts = 10**7 * distributions @ [0.1, 0.3, 0.6]
    assert fit_mixture(distributions, counts) == pytest.approx(
        [0.1, 0.3, 0.6], abs=1e-4
    )


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_scores_are_zero_without_training_data(spark, rows):
    model = InterpolatedModel(documents(spark, rows), F.lit(None).cast("boolean"))
    assert_same_rows(model.scores(), [(1, False, 3, 0, 0, 0.0, 0.0)][: len(rows)])
