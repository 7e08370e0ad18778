from collections import Counter
from math import log2
from random import Random
from statistics import fmean

import pytest

from gaugecast.llm.lm_scoring import cross_entropy_difference
from tests.llm.support import index_by_id, corpus, make_random_words, tokenize_words
from tests.support import assert_same_rows

END, UNKNOWN = " end", " unknown"


def brute_force_scores(
    rows: list[tuple], order: int, min_count: int, prior_weight: float
) -> list[tuple]:
    word_counts = Counter(
        word
        for _, text, in_target in rows
        if in_target
        for word in tokenize_words(text)
    )
    vocabulary = {word for word, n in word_counts.items() if n >= min_count}
    sequences = [
        (
            END,
            *(word if word in vocabulary else UNKNOWN for word in tokenize_words(text)),
            END,
        )
        for _, text, _ in rows
    ]

    def extract_ngrams(tokens: tuple) -> list[list[tuple]]:
        """Return the n-grams ending at each token after the leading boundary marker."""
        return [
            [tokens[pos - k : pos + 1] for k in range(min(order, pos + 1))]
            for pos in range(1, len(tokens))
        ]

    def compute_loss(tokens: tuple, training_docs: list[tuple]) -> float:
        ngram_counts = Counter(
            ngram
            for doc in training_docs
            for ngrams in extract_ngrams(doc)
            for ngram in ngrams
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        token_losses = []
        for unigram, *higher_order_ngrams in extract_ngrams(tokens):
            prob = (ngram_counts[unigram] + 1) / (
                context_counts[()] + len(vocabulary) + 2
            )
            for ngram in higher_order_ngrams:
                prob = (ngram_counts[ngram] + prior_weight * prob) / (
                    context_counts[ngram[:-1]] + prior_weight
                )
            token_losses.append(-log2(prob))
        return fmean(token_losses)

    results = []
    for i, ((doc_id, _, in_target), tokens) in enumerate(
        zip(rows, sequences, strict=True)
    ):
        training_indices = [k for k in range(len(rows)) if k != i]
        target_loss = compute_loss(
            tokens, [sequences[k] for k in training_indices if rows[k][2]]
        )
        background_loss = compute_loss(tokens, [sequences[k] for k in training_indices])
        counts = len(tokens) - 1, tokens.count(UNKNOWN)
        results.append(
            (
                doc_id,
                bool(in_target),
                *counts,
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    return results


@pytest.mark.parametrize("order, min_count", [(1, 1), (2, 2), (3, 9), (12, 2)])
def test_losses_match_leave_one_out_models(spark, order, min_count):
    rng = Random(0)
    words = [*"a A b c d é É e f".split(), *make_random_words(0, 200)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    rows = [
        (k, " ".join(rng.choices(words, weights, k=rng.randint(1, 90))), k % 3 == 0)
        for k in range(24)
    ]
    rows += [
        (30, None, True),
        (31, " \n", None),
        (None, "a b", True),
        rows[0],
        (32, "a b c " * 500, False),
    ]
    docs_df = corpus(spark, rows, "good boolean")
    scores_df = cross_entropy_difference(
        docs_df, "good", order, min_count, prior_weight=3
    )
    assert_same_rows(
        scores_df, brute_force_scores(rows, order, min_count, prior_weight=3)
    )


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rng = Random(1)
    topics = [make_random_words(1, 40), make_random_words(2, 40)]
    rows = [
        (k, " ".join(rng.choices(topics[k % 2], k=400_000 if k == 59 else 60)))
        for k in range(60)
    ]
    scores = index_by_id(
        cross_entropy_difference(corpus(spark, rows), "doc_id < 30 AND doc_id % 2 = 0")
    )
    assert (
        max(scores[k]["score"] for k in range(30, 60, 2))
        < 0
        < min(scores[k]["score"] for k in range(1, 60, 2))
    )
    assert scores[59]["n_tokens"] == 400_001


@pytest.mark.parametrize(
    "rows", [[(1, "a a b", False), (2, "b", False)], [(1, None, True)]]
)
def test_empty_target_makes_all_words_out_of_vocabulary(spark, rows):
    scores_df = cross_entropy_difference(
        corpus(spark, rows, "good boolean"), "good", prior_weight=3
    )
    assert_same_rows(scores_df, brute_force_scores(rows, 2, 2, prior_weight=3))
