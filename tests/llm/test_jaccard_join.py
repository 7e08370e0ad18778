from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from gaugecast.llm.jaccard_join import jaccard_components, jaccard_links
from tests.llm.support import (
    corpus,
    apply_random_edits,
    make_random_words,
    tokenize_words,
)
from tests.support import assert_same_rows


def build_shingle_sets(rows: list[tuple], width: int) -> dict[int, frozenset]:
    words_by_id = {doc_id: tokenize_words(text) for doc_id, text in rows}
    return {
        doc_id: frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        )
        for doc_id, words in words_by_id.items()
    }


def brute_force_clusters(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    sets = build_shingle_sets(rows, width)
    min_similarity = Fraction(str(threshold))
    roots = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets.keys() - {None}, 2):
        if (
            sets[a]
            and roots[a] != roots[b]
            and len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b])
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [(doc_id, len(sets[doc_id]), root) for doc_id, root in roots.items()]


def make_near_duplicate_texts(count: int) -> list[tuple]:
    """Repeatedly copy and edit a few texts to produce chains, dense clusters and near misses, with random ids."""
    rng = Random(0)
    texts = [
        make_random_words(seed, length) for seed, length in enumerate((4, 25, 90, 90))
    ]
    while len(texts) < count:
        texts.append(
            apply_random_edits(
                rng.choice(texts),
                rng.choice((0, 1, 1, 1, 2, 3)),
                rng,
                make_random_words(9, 20),
            )
        )
    return list(
        zip(rng.sample(range(-50, 950), count), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (1, 0.5)])
def test_components_match_brute_force(spark, width, threshold):
    rows = make_near_duplicate_texts(300)
    assert_same_rows(
        jaccard_components(corpus(spark, rows), width, threshold),
        brute_force_clusters(rows, width, threshold),
    )


def test_components_match_brute_force_when_regions_exceed_task_limit(cramped):
    rows = make_near_duplicate_texts(400)
    assert_same_rows(
        jaccard_components(corpus(cramped, rows), tile_shingles=1500),
        brute_force_clusters(rows, 5, 0.8),
    )


def test_lists_all_links_between_distinct_shingle_sets(spark):
    rows = make_near_duplicate_texts(200)
    members, links = jaccard_links(corpus(spark, rows), tile_shingles=3000)
    sets = build_shingle_sets(rows, 5)
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in sorted(sets.items(), reverse=True)
    }
    assert_same_rows(
        members,
        [
            (doc_id, len(shingles), canonical_ids[shingles])
            for doc_id, shingles in sets.items()
        ],
    )
    pairs = (
        (*sorted((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    )
    assert_same_rows(links, [pair for pair in pairs if pair[2] >= 0.8])


def test_edge_case_documents_and_pair_at_exact_threshold(spark):
    words = make_random_words(0, 12)
    long_doc_words = make_random_words(1, 150_000)
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:-1])),
        (3, " ".join(words[2:])),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    rows += [(7, "a b"), (8, "A\nB"), (9, "a"), (10, "É"), (11, "é"), (None, "a b")]
    rows += [(12, " ".join(long_doc_words)), (13, " ".join(long_doc_words[99:]))]
    actual = jaccard_components(corpus(spark, [*rows, rows[0], (9, None)]), 3, 0.9)
    assert_same_rows(actual, brute_force_clusters(rows, 3, 0.9))
    assert_same_rows(
        actual.where("component_id != doc_id").drop("n_shingles"),
        [(2, 1), (8, 7), (13, 12)],
    )
