"""Test the numerical kernels of the corpus operators against brute-force references, without Spark."""

from dataclasses import replace
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from gaugecast.llm.kernels import (
    arrays,
    attention,
    chaining,
    metric_space,
    output_codes,
    rans,
)
from gaugecast.llm.kernels.arrays import Ragged
from gaugecast.llm.kernels.edit_distance import within_edit_distance
from gaugecast.llm.kernels.passages import passage_features
from gaugecast.llm.kernels.text import Alphabet, code_points, split_words
from tests.llm.support import (
    apply_random_edits,
    levenshtein,
    make_random_words,
    tokenize_words,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
edge_case_texts = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x00\x1c\xa0aAbÉé😀", max_size=40),
    min_size=1,
    max_size=6,
)


def make_ragged(rows: list) -> Ragged:
    return Ragged.from_lists(pa.array(map(list, rows), pa.list_(pa.int64())))


@deterministic_settings
@given(edge_case_texts)
def test_word_hashes_are_equal_only_for_equal_words(texts):
    hashes = split_words(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    assert hashes.sizes.tolist() == [len(tokenize_words(text)) for text in texts]
    words = [word for text in texts for word in tokenize_words(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values, strict=True)))
    )


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=5),
        max_size=5,
    )
)
def test_varints_round_trip(rows):
    assert [
        row.tolist()
        for row in arrays.decode_varints(arrays.encode_varints(make_ragged(rows)))
    ] == rows


@deterministic_settings
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    batch_keys = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(batch_keys, []) == keys and all(
        prev[-1] != curr[0] for prev, curr in pairwise(batch_keys)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 5, 31])
def test_banded_edit_distance_matches_levenshtein(max_edits):
    rng, pairs = Random(max_edits), []
    for _ in range(400):
        line = rng.choices("abé", k=rng.randint(0, 10 + 2 * max_edits))
        pairs.append(
            sorted(
                (
                    line,
                    apply_random_edits(
                        line, rng.randint(0, 3 * max_edits + 1), rng, "a\0😀"
                    ),
                ),
                key=len,
            )
        )
    lines = code_points(pa.array(["".join(line) for pair in pairs for line in pair]))
    shorter_idx = 2 * np.arange(400)
    expected = [levenshtein(*pair) <= max_edits for pair in pairs]
    assert (
        within_edit_distance(lines, shorter_idx, shorter_idx + 1, max_edits).tolist()
        == expected
        and 0 < sum(expected) < 400
    )


def test_edit_distance_handles_long_lines_with_common_prefix_and_suffix():
    line = " ".join(make_random_words(0, 900))
    variants = [
        line,
        f"{line}##",
        f"{line[:9]}#{line[9:3000]}#{line[3001:]}",
        f"#{line[:50]}#{line[51:]}#",
    ]
    actual = within_edit_distance(
        code_points(pa.array([line, *variants])), np.zeros(4, int), np.arange(1, 5), 2
    )
    assert actual.tolist() == [True, True, True, False]


@deterministic_settings
@given(st.text("ab", max_size=9), st.text("abc", max_size=9))
def test_wavefront_edit_distance_matches_levenshtein(left, right):
    distance = levenshtein(left, right)
    assert chaining.edit_distance(left, right, limit=4) == (
        distance if distance <= 4 else None
    )


@deterministic_settings
@given(
    st.sets(
        st.builds(
            chaining.Anchor, st.integers(0, 90), st.integers(0, 90), st.integers(1, 12)
        ),
        max_size=8,
    )
)
def test_first_chain_has_highest_score(anchors):
    def score_chain(chain) -> float:
        gaps = [
            gap
            for a, b in pairwise(chain)
            for gap in (b.at - a.end, b.source_at - a.source_end)
        ]
        return (
            sum(anchor.size for anchor in chain) - chaining.GAP_COST * sum(gaps)
            if min(gaps, default=0) >= 0
            else -1
        )

    chains = list(chaining.collinear_chains(list(anchors)))
    all_chains = (
        chain
        for size in range(len(anchors) + 1)
        for chain in combinations(sorted(anchors), size)
    )
    assert score_chain(chains[0] if chains else []) == approx(
        max(map(score_chain, all_chains))
    )
    assert sorted(sum(chains, [])) == sorted(anchors)


@pytest.mark.parametrize("seed", range(12))
def test_pivot_join_has_no_false_negatives_or_false_positives(seed):
    """Each set is a small edit of a recent one, which produces chains, clusters and pairs right at the threshold."""
    rng, threshold = Random(seed), Fraction(4, 5)
    sets = [set(range(36))]
    while len(sets) < 150:
        sets.append(
            set(
                apply_random_edits(
                    sorted(rng.choice(sets[-9:])),
                    rng.randint(1, 5 + seed),
                    rng,
                    range(300),
                )
            )
        )
    is_left = np.array([rng.random() < 0.7 for _ in sets])
    is_right = [np.ones(150, bool), ~is_left, np.arange(150) % 3 > 0][seed % 3]
    points = metric_space.Points.of_sets(make_ragged(sets))
    labels = metric_space.Join(threshold).connect(points, is_left, is_right)
    matches = metric_space.Join(threshold, every_link=True).links(
        points, is_left, is_right
    )
    edges = {
        frozenset((pivot, member))
        for pivot, neighbors, _ in matches
        for member in neighbors
        if member != pivot
    }

    components = list(range(150))
    for a, b in combinations(range(150), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            if is_left[a] and is_right[b] or is_left[b] and is_right[a]:
                assert labels[a] == labels[b] and {a, b} in edges
            edges.discard({a, b})
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    assert not edges and all(
        components[member] == components[label] for member, label in enumerate(labels)
    )


@pytest.mark.parametrize(
    "n_ids, n_tokens", [(1, 1), (1, 100), (3, 33), (70_000, 3 * rans.MAX_BLOCK_IDS + 5)]
)
def test_rans_round_trips_full_and_partial_ranges(n_ids, n_tokens):
    ids = np.random.default_rng(0).zipf(1.2, n_tokens) % n_ids
    codec = rans.Codec(rans.scale_counts(np.bincount(ids)))
    frame = codec.encode(ids)
    assert np.array_equal(codec.decode(frame), ids)
    assert np.array_equal(
        codec.decode(frame, n_tokens // 3, n_tokens // 2 + 1),
        ids[n_tokens // 3 : n_tokens // 2 + 1],
    )
    entropy = -np.log2(np.bincount(ids)[ids] / n_tokens).sum()
    assert 8 * frame.payload.nbytes <= 1.01 * entropy


def test_rans_detects_corruption_and_decodes_unaffected_blocks():
    ids = np.random.default_rng(0).integers(50, size=2 * rans.MAX_BLOCK_IDS)
    codec = rans.Codec(rans.scale_counts(np.bincount(ids)))
    frame = codec.encode(ids)
    # Flip one bit to simulate corruption.
    corrupted = replace(
        frame, payload=frame.payload ^ (np.arange(len(frame.payload)) == 7)
    )
    with pytest.raises(rans.CorruptFrameError):
        codec.decode(corrupted)
    assert np.array_equal(
        codec.decode(corrupted, rans.MAX_BLOCK_IDS), ids[rans.MAX_BLOCK_IDS :]
    )
    with pytest.raises(ValueError, match="no frequency"):
        rans.Codec(rans.scale_counts(np.array([5, 0]))).encode(np.array([1]))


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 20])
def test_codewords_differ_in_at_least_half_their_bits(n_languages):
    codebook = output_codes.codewords(n_languages)
    assert (
        min((left != right).mean() for left, right in combinations(codebook, 2)) >= 0.5
    )


def test_decoding_corrects_single_bit_errors_and_weights_bits_by_reliability():
    codebook = output_codes.codewords(4)
    model = output_codes.LanguageModel(
        tuple("abcd"), codebook, np.full(codebook.shape, 1 / 7), np.empty(0)
    )
    flipped_logits = 3 * (2 * codebook[2] - 1) * (1 - 2 * np.eye(7))
    assert model.chances(flipped_logits).argmax(axis=1).tolist() == [2] * 7

    differing_bits = np.flatnonzero(codebook[0] != codebook[1])
    tied_logits = (
        3.0
        * (
            2
            * np.where(np.isin(range(7), differing_bits[:2]), codebook[0], codebook[1])
            - 1
        )[None]
    )
    assert model.chances(tied_logits)[0, 0] == approx(model.chances(tied_logits)[0, 1])
    model.reliability[1, differing_bits[:2]] = 0
    assert model.chances(tied_logits).argmax() == 1


@deterministic_settings
@given(edge_case_texts)
def test_features_are_independent_of_other_texts_in_batch(alphabet, texts):
    column = pa.array(texts, pa.string())
    assert np.array_equal(
        passage_features(column, 2)[len(texts) - 1], passage_features(column[-1:], 2)[0]
    )
    batch_features, single_features = (
        output_codes.ngram_features(batch, alphabet)[0]
        for batch in (column, column[-1:])
    )
    assert np.array_equal(batch_features[len(texts) - 1], single_features[0])


@pytest.fixture(scope="module")
def alphabet() -> Alphabet:
    return Alphabet()


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Ragged.of_sizes(rng.normal(size=(9, 5)), [1, 5, 3])
    labels = np.array([1.0, 0, 1])
    network = attention.Network(
        *(rng.normal(0, 0.4, param.shape) for param in attention.init_network(5, rng))
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = attention.forward(
            network._replace(**{name: getattr(network, name) + delta}), bags
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.gradients(network, bags, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (compute_loss(name, delta) - compute_loss(name, -delta)) / 2 == approx(
            (gradient * delta).sum(), rel=1e-5
        )
