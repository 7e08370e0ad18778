"""Tests that large groups of similar texts avoid all-pairs matching without missing passages. Texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gaugecast.llm import substring_dedup
from gaugecast.llm.kernels import repeats
from tests.llm.support import corpus, make_random_words
from tests.llm.test_screening import (
    FINDER,
    encode_words,
    batches_to_rows,
    make_words_with_run,
)
from tests.llm.test_substring_dedup import replace_words
from tests.support import to_dicts

N_RUNS, N_COPIES = 100, 120


def expand_word_runs(*runs: tuple[str, int]) -> list[str]:
    return [word for word, length in runs for _ in range(length)]


@pytest.fixture(scope="module")
def crowd(spark) -> tuple[list[dict], list[dict]]:
    """The short-seed matches and repeated passages found in a corpus of many similar texts."""
    texts = {
        doc_id: make_words_with_run(f"d{doc_id}", 25 + doc_id % 15)
        for doc_id in range(N_RUNS)
    }
    texts |= {
        200: expand_word_runs(("la", 25), ("a", 2), ("mi", 30)),
        201: expand_word_runs(("la", 25), ("b", 3), ("mi", 30)),
        202: make_words_with_run("long", 70),
        203: expand_word_runs(("la", 30), ("c", 5), ("la", 30)),
        204: expand_word_runs(
            ("la", 45), ("d", 1), ("one", 1), ("two", 1), ("e", 1), ("three", 1)
        ),
        205: expand_word_runs(
            ("la", 45), ("f", 1), ("one", 1), ("two", 1), ("g", 1), ("three", 1)
        ),
        206: expand_word_runs(("so", 30), ("h", 2), ("so", 30)),
        207: expand_word_runs(("so", 60)),
    }
    original = make_random_words(0, 69)
    suffix = make_random_words(1, 3)
    for doc_id in range(1000, 1000 + N_COPIES + 2):
        edited = [
            f"{doc_id}#{i}" if i % 7 == 6 else word for i, word in enumerate(original)
        ]
        texts[doc_id] = edited + suffix * (doc_id >= 1000 + N_COPIES)
    real_further_matches = substring_dedup._further_matches
    matches = []

    def record_matches(*args):
        matches.extend(to_dicts(result := real_further_matches(*args)))
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(substring_dedup, "_further_matches", record_matches)
        docs = corpus(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        )
        return matches, to_dicts(substring_dedup.repeated_passages(docs))


def test_texts_sharing_only_a_short_run_are_not_matched(crowd):
    assert sum(match["doc_id"] < N_RUNS for match in crowd[0]) == 0


def test_interrupted_run_matches_only_first_isolated_run_of_each_length(crowd):
    assert {match["source_id"] for match in crowd[0] if match["doc_id"] == 203} == {
        *range(15),
        202,
    }


def test_finds_passages_spanning_single_word_runs(crowd):
    actual = {
        (row["doc_id"], row["source_id"], row["start"], row["end"])
        for row in crowd[1]
        if row["doc_id"] < 1000
    }
    assert actual == {
        (201, 200, 0, 58),
        (203, 202, 0, 65),
        (205, 204, 0, 50),
        (207, 206, 0, 60),
    }


def test_near_duplicates_avoid_all_pairs_matching(crowd):
    pairs = {
        (match["doc_id"], match["source_id"])
        for match in crowd[0]
        if match["doc_id"] >= 1000
    }
    assert len(pairs) < 10 * N_COPIES


def test_later_copy_with_longer_match_is_used_as_source(crowd):
    last_id = 1000 + N_COPIES + 1
    actual = {
        (row["doc_id"], row["source_id"], row["start"], row["end"])
        for row in crowd[1]
        if row["doc_id"] >= 1000
    }
    assert actual == {
        (last_id, last_id - 1, 0, 72),
        *((doc_id, 1000, 0, 69) for doc_id in range(1001, last_id)),
    }


def test_aligns_only_sources_that_extend_the_match(monkeypatch):
    rng, words = Random(0), make_random_words(0, 120)
    sources = [
        replace_words(words[:100], rng.sample(range(10, 90), 4)) for _ in range(30)
    ] + [words]
    real_shared_runs, calls = repeats.shared_runs, []
    monkeypatch.setattr(
        repeats,
        "shared_runs",
        lambda *args: calls.append(args) or real_shared_runs(*args),
    )
    columns = dict.fromkeys(
        ["doc_id", "start", "source_start"], np.zeros(len(sources), np.int64)
    )
    columns |= {
        "source_id": np.arange(len(sources)),
        "anchors": pa.array([[]] * len(sources), pa.list_(pa.int64())),
    }
    columns |= {
        "words": encode_words([words] * len(sources)).to_binary(),
        "source_words": encode_words(sources).to_binary(),
    }
    actual = batches_to_rows(FINDER.align([pa.record_batch(columns)]))
    assert [(row["source_id"], row["start"], row["end"]) for row in actual] == [
        (0, 0, 100),
        (30, 0, 120),
    ]
    assert len(calls) == 2
