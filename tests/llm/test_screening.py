"""Pruning candidates before alignment must not change the detected passages. All test texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gaugecast.llm.kernels import contexts, repeats
from gaugecast.llm.kernels.arrays import Ragged
from gaugecast.llm.kernels.repeats import RepeatFinder
from tests.llm.support import apply_random_edits, make_random_words

FINDER = RepeatFinder(
    min_words=50, min_identity=0.8, seed_words=8, window=16, max_gap=100
)


def encode_words(texts) -> Ragged:
    return repeats.word_codes(pa.array(map(" ".join, texts), pa.string()))


def batches_to_rows(batches) -> list[dict]:
    return [row for batch in batches for row in batch.to_pylist()]


def aligned(finder: RepeatFinder, pairs: list) -> list[dict]:
    columns = dict.fromkeys(
        ["doc_id", "source_id", "start", "source_start"], np.arange(len(pairs))
    )
    columns |= {
        name: encode_words(texts).to_binary()
        for name, texts in zip(("words", "source_words"), zip(*pairs))
    }
    anchors = pa.array([[]] * len(pairs), pa.list_(pa.int64()))
    return batches_to_rows(
        finder.align([pa.record_batch(columns | {"anchors": anchors})])
    )


def make_words_with_run(
    label: str, run_length: int, prefix_length: int = 30
) -> list[str]:
    return (
        [f"{label}<{i}" for i in range(prefix_length)]
        + ["la"] * run_length
        + [f"{label}>{i}" for i in range(30)]
    )


def test_skips_chaining_for_texts_sharing_only_a_short_run(monkeypatch):
    original_shared_runs = repeats.shared_runs
    calls = []
    monkeypatch.setattr(
        repeats,
        "shared_runs",
        lambda *args: calls.append(args) or original_shared_runs(*args),
    )
    passages = aligned(
        FINDER,
        [
            (make_words_with_run("a", size), make_words_with_run("b", size))
            for size in (50, *range(22, 40))
        ],
    )
    assert [(row["doc_id"], row["start"], row["end"]) for row in passages] == [
        (0, 30, 80)
    ]
    assert len(calls) == 1


@pytest.mark.parametrize(
    "min_words, min_identity", [(50, 0.8), (20, 0.9), (12, 0.4), (10, 1), (1, 0.8)]
)
def test_screening_has_no_false_negatives(monkeypatch, min_words, min_identity):
    finder = RepeatFinder(min_words, min_identity, 1, 1, 30)
    rng = Random(0)
    pairs = [([], []), (["a"], [])]
    n_edits = round((1 - min_identity) * min_words)
    for _ in range(60):
        words = make_random_words(rng.random(), min_words + n_edits + rng.randrange(3))
        sampled = [words[i] for i in sorted(rng.sample(range(len(words)), min_words))]
        edited = apply_random_edits(sampled, n_edits, rng, ["x", "y"])
        runs = [
            [
                word
                for word in rng.choices("abc", k=4)
                for _ in range(rng.randint(1, 25))
            ]
            for _ in range(2)
        ]
        pairs += [
            (sampled, words),
            (words, sampled),
            runs,
            (make_random_words(1, 9) + edited, sampled + make_random_words(2, 9)),
            (sampled, edited),
        ]
    screened = aligned(finder, pairs)
    monkeypatch.setattr(
        repeats, "may_share_passage", lambda texts, *_: np.arange(len(texts))
    )
    assert screened and screened == aligned(finder, pairs)


def test_pruning_single_word_runs_reduces_matches_and_preserves_spans(monkeypatch):
    texts = [
        make_words_with_run(f"a{doc}", 30 + doc, 25 * doc)
        + make_words_with_run(f"b{doc}", 35, 20 * doc)
        for doc in range(10)
    ]
    seeds = [
        [pos for pos in range(len(words)) if words[pos : pos + 4] == ["la"] * 4]
        for words in texts
    ]
    words = encode_words(texts)
    positions = Ragged.from_lists(pa.array(seeds))
    prev_words = words.values[
        positions.spread(words.bounds[:-1]) + positions.values - 1
    ].astype(np.int32)
    columns = {
        "doc_id": positions.owners,
        "at": positions.values,
        "before": prev_words,
        "tile": np.zeros_like(positions.values),
    }
    columns |= dict.fromkeys(["is_left", "is_right"], np.ones(len(prev_words), bool))
    tile = pa.record_batch(
        columns | {"context": contexts.contexts_at(words, positions, FINDER.min_words)}
    )

    def find_matches(cell_words: int) -> pa.Table:
        matches = pa.Table.from_batches(
            contexts.alike_places([tile], FINDER.sure_bigrams, cell_words)
        )
        return matches.sort_by([("doc_id", "ascending"), ("source_id", "ascending")])

    pruned_matches = find_matches(FINDER.margin)
    monkeypatch.setattr(contexts, "_may_be_shared", lambda *_: True)
    all_matches = find_matches(1)
    assert 10 * len(pruned_matches) < len(all_matches)
    assert batches_to_rows(
        FINDER.stretches(pruned_matches.to_batches())
    ) == batches_to_rows(FINDER.stretches(all_matches.to_batches()))
