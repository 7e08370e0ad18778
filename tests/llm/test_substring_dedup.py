from random import Random

import pytest

from gaugecast.llm import substring_dedup
from gaugecast.llm.substring_dedup import remove_repeated_passages, repeated_passages
from tests.llm.support import (
    index_by_id,
    corpus,
    apply_random_edits,
    levenshtein,
    make_random_words,
    tokenize_words,
)
from tests.support import to_dicts


@pytest.fixture(scope="module")
def texts() -> dict[int, list[str]]:
    """Return documents built from exact and edited excerpts of one long text, plus handcrafted special cases."""
    rng = Random(0)
    base_text = make_random_words(0, 700)
    passage = make_random_words(1, 52)
    boilerplate = make_random_words(2, 55)
    texts = {
        1: passage[:40],
        2: passage[12:],
        3: make_random_words(3, 9) + passage,
        4: passage + make_random_words(4, 9),
    }
    texts |= {5: ["la"] * 300, 6: ["la"] * 777, 7: make_random_words(7, 60) * 3}
    for doc_id in range(10, 30):
        starts = [rng.randrange(650) for _ in range(3)]
        excerpts = [
            apply_random_edits(
                base_text[start : start + rng.randint(20, 120)],
                doc_id % 4,
                rng,
                ["x", "y"],
            )
            for start in starts
        ]
        texts[doc_id] = [
            word
            for excerpt in excerpts
            for word in excerpt + make_random_words(rng.random(), rng.randrange(30))
        ]
    return texts | {
        doc_id: make_random_words(doc_id, doc_id % 7) + boilerplate
        for doc_id in range(100, 300)
    }


@pytest.fixture(scope="module")
def passages(cramped, texts) -> list[dict]:
    return to_dicts(
        repeated_passages(
            corpus(
                cramped, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
            )
        )
    )


def test_every_exact_repeat_is_covered(texts, passages):
    covered = {
        (passage["doc_id"], pos)
        for passage in passages
        for pos in range(passage["start"], passage["end"])
    }
    first_doc_by_ngram, repeated = {}, set()
    for doc_id, words in texts.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                repeated |= {(doc_id, pos) for pos in range(start, start + 50)}
    assert repeated <= covered
    assert {doc_id for doc_id, _ in covered if doc_id < 10} == {4, 6}


def test_every_passage_is_a_valid_alignment(texts, passages):
    for passage in passages:
        words = texts[passage["doc_id"]][passage["start"] : passage["end"]]
        source_words = texts[passage["source_id"]][
            passage["source_start"] : passage["source_end"]
        ]
        assert passage["source_id"] < passage["doc_id"] and len(words) >= 50
        assert (
            words == source_words
            or levenshtein(words, source_words)
            <= passage["edits"]
            <= 0.2 * max(len(words), len(source_words)) + 1e-9
        )


def test_frequent_passage_matches_only_its_first_occurrence(passages):
    assert [
        passage["source_id"] for passage in passages if passage["doc_id"] >= 100
    ] == [100] * 199


def test_removes_near_duplicate_passages_from_edge_case_documents(spark):
    original = make_random_words(0, 200)
    long_text = " ".join(make_random_words(1, 150_000))
    edited = " ".join(
        "changed" if pos % 30 == 15 else word.title()
        for pos, word in enumerate(original)
    )
    rows = [
        (1, " ".join(original)),
        (2, f" Before é\n{edited.replace('É', 'é')}\n\tafter "),
        (3, None),
        (4, ""),
    ]
    rows += [
        (None, edited),
        (5, " ".join(original[:49])),
        (6, long_text),
        (6, long_text),
        (7, f"{long_text} and more"),
    ]
    actual = index_by_id(remove_repeated_passages(corpus(spark, rows)))
    expected = dict(rows) | {2: " Before é\nafter ", 7: "and more"}
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert [tuple(passage.values()) for passage in actual[2]["passages"]] == [
        (2, 202, 1, 0, 200, 7)
    ]
    for doc_id, text in rows:
        assert actual[doc_id]["n_removed_words"] == len(tokenize_words(text)) - len(
            tokenize_words(actual[doc_id]["text"])
        )


def replace_words(words: list[str], positions) -> list[str]:
    """Simulate substitutions by appending '#' to the words at the given positions."""
    return [f"{word}#" if pos in positions else word for pos, word in enumerate(words)]


def test_near_duplicate_detection_matches_levenshtein(spark):
    rng, pairs = Random(0), []
    for size, edit_percent in [
        (60, 5),
        (60, 10),
        (60, 15),
        (60, 20),
        (100, 15),
        (100, 20),
    ] * 20:
        words_a = make_random_words(rng.random(), size)
        words_b = make_random_words(rng.random(), size)
        n_edits = size * edit_percent // 100
        pairs += [(words_a, replace_words(words_a, rng.sample(range(size), n_edits)))]
        pairs += [(words_b, apply_random_edits(words_b, n_edits, rng, ["x", "y"]))]
    # Edge cases: matching runs of at most four words, one long run between runs of three, and edits just over the limit.
    for positions in (
        [*range(4, 45, 5), 48],
        [*range(3, 20, 4), *range(30, 47, 4)],
        range(3, 50, 4),
    ):
        pairs.append(
            (
                words := make_random_words(rng.random(), 50),
                replace_words(words, positions),
            )
        )
    rows = [
        (2 * i + side, " ".join(words))
        for i, pair in enumerate(pairs)
        for side, words in enumerate(pair)
    ]
    actual = {
        (row["doc_id"], row["source_id"])
        for row in to_dicts(repeated_passages(corpus(spark, rows)))
    }
    similar_indices = [
        i
        for i, pair in enumerate(pairs)
        if 5 * levenshtein(*pair) <= max(map(len, pair))
    ]
    assert actual == {(2 * i + 1, 2 * i) for i in similar_indices}


def test_finds_near_duplicate_passage_whose_fragments_occur_in_earlier_documents(
    cramped,
):
    passage = make_random_words(1, 52)
    prefix = make_random_words(2, 35)
    suffix = make_random_words(3, 35)
    texts = {
        1: passage[:40],
        2: passage[12:],
        3: make_random_words(4, 9) + passage,
        4: replace_words(passage, [26]) + make_random_words(5, 9),
    }
    texts |= {
        doc_id: make_random_words(doc_id, 20)
        + (prefix, suffix)[doc_id % 2]
        + make_random_words(doc_id + 100, 20)
        for doc_id in range(10, 50)
    }
    texts |= {50: prefix + suffix, 51: replace_words(prefix + suffix, [34, 35])}
    docs_df = corpus(
        cramped, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    actual = sorted(
        tuple(row.values())
        for row in to_dicts(repeated_passages(docs_df, tile_places=8))
    )
    assert actual == [(4, 3, 0, 52, 9, 61, 1), (51, 50, 0, 70, 0, 70, 2)]


def test_short_seeds_inside_duplicates_are_not_staged_and_contexts_are_batched(
    spark, monkeypatch
):
    originals = [make_random_words(i, 50) for i in range(20)]
    texts = [
        *originals,
        *(replace_words(words, [*range(4, 45, 5), 48]) for words in originals),
        *[make_random_words(99, 3000)] * 2,
    ]
    original_stage = substring_dedup.stage
    original_in_tiles = substring_dedup.in_tiles
    staged_counts = []
    batch_sizes = []

    def stage_spy(df, label):
        staged_df = original_stage(df, label)
        if "before" in staged_df.columns:
            staged_counts.append(staged_df.count())
        return staged_df

    def in_tiles_spy(members_df, *args):
        batch_sizes.append(members_df.count())
        return original_in_tiles(members_df, *args)

    monkeypatch.setattr(substring_dedup, "stage", stage_spy)
    monkeypatch.setattr(substring_dedup, "in_tiles", in_tiles_spy)
    monkeypatch.setattr(substring_dedup, "_MIN_TURN_BYTES", 1)
    actual = to_dicts(
        repeated_passages(corpus(spark, list(enumerate(map(" ".join, texts)))))
    )
    expected = [
        *((20 + i, i, 0, 50, 0, 50, 10) for i in range(20)),
        (41, 40, 0, 3000, 0, 3000, 0),
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected
    assert 0 < sum(staged_counts) < 1000
    assert max(batch_sizes) < 0.7 * sum(batch_sizes)
