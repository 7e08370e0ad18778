from functools import cache
from random import Random

import pytest

from gaugecast.llm.kernels.chaining import edit_distance
from gaugecast.llm.line_dedup import remove_repeated_lines, find_repeated_lines
from tests.llm.support import corpus, apply_random_edits, make_random_words
from tests.support import assert_same_rows


def brute_force_line_dedup(
    rows: list[tuple], max_edits: int, min_fuzzy_chars: int
) -> list[tuple]:
    @cache
    def is_near_duplicate(left: str, right: str) -> bool:
        return (
            min(len(left), len(right)) >= min_fuzzy_chars
            and edit_distance(left, right, max_edits) is not None
        )

    first_seen, duplicates = {}, []
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            if line in first_seen:
                duplicates.append((doc_id, line_no, *first_seen[line], True))
            elif line.strip(" \t\v\f\r"):
                fuzzy_matches = [
                    location
                    for seen_line, location in first_seen.items()
                    if is_near_duplicate(line, seen_line)
                ]
                duplicates += [
                    (doc_id, line_no, *location, False)
                    for location in fuzzy_matches[:1]
                ]
                first_seen[line] = doc_id, line_no
    return duplicates


def group_into_documents(lines: list[str]) -> list[tuple]:
    return [(k - 5, "\n".join(lines[k::25])) for k in range(25)]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similarity_join_matches_brute_force(spark, max_edits):
    rng = Random(max_edits)
    originals = [rng.choices("abcé 😀", k=length) for length in range(0, 68, 2)]
    lines = [
        "".join(
            apply_random_edits(rng.choice(originals), rng.randint(0, 3), rng, "abé")
        )
        for _ in range(300)
    ]
    duplicates_df = find_repeated_lines(
        corpus(spark, group_into_documents(lines)), max_edits, min_fuzzy_chars=6
    )
    assert_same_rows(
        duplicates_df, brute_force_line_dedup(group_into_documents(lines), max_edits, 6)
    )


def test_edit_threshold_scales_with_shorter_line_length(spark):
    rng = Random(0)
    originals = [rng.choices("abcé😀", k=length) for length in range(8, 34)]
    lines = [
        "All rights reserved.",
        "All rights reserved",
        "All right reserved!",
        "Chapter 1",
        "Chapter 2",
    ]
    lines += {
        "".join(
            apply_random_edits(rng.choice(originals), rng.randint(0, 3), rng, "abé")
        ): 0
        for _ in range(300)
    }

    def is_near_duplicate(left: str, right: str) -> bool:
        return (
            edit_distance(left, right, min(2, len(left) // 12, len(right) // 12))
            is not None
        )

    first_match_ids = [
        next(
            doc_id
            for doc_id, candidate in enumerate(lines)
            if is_near_duplicate(line, candidate)
        )
        for line in lines
    ]
    assert first_match_ids[:5] == [0, 0, 2, 3, 4]
    duplicates_df = find_repeated_lines(corpus(spark, list(enumerate(lines)))).select(
        "doc_id", "earlier_doc_id"
    )
    assert_same_rows(
        duplicates_df,
        [
            (doc_id, first_id)
            for doc_id, first_id in enumerate(first_match_ids)
            if first_id < doc_id
        ],
    )


def test_skewed_segments_are_rejoined_on_remaining_text(cramped):
    rng = Random(0)
    lines = [
        f"Page {rng.randrange(10 ** rng.randint(1, 5))} of a made-up report on nothing"
        for _ in range(150)
    ]
    lines += [
        f"Row {rng.randrange(999)} of a made-up table, cell {rng.randrange(99)}."
        for _ in range(100)
    ]
    lines += ["The very same line, again and again and again"] * 200
    duplicates_df = find_repeated_lines(
        corpus(cramped, group_into_documents(lines)), tile_lines=12
    )
    assert_same_rows(
        duplicates_df, brute_force_line_dedup(group_into_documents(lines), 2, 32)
    )


def test_removes_repeated_lines_from_edge_case_documents(spark):
    line = "A line that is long enough to match with edits"
    long_line = " ".join(make_random_words(0, 100_000))
    rows = [
        (1, f"{line}\n\nok\n{long_line}"),
        (2, f"new\n{line}!!\n\nok\nOk\n{line}???\n"),
    ]
    rows += [(3, None), (4, ""), (None, line)]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (6, f"{long_line[:9999]}#{long_line[9999:]}"),
        (7, "again\nagain"),
        (7, "a lesser text"),
    ]
    expected = [
        (1, rows[0][1], 4, 0, 0),
        (2, f"new\n\nOk\n{line}???\n", 7, 2, 1),
        (3, None, 0, 0, 0),
        (4, "", 1, 0, 0),
    ]
    expected += [
        (None, line, 1, 0, 0),
        (5, "twice", 1, 0, 0),
        (6, "", 1, 1, 1),
        (7, "again", 2, 1, 0),
    ]
    assert_same_rows(remove_repeated_lines(corpus(spark, rows)), expected)
