from gaugecast.llm import exact_dedup
from gaugecast.llm.exact_dedup import exact_duplicates
from tests.llm.support import corpus
from tests.support import assert_same_rows, tuples

LONG_TEXT = "word " * 400_000


def test_groups_duplicates_and_keeps_longest_text(cramped):
    rows = [
        (1, "a b"),
        (2, "a\t\n\v\f\rb"),
        (3, "A b"),
        (4, "a\xa0b"),
        (5, None),
        (6, ""),
        (7, " "),
        (8, "\n"),
    ]
    rows += [
        (9, f"{LONG_TEXT}x"),
        (10, f"{LONG_TEXT}y"),
        (11, f"{LONG_TEXT}x"),
        (12, "😀 é"),
        (13, " 😀é"),
        (None, "😀é "),
    ]
    rows += [
        (14, "twice"),
        (14, "twice"),
        (14, "another text"),
        *((k, "a mass of copies") for k in range(100, 500)),
    ]
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (10, 10, 1, True),
    ]
    expected += [(k, 7, 4, k == 7) for k in (5, 6, 7, 8)] + [
        (k, 9, 2, k == 9) for k in (9, 11)
    ]
    expected += [(k, 12, 3, k == 12) for k in (12, 13, None)] + [
        (k, 100, 400, k == 100) for k in range(100, 500)
    ]
    expected += [(14, 14, 2, True), (14, 14, 2, False), (14, 14, 1, True)]
    assert_same_rows(exact_duplicates(corpus(cramped, rows)), expected)


def test_computes_full_hash_only_for_texts_with_same_length_and_prefix(
    spark, monkeypatch
):
    hashed = []
    real_group = exact_dedup._grouped_by_full_hash
    monkeypatch.setattr(
        exact_dedup,
        "_grouped_by_full_hash",
        lambda df: hashed.extend(tuples(df)) or real_group(df),
    )
    exact_duplicates(
        corpus(spark, [(1, "abc"), (2, "abd"), (3, "xbc"), (4, "abcd")]), prefix_chars=2
    )
    assert hashed == [(1, "abc"), (2, "abd")]
