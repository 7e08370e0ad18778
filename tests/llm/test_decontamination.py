"""Tests for benchmark decontamination. All questions are synthetic."""

from random import Random

import pytest

from gaugecast.llm.decontamination import find_benchmark_matches, flag_contaminated
from tests.llm.support import index_by_id, corpus, make_random_words
from tests.support import assert_same_rows, to_dicts, make_df

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} rides her bike {} {} to meet {}, who then walks {} {} back with {}. How far did {} go without {}?"
QUESTION = QUESTION_TEMPLATE.format("Ada", 12, "km", "Bo", 3, "km", "Ada", "Ada", "Bo")
SHORT_QUESTION = "which river runs through the old capital"

TEXTS = {
    "verbatim": f"Some notes é. {QUESTION} The end.",
    "other case and spacing": QUESTION.upper().replace(" ", "\n "),
    "other values": QUESTION_TEMPLATE.format(
        "Mo Li",
        "1,250.5",
        "miles",
        "Émile",
        "twenty-one",
        "miles",
        "Mo Li",
        "Mo Li",
        "Émile",
    ),
    "short item": f"Tell me {SHORT_QUESTION}, please.",
    "in a long text": " ".join([*make_random_words(0, 200_000), QUESTION]),
    "inconsistent slots": QUESTION_TEMPLATE.format(
        "Cy", 7, "miles", "Di", 7, "hours", "Ed", "Flo", "Gus"
    ),
    "other words": QUESTION.replace("meet", "avoid")
    .replace("back", "on")
    .replace("far", "fast"),
    "only slots alike": "Zed 9 kg, Yan 8 kg, Xi 7 kg, Wu 6 kg and so on",
    "too common": "what is the answer",
    "blank": " ",
    "null": None,
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (8, QUESTION),
        (None, SHORT_QUESTION),
        (2, "what is the answer"),
        (3, None),
        (4, ""),
    ]
    return make_df(
        spark,
        [*items, (5, "Al 1 kg, Bea 2 kg, Cat 3 kg, Dan 4 kg and so on")],
        ITEM_SCHEMA,
    )


def test_matches_items_with_different_values_but_not_different_structure(
    spark, benchmark
):
    rows = list(enumerate(TEXTS.values()))
    flags = index_by_id(
        flag_contaminated(corpus(spark, [*rows, rows[0], (None, QUESTION)]), benchmark)
    )
    actual = {
        name: tuple(flags[i].values())[1:]
        for i, name in enumerate(TEXTS)
        if flags[i]["contaminated"]
    }
    assert actual == {
        "verbatim": (2, 7, 1.0, True),
        "other case and spacing": (2, 7, 1.0, True),
        "other values": (2, 7, 1.0, False),
        "short item": (1, None, 1.0, True),
        "in a long text": (2, 7, 1.0, True),
    }
    assert tuple(flags[None].values()) == (False, 0, None, 0.0, False)


def test_match_reports_offsets_and_consistency(spark, benchmark):
    docs = corpus(spark, [(1, TEXTS["verbatim"]), (2, TEXTS["inconsistent slots"])])
    matches = index_by_id(
        find_benchmark_matches(docs, benchmark, min_consistency=0).where("item_id = 7")
    )
    assert TEXTS["verbatim"][
        matches[1]["start"] : matches[1]["end"]
    ] == QUESTION.removesuffix("?")
    assert (matches[1]["consistency"], matches[2]["consistency"]) == (1, 6 / 10)


def test_slot_heavy_item_matches_on_full_template(spark):
    car_template = "{} car travels {} {} in {} {}. How many {} in {} {}?"
    math_template = "What is {} plus {} times {}?"
    items = [
        (1, car_template.format("A", 60, "km", 2, "hours", "km", 5, "hours")),
        (2, math_template.format(1, 2, 3)),
    ]
    texts = [
        car_template.format("A", 90, "miles", 3, "hours", "miles", 7, "hours"),
        f"try this: {car_template.format('My', 90, 'miles', 3, 'days', 'miles', 7, 'days')} good luck",
        math_template.format(7, 8, 9),
        car_template.format("A", 3, "miles", 3, "hours", "feet", 3, "days"),
        car_template.format("A", 90, "miles", 3, "hours", "miles", "the", "end"),
    ]
    matches = find_benchmark_matches(
        corpus(spark, list(enumerate(texts))), make_df(spark, items, ITEM_SCHEMA)
    )
    expected = [(0, 1, 1.0, False), (1, 1, 1.0, False), (2, 2, 1.0, False)]
    assert_same_rows(
        matches.select("doc_id", "item_id", "coverage", "verbatim"), expected
    )


def test_plain_word_matches_equal_brute_force_ngram_overlap(cramped):
    rng = Random(0)
    word_pool = make_random_words(0, 150, "bdfgjqvwxz")

    def get_ngrams(words: list[str]) -> set[tuple]:
        return set(zip(*(words[offset:] for offset in range(10)), strict=False))

    texts = [
        word_pool[start : start + rng.randint(10, 25)]
        for start in rng.choices(range(140), k=409)
    ]
    items, docs = texts[:9], texts[9:]
    tables = (
        [(i, " ".join(words)) for i, words in enumerate(side)] for side in (docs, items)
    )
    matches = find_benchmark_matches(
        corpus(cramped, next(tables)), make_df(cramped, next(tables), ITEM_SCHEMA)
    )
    expected = [
        (i, j)
        for i, doc in enumerate(docs)
        for j, item in enumerate(items)
        if get_ngrams(doc) & get_ngrams(item)
    ]
    assert_same_rows(matches.select("doc_id", "item_id"), expected)


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = to_dicts(
        flag_contaminated(
            corpus(spark, [(1, QUESTION)]), make_df(spark, [], ITEM_SCHEMA)
        )
    )
    assert not row["contaminated"]
