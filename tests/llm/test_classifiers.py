"""Tests for language identification and quality scoring, using synthetic languages and low-quality text."""

import pytest

from gaugecast.llm.language_id import fit_languages, identify_languages, keep_identified
from gaugecast.llm.quality import fit_quality, score_quality
from tests.llm.support import index_by_id, corpus, make_random_words
from tests.support import to_dicts, make_df, tuples

ALPHABETS = {
    "aa": "aeioklmnp",
    "bb": "aeiorstvw",
    "cc": "aeäöüchsz",
    "dd": "αβγδεζηθ",
    "ee": "山川日月水火木金",
}
ALPHABETS |= {"ff": "aeiouxqyj", "gg": "aeibdfgmn"}


def make_sentence(language: str, seed: int, n_words: int = 40) -> str:
    return " ".join(make_random_words(seed, n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (make_sentence(language, seed), language)
        for language in ALPHABETS
        for seed in range(12)
    ]
    rows += [(None, "aa"), ("123", "zz"), (make_sentence("aa", 99), None)]
    return fit_languages(
        corpus(spark, [(i, *row) for i, row in enumerate(rows)], "lang string")
    )


def test_identifies_language_of_unseen_texts(spark, languages):
    expected = [language for language in ALPHABETS for _ in range(10)]
    rows = [
        (i, make_sentence(language, 1000 + i, 12).upper())
        for i, language in enumerate(expected)
    ]
    actual = index_by_id(identify_languages(corpus(spark, rows), languages))
    assert [actual[i]["lang_pred"] for i in range(len(rows))] == expected
    assert all(
        0.5 < row["score"] <= 1 and not row["rejected"] for row in actual.values()
    )


def test_rejects_non_alphabetic_and_ambiguous_texts(spark, languages):
    long_text = make_sentence("bb", 1, 3000) + " " + make_sentence("dd", 2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ? 😀"),
        (4, "ж"),
        (5, long_text),
        (None, make_sentence("aa", 500)),
    ]
    actual = index_by_id(identify_languages(corpus(spark, rows), languages))
    assert all(
        tuple(actual[doc_id].values()) == ("und", 0, False, True)
        for doc_id in (1, 2, 3)
    )
    assert actual[4]["ambiguous"] and actual[4]["lang_pred"] in ALPHABETS
    assert (actual[5]["lang_pred"], actual[None]["lang_pred"]) == ("dd", "aa")
    docs = corpus(spark, [*rows, rows[-1]])
    assert tuples(keep_identified(docs, languages)) == tuples(
        docs.where("nvl(doc_id, 5) = 5")
    )


@pytest.mark.parametrize("tag, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_prediction_is_unambiguous_with_at_most_one_language(spark, tag, expected):
    docs = corpus(spark, [(1, "some text", tag)], "lang string")
    assert tuples(identify_languages(docs, fit_languages(docs))) == [
        (1, *expected, False, False)
    ]


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_text(doc_id: int) -> str:
        words = make_random_words(doc_id, 8 * 16)
        if doc_id % 2:
            start = 16 * (doc_id % 7)
            words[start : start + 16] = make_random_words(doc_id, 16, "abc#$%")
        return " ".join(words)

    edge_cases = [
        (200, None),
        (201, ""),
        (None, make_text(0)),
        (202, " ".join(make_random_words(0, 160_000))),
    ]
    docs = corpus(
        spark, [*((doc_id, make_text(doc_id)) for doc_id in range(200)), *edge_cases]
    )
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(120)),
        (0, 1),
        (120, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality(
        docs.union(docs),
        make_df(spark, labels, "doc_id long, quality int"),
        passage_words=16,
    )
    actual = index_by_id(score_quality(docs, model))
    assert all(
        (actual[doc_id]["score"] > 0.5) == (doc_id % 2 == 0)
        for doc_id in range(120, 200)
    )
    assert all(
        actual[doc_id]["top_passage"] == doc_id % 7 for doc_id in range(121, 200, 2)
    )
    assert (
        actual[200] == actual[201]
        and actual[200]["n_passages"] == 1
        and 0 <= actual[200]["score"] <= 1
    )
    assert actual[202]["n_passages"] == 10_000 and actual[None][
        "score"
    ] == pytest.approx(actual[0]["score"])


def test_quality_score_is_one_half_without_labels(spark):
    docs = corpus(spark, [(1, "a text"), (1, "a text")])
    model = fit_quality(docs, make_df(spark, [], "doc_id long, quality int"))
    assert [row["score"] for row in to_dicts(score_quality(docs, model))] == [0.5, 0.5]
