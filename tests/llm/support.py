"""Synthetic corpora and naive reference implementations for testing the operators."""

import re
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import to_dicts, make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "n",
    "key",
    "size",
    "row",
    "place",
    "line",
    "score",
    "copies",
    "content",
    "n_rows",
    "_right_doc_id",
    "a.b",
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def make_random_words(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)]


def apply_random_edits(
    items: Sequence[str], n_edits: int, rng: Random, vocabulary: Sequence[str]
) -> list[str]:
    """Return a copy of ``items`` with ``n_edits`` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(items) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[pos : pos + n_deleted] = rng.choices(vocabulary, k=n_inserted)
    return items


def levenshtein(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_item != right_item),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def corpus(spark: SparkSession, rows: list[tuple], extra_schema: str = "") -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus columns that expose name collisions."""
    docs = make_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def index_by_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = to_dicts(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}
