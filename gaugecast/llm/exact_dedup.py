"""Exact deduplication by progressive refinement, in built-in expressions only."""

from functools import reduce

from pyspark.sql import DataFrame

from gaugecast.llm.corpus import WHITE_SPACE, select_texts
from gaugecast.operators.joins import Lookup, with_group_aggregates
from gaugecast.workspace import ScratchScope, stage

# The text without white space. Replacing each character in turn works on bytes, and is much faster than a pattern.
NORMALIZED_TEXT = reduce(
    lambda sql, space: f"replace({sql}, chr({ord(space)}))",
    WHITE_SPACE,
    "nvl(text, '')",
)

_DEDUP_ORDER = (
    "struct(-n_chars AS shortness, doc_id IS NULL AS unnamed, doc_id, row_id)"
)


def exact_duplicates(docs: DataFrame, prefix_chars: int = 64) -> DataFrame:
    """Group the texts that are identical once ASCII white space is deleted, and choose the row of each that stays.

    Rows are told apart by the length of their content first, and then by a hash of its first ``prefix_chars``
    characters. Only those that still have company are read again and hashed in full, with SHA-256.

    Returns ``doc_id, keep_id, group_size, kept`` for every row. The longest original text stays, then the smallest
    id. Null, empty and blank texts are one group. Repeated rows each count and only one of them is kept; a null id
    comes after all others. Other columns are ignored, and no rows give no rows.
    """
    texts = select_texts(docs)
    with ScratchScope(docs.sparkSession) as scratch:
        outline = [
            "octet_length(content) AS size",
            f"xxhash64(left(content, {prefix_chars})) AS prefix",
        ]
        outlines = stage(
            texts.selectExpr("doc_id", f"{NORMALIZED_TEXT} AS content").selectExpr(
                "doc_id", *outline
            ),
            "outlines",
        )
        surviving = outlines
        for keys in (["size"], ["size", "prefix"]):
            surviving = with_group_aggregates(surviving, keys, "n_rows > 1", "semi")
        survivors = Lookup(surviving.select("doc_id").distinct(), ["doc_id"])

        alone = survivors.join(outlines, "anti").selectExpr(
            "doc_id", "doc_id", "1L", "true"
        )
        return scratch.keep(
            _grouped_by_full_hash(survivors.join(texts, "semi")).union(alone),
            "exact-duplicates",
        )


def _grouped_by_full_hash(texts: DataFrame) -> DataFrame:
    hashed = texts.selectExpr(
        "doc_id",
        "monotonically_increasing_id() AS row_id",
        "nvl(length(text), 0) AS n_chars",
        f"unhex(sha2({NORMALIZED_TEXT}, 256)) AS digest",
    )
    grouped = with_group_aggregates(
        stage(hashed, "digests"), ["digest"], "true", best=f"min({_DEDUP_ORDER})"
    )
    verdict = [
        "best.doc_id AS keep_id",
        "n_rows AS group_size",
        "row_id = best.row_id AS kept",
    ]
    return grouped.selectExpr("doc_id", *verdict)
