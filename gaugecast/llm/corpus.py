"""Corpus table schemas and shared helpers for operators that identify documents by ``doc_id``."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gaugecast.frames import aggregate, first_rows, window, with_columns
from gaugecast.operators.joins import lookup_join
from gaugecast.sources.inputs import input_path
from gaugecast.workspace import stage

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
}

WHITE_SPACE = " \t\n\v\f\r"

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless a limit is already configured. Results are unaffected.

    By default a batch holds all of a task's texts, and the JVM and the Python worker each keep two off-heap copies.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `configure_arrow_batch_size` within the context, and restore the session config on exit."""
    had_limit = spark.conf.get(ARROW_BATCH_BYTES, None) is not None
    configure_arrow_batch_size(spark)
    try:
        yield
    finally:
        if not had_limit:
            spark.conf.unset(ARROW_BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the given expressions, to avoid collisions with intermediate columns."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", *extra_exprs
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the lexicographically greatest text. All rows with a null id are kept.

    Only the ids are read and shuffled, unless there are duplicates.
    """
    non_null_id_df = docs.where("doc_id IS NOT NULL")
    if (
        aggregate(non_null_id_df, ["doc_id"], n_rows="count(*)")
        .where("n_rows > 1")
        .isEmpty()
    ):
        return docs
    deduplicated_df = aggregate(
        non_null_id_df, ["doc_id"], row="max_by(struct(*), struct(text))"
    ).select("row.*")
    return stage(deduplicated_df.union(docs.where("doc_id IS NULL")), "documents")


def repeat_documents(docs: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replicate each row, with all its columns, according to ``counts_df`` (doc_id, copies). Defaults to one copy."""
    overrides_df = counts_df.where("doc_id IS NOT NULL AND copies != 1").select(
        "doc_id", "copies"
    )
    joined_df = lookup_join(
        docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row"),
        overrides_df,
        ["doc_id"],
        "left",
    )
    return joined_df.selectExpr(
        "row", "explode(array_repeat(0, int(nvl(copies, 1))))"
    ).select("row.*")


def drop_documents(docs: DataFrame, excluded_ids_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded_ids_df``. Rows with a null id are kept."""
    return repeat_documents(docs, excluded_ids_df.selectExpr("doc_id", "0 AS copies"))


def collect_labelled_sample(
    docs: DataFrame,
    labels_df: DataFrame,
    max_rows: int,
    max_chars: int,
    balanced: bool = False,
) -> tuple[list[str], list]:
    """Collect full texts and labels for a reproducible random sample of the documents in ``labels_df`` (doc_id, label).

    The sample has at most ``max_rows`` texts and ends with the one that takes the total length past ``max_chars``. If
    ``balanced`` is set, both limits are split equally across labels. If an id has several labels, the maximum is used.
    """
    strata = ["label"] if balanced else []
    labelled_df = aggregate(
        labels_df.dropna(subset=["doc_id", "label"]),
        ["bigint(doc_id) AS doc_id"],
        label="max(label)",
    )
    # Prefilter to the lowest hashes, so that only about twice the required number of rows are ranked.
    with_counts_df = lookup_join(
        labelled_df, aggregate(labelled_df, strata, n_known="count(*)"), strata
    )
    is_candidate = f"(lot / pow(2, 64) + 0.5) * n_known <= {2 * max_rows + 50}"
    sampled_df = with_columns(with_counts_df, lot="xxhash64(doc_id)", place="0").where(
        is_candidate
    )
    if balanced:
        sampled_df = first_rows(sampled_df, strata, "lot", max_rows)
    sampled_df = stage(sampled_df.orderBy("place", "lot").limit(max_rows), "sample")
    char_budget = (
        max_chars // max(1, sampled_df.select(*strata).distinct().count())
        if balanced
        else max_chars
    )

    joined_df = select_texts(docs).join(broadcast(sampled_df), "doc_id")
    texts_df = aggregate(
        joined_df, ["lot", "label"], text="make_valid_utf8(nvl(max(text), ''))"
    )
    # Sort texts longer than half the budget last, since one of them alone could exhaust it.
    cumulative_chars = f"sum(length(text)) OVER ({window(strata)} ORDER BY length(text) > {char_budget // 2}, lot)"
    sample = (
        with_columns(texts_df, before=f"{cumulative_chars} - length(text)")
        .where(f"before <= {char_budget}")
        .toArrow()
        .sort_by("lot")
    )
    return sample["text"].to_pylist(), sample["label"].to_pylist()
