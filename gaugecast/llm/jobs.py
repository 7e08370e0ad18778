"""Jobs that run each operator on a full corpus directory with the project's standard settings."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate
from gaugecast.llm.corpus import read_table
from gaugecast.llm.decontamination import flag_contaminated
from gaugecast.llm.exact_dedup import NORMALIZED_TEXT, exact_duplicates
from gaugecast.llm.jaccard_join import jaccard_components
from gaugecast.llm.language_id import fit_languages, identify_languages
from gaugecast.llm.line_dedup import remove_repeated_lines
from gaugecast.llm.lm_scoring import cross_entropy_difference
from gaugecast.llm.mixing import measure_documents, plan_mix
from gaugecast.llm.quality import fit_quality, score_quality
from gaugecast.llm.substring_dedup import remove_repeated_passages
from gaugecast.llm.token_store import read_tokens, resolve_tokenizer_path, write_tokens
from gaugecast.operators.joins import lookup_join
from gaugecast.workspace import unique_folder_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER, END_ID = "word_bpe_49k.json", 2
GOOD_QUALITY = 0.7

# Reference implementations of two jobs in DuckDB SQL. The tests compare the jobs' output against them.
EXACT_DUPLICATES_SQL = r"""
    WITH hashed AS (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
            sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents
    )
    SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
    FROM hashed
"""

SIMILAR_DOCUMENTS_SQL = r"""
    WITH RECURSIVE
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 0)
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT shared.doc_id, other_id
        FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
        WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
    ),
    reached(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
    )
    SELECT doc_id, n AS n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, using documents labelled as good as the target corpus."""
    labels = aggregate(
        read_table(spark, data_dir, "labels"), ["doc_id"], quality="max(quality)"
    )
    positives = labels.where("quality = 1 AND doc_id IS NOT NULL")
    return cross_entropy_difference(
        lookup_join(_read_documents(spark, data_dir), positives, ["doc_id"], "left"),
        "quality = 1",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, with source weights of 5, 2 and 1 in turn."""
    return plan_mix(measure_documents(_read_documents(spark, data_dir)), SOURCE_WEIGHTS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep, and a content hash for auditing."""
    docs = _read_documents(spark, data_dir)
    digests = aggregate(
        docs, ["doc_id"], text_sha256=f"min(sha2({NORMALIZED_TEXT}, 256))"
    )
    return exact_duplicates(docs).join(digests, "doc_id", "left")


def encoded_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and return a summary per document."""
    return store_and_list_tokens(_read_documents(spark, data_dir), out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with a quarter of the labels held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = "crc32(string(doc_id)) % 4 <=> 2"
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").where(f"NOT {is_held_out}")
    )
    prediction_exprs = [
        f"{is_held_out} AS held_out",
        "score",
        f"int(score >= {GOOD_QUALITY}D) AS predicted",
    ]
    return score_quality(docs, model).selectExpr(
        "doc_id", *prediction_exprs, "* EXCEPT (doc_id, score)"
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id",
        "n_removed_words > 0 AS has_repeats",
        "n_removed_words",
        "passages",
        "text",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with a fifth of the documents held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = "crc32(string(doc_id)) % 5 <=> 0"
    predictions = identify_languages(
        docs, fit_languages(docs.where(f"NOT {is_held_out}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "* EXCEPT (doc_id)"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def store_and_list_tokens(docs: DataFrame, out: str | None = None) -> DataFrame:
    """Write a token store (in the shared folder by default) and return ``doc_id, start, n_tokens, ids_crc32``."""
    spark = docs.sparkSession
    path = out or unique_folder_path(spark, "tokens")
    write_tokens(docs, path, resolve_tokenizer_path(TOKENIZER), END_ID)
    summary_exprs = ["octet_length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"]
    return read_tokens(spark, path).selectExpr("doc_id", "start", *summary_exprs)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
