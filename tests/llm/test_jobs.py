"""Tests for the corpus jobs and pipeline on the sample corpus, edge-case rows and empty input."""

import zlib
from collections import Counter
from concurrent.futures import Future
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaugecast.llm import jobs
from gaugecast.llm.token_store import resolve_tokenizer_path
from gaugecast.workspace import stage
from tests.llm.support import corpus, make_random_words, tokenize_words
from tests.support import assert_same_rows, to_dicts, run_sql, tuples

JOBS = [
    corpus_pipeline.run,
    jobs.similar_document_groups,
    jobs.without_repeated_passages,
    jobs.likeness_to_good_documents,
    jobs.without_repeated_lines,
    jobs.source_mix,
    jobs.exact_duplicate_groups,
    jobs.encoded_documents,
    jobs.quality_scores,
    jobs.predicted_languages,
    jobs.contaminated_documents,
]


@pytest.fixture(scope="module")
def empty(small, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_schema(Path(small, name)).empty_table(), data_dir / name)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, pool, small, empty) -> dict[tuple, Future]:
    def run_job(job, data_dir: str):
        return job(spark, data_dir).toArrow()

    return {
        (job, data_dir): pool.submit(run_job, job, data_dir)
        for job in JOBS
        for data_dir in (small, empty)
    }


@pytest.fixture(scope="module")
def beside_documents(results, small):
    """A function that joins a job's output on the sample corpus with each document's text, language and label."""
    sql = "SELECT doc_id, text AS original, lang, quality FROM documents LEFT JOIN labels USING (doc_id)"
    docs_by_id = {row["doc_id"]: row for row in to_dicts(run_sql(small, sql))}
    return lambda job: [
        docs_by_id[row["doc_id"]] | row
        for row in to_dicts(results[job, small].result())
    ]


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows_with_same_columns(results, small, empty, job):
    empty_result = results[job, empty].result()
    sample_result = results[job, small].result()
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        sample_result.column_names,
    )
    if job is not corpus_pipeline.run:
        assert_same_rows(
            sample_result.select(["doc_id"]),
            run_sql(small, "SELECT doc_id FROM documents"),
        )


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.exact_duplicate_groups, jobs.EXACT_DUPLICATES_SQL),
        (jobs.similar_document_groups, jobs.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["exact", "similar"],
)
def test_duplicate_groups_match_reference_sql(results, small, job, sql):
    assert_same_rows(results[job, small].result(), run_sql(small, sql))


def test_predicts_language_of_held_out_documents(beside_documents):
    rows = beside_documents(jobs.predicted_languages)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.98
    )


def test_predicts_quality_of_held_out_documents(beside_documents):
    rows = beside_documents(jobs.quality_scores)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and row["quality"] == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_high_quality_documents_score_closer_to_target(beside_documents):
    rows = beside_documents(jobs.likeness_to_good_documents)
    bad_scores, good_scores = (
        np.array([row["score"] for row in rows if row["quality"] == label])
        for label in (0, 1)
    )
    assert (good_scores[:, None] < bad_scores).mean() >= 0.75


def test_flags_exactly_the_documents_containing_benchmark_items(
    beside_documents, small
):
    items = [text for (text,) in tuples(run_sql(small, "SELECT text FROM benchmark"))]
    rows = beside_documents(jobs.contaminated_documents)
    assert all(
        row["contaminated"] == any(item in row["original"] for item in items)
        for row in rows
    )
    assert any(row["contaminated"] for row in rows)


def test_source_mix_size_matches_corpus_size(beside_documents):
    rows = beside_documents(jobs.source_mix)
    assert all(row["size"] == len(tokenize_words(row["original"])) for row in rows)
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(row["size"] for row in rows), rel=0.005
    )


def test_pipeline_encodes_only_deduplicated_and_uncontaminated_documents(
    beside_documents,
):
    rows = sorted(beside_documents(corpus_pipeline.run), key=lambda row: row["start"])
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    offset = 0
    for row in rows:
        token_ids = np.array(
            [
                *tokenizer.encode(row["original"], add_special_tokens=False).ids,
                jobs.END_ID,
            ],
            "<u4",
        )
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        )
        offset += len(token_ids)
    texts = {row["doc_id"]: row["original"] for row in rows}
    assert len(set(texts.values())) == len(texts) < len(rows) and list(texts) == sorted(
        texts
    )
    contaminated_ids = {
        row["doc_id"]
        for row in beside_documents(jobs.contaminated_documents)
        if row["contaminated"]
    }
    assert contaminated_ids.isdisjoint(texts)


def test_each_stage_handles_edge_case_rows_and_preserves_columns(spark, small):
    ((item,),) = tuples(run_sql(small, "SELECT max(text) FROM benchmark"))
    text_a, text_b, prefix, long_text = (
        " ".join(make_random_words(seed, n_words))
        for seed, n_words in enumerate((100, 100, 100, 60_000))
    )
    rows = [
        (1, text_a, "xx", "a"),
        (1, text_a, "xx", "a"),
        (2, f"{text_a} more", None, "a"),
        (3, None, "xx", "a"),
    ]
    rows += [
        (4, "", "xx", None),
        (5, f"{prefix} {item}", "xx", "b"),
        (6, long_text, None, None),
        (None, text_b, "xx", "b"),
    ]
    docs = corpus(spark, rows, "lang string, source string")
    expected = [
        [1, 1, 2, 5, 6, None],
        [1, 5, 6, None],
        [1, 6, None],
        [1, 1, 1, 6, None],
        [1, 1, 1, 6, None],
    ]
    for (name, run_stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected, strict=True
    ):
        output_df = stage(run_stage(spark, docs, small), name)
        assert Counter(
            doc_id for (doc_id,) in tuples(output_df.select("doc_id"))
        ) == Counter(expected_ids), name
        assert name == "token_output" or set(tuples(output_df)) <= set(tuples(docs))
        docs = output_df
