from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from gaugecast.llm.kernels.tokenizing import TextEncoder
from gaugecast.llm.token_store import read_tokens, resolve_tokenizer_path, write_tokens
from tests.llm.support import corpus, make_random_words
from tests.support import assert_same_rows, settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  12.5\t°C <|endoftext|>x",
    "ΟΔΟΣ İ é ́a\xa0b\x1c\x85c\0 漢字 😀",
    "x" * 3000,
]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_store_round_trips_token_ids_in_doc_id_order(cramped, tmp_path, name, by_word):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -9),
        (0, " ".join(make_random_words(0, 500) * 80)),
        (1, "twice"),
        (1, "twice"),
    ]
    rows += [
        (doc_id, " ".join(make_random_words(doc_id, 30))) for doc_id in range(2, 60)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert TextEncoder(tokenizer.to_str()).works_by_word == by_word
    with settings(cramped, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_tokens(
            corpus(cramped, rows[::-1]),
            str(tmp_path),
            resolve_tokenizer_path(name),
            end_id=2 if by_word else 70_000,
        )

    sequences = [
        [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2 if by_word else 70_000,
        ]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], offset, np.array(token_ids, "<u4").tobytes())
        for row, token_ids, offset in zip(rows, sequences, offsets)
    ]
    assert_same_rows(read_tokens(cramped, str(tmp_path)), expected)
    assert_same_rows(
        read_tokens(cramped, str(tmp_path), expected[8][1], expected[40][1]),
        expected[8:40],
    )
    assert len(pq.read_table(tmp_path / "shards")) == 3


def test_repeated_cache_overflow_does_not_change_token_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    encode = TextEncoder(tokenizer.to_str(), np.uint16, memo_slots=64)
    for text in [
        *(" ".join(make_random_words(seed % 5, 3 * seed)) for seed in range(30)),
        *EDGE_CASE_TEXTS * 3,
        "😀" * 900,
        "a",
    ]:
        (token_ids,) = encode(pa.array([text], pa.string()))
        assert (
            token_ids.tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_store_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    docs_df = corpus(spark, [(1, " ".join(make_random_words(0, 2000)))])
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    write_tokens(docs_df, str(tmp_path), tokenizer_path, end_id=2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, str(tmp_path), tokenizer_path, end_id=2)

    # Add a deliberately corrupted copy of the frame.
    frames = pq.read_table(tmp_path / "frames")
    corrupted = frames.drop_columns("payload").append_column(
        "payload", pa.array([frames["payload"][0].as_py()[::-1]])
    )
    pq.write_table(corrupted, tmp_path / "frames" / "damaged.parquet")
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, str(tmp_path)).collect()
