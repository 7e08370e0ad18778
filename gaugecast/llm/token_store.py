"""Storage for token ids in ``doc_id`` order, entropy-coded with a single corpus-wide frequency table.

A store is a directory of three Parquet tables, so Spark handles commits, splits and data skipping on any file system:

- ``frequencies``: the token frequency table shared by all blocks.
- ``frames``: batches of whole documents, each encoded as independent blocks with checkpoints and checksums. See `rans`.
- ``shards``: the offset of each frame file in the global token stream. Written last, it marks the store as complete.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gaugecast.frames import aggregate
from gaugecast.llm.corpus import select_texts
from gaugecast.llm.kernels.arrays import Batches, Ragged, offsets, to_numpy
from gaugecast.llm.kernels.rans import LANES, Codec, Frame, scale_counts
from gaugecast.llm.kernels.text import split_batches
from gaugecast.llm.kernels.tokenizing import TextEncoder
from gaugecast.operators.joins import lookup_join
from gaugecast.workspace import ScratchScope, stage

FRAME_TOKENS = 1 << 20

_FREQUENCY_SCHEMA = "token_id long, frequency long"
_SHARD_SCHEMA = "shard int, shard_start long"
_FRAME_SCHEMA = """
    shard int, frame_start long, n_tokens long, doc_ids array<long>, sizes array<long>,
    cursors array<long>, states array<long>, checksums array<long>, payload binary
"""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new store. The tokenizer is a local JSON file.

    Each row is a separate document. Rows with duplicate ids are stored consecutively in a deterministic order, and
    null ids sort first. A null or empty text is encoded as just ``end_id``. Other columns are ignored, and empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
    id_type = np.uint16 if vocab_size <= 1 << 16 else np.uint32
    with ScratchScope(spark):
        tokenizer_broadcast = spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str()}
        )
        tokenize = partial(
            _tokenize, shared=tokenizer_broadcast, end_id=end_id, id_type=id_type
        )
        tokens = select_texts(docs).mapInArrow(tokenize, "doc_id long, ids binary")
        # The row id lets the sort spread many identical rows across partitions, avoiding skew.
        tie_breakers = [
            "xxhash64(ids) AS variant",
            "monotonically_increasing_id() AS row_id",
        ]
        tokens = stage(tokens.selectExpr("*", *tie_breakers), "tokens")

        frequencies = scale_counts(_count_ids(tokens, vocab_size, id_type))
        frequency_table = pa.table(
            {"token_id": np.arange(vocab_size), "frequency": frequencies}
        )
        spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
            f"{path}/frequencies"
        )

        sorted_tokens = tokens.orderBy("doc_id", "variant", "row_id").select(
            "doc_id", "ids"
        )
        frames = sorted_tokens.mapInArrow(
            partial(_encode_frames, codec=Codec(frequencies), id_type=id_type),
            _FRAME_SCHEMA,
        )
        frames.write.option("parquet.page.size.row.check.min", 1).parquet(
            f"{path}/frames"
        )

    shard_sizes = aggregate(
        spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames"),
        ["shard"],
        size="sum(n_tokens)",
    )
    shard_sizes.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start"
    ).write.parquet(f"{path}/shards")


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, end: int = (1 << 63) - 1
) -> DataFrame:
    """Decode the documents whose first token offset is in ``[start, end)``. Reads all documents by default.

    Returns ``doc_id, start, ids``, with the ids as little-endian unsigned 32-bit integers. Only the blocks containing
    these documents are decoded. A checksum mismatch fails the job.
    """
    frequency_table = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("token_id")
    )
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    frames = lookup_join(
        spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames"), shards, ["shard"]
    )
    with_offsets = frames.selectExpr("*", "shard_start + frame_start AS start")
    decode = partial(
        _decode_frames,
        codec=Codec(to_numpy(frequency_table["frequency"])),
        wanted=(start, end),
    )
    overlapping = with_offsets.where(f"start < {end} AND start + n_tokens > {start}")
    return overlapping.mapInArrow(decode, "doc_id long, start long, ids binary")


def _count_ids(tokens: DataFrame, vocab_size: int, id_type: type) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                Ragged.from_binary(batch["ids"], id_type).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "token_id long, count long"
    )
    token_counts = aggregate(partial_counts, ["token_id"], count="sum(count)").toArrow()
    totals = np.zeros(vocab_size, np.int64)
    totals[to_numpy(token_counts["token_id"])] = to_numpy(token_counts["count"])
    return totals


def _tokenize(
    batches: Batches, shared: Broadcast, end_id: int, id_type: type
) -> Iterator[pa.RecordBatch]:
    """Tokenize each batch. The encoder and its cache live in the broadcast value, which workers reuse across tasks."""
    # Avoid oversubscription: Spark has assigned the other cores to other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"], id_type)
    for batch in split_batches(batches):
        ids = shared.value["encoder"](batch["text"])
        terminated_ids = Ragged.of_sizes(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": terminated_ids.to_binary()}
        )


def _encode_frames(
    batches: Batches, codec: Codec, id_type: type
) -> Iterator[pa.RecordBatch]:
    shard = pa.array([TaskContext.get().partitionId()], pa.int32())
    frame_start = 0
    for batch in split_batches(
        batches, "ids", FRAME_TOKENS * np.dtype(id_type).itemsize
    ):
        ids = Ragged.from_binary(batch["ids"], id_type)
        frame = codec.encode(ids.values)
        yield pa.record_batch(
            {
                "shard": shard,
                "frame_start": [frame_start],
                "n_tokens": [frame.n_tokens],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "sizes": [ids.sizes],
                "cursors": [frame.cursors],
                "states": [frame.states.ravel()],
                "checksums": [frame.checksums],
                "payload": [frame.payload.tobytes()],
            }
        )
        frame_start += frame.n_tokens


def _decode_frames(
    batches: Batches, codec: Codec, wanted: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        sizes, cursors, states, checksums = (
            to_numpy(row[name].values)
            for name in ("sizes", "cursors", "states", "checksums")
        )
        payload = np.frombuffer(row["payload"].as_py(), "<u4")
        frame = Frame(
            row["n_tokens"].as_py(),
            cursors,
            states.reshape(-1, LANES),
            checksums,
            payload,
        )
        bounds = offsets(sizes)
        starts = row["start"].as_py() + bounds[:-1]
        first, end = np.searchsorted(starts, wanted)
        if first < end:
            ids = Ragged.of_sizes(
                codec.decode(frame, bounds[first], bounds[end]), sizes[first:end]
            ).to_binary()
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values[first:end],
                    "start": starts[first:end],
                    "ids": ids,
                }
            )
