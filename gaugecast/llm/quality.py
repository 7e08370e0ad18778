"""A quality classifier that learns passage attention weights from document-level labels."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugecast.llm.corpus import collect_labelled_sample, select_texts
from gaugecast.llm.kernels import attention
from gaugecast.llm.kernels.arrays import Batches, Ragged
from gaugecast.llm.kernels.passages import passage_features
from gaugecast.llm.kernels.text import split_batches, text_chunk_slices
from gaugecast.workspace import ScratchScope


@dataclass(frozen=True)
class QualityModel:
    network: attention.Network
    passage_words: int


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    sample_rows: int = 6000,
    sample_chars: int = 16_000_000,
    seed: int = 0,
) -> QualityModel:
    """Train a text classifier on the ``quality`` column (0 or 1) of ``labels``, joined to ``docs`` on ``doc_id``.

    The training sample is capped at ``sample_rows`` full texts or ``sample_chars`` characters, whichever is reached
    first. Rows with a null label or id are excluded. With no labels, the model scores every text 0.5.
    """
    with ScratchScope(docs.sparkSession):
        matched = labels.selectExpr("doc_id", "double(quality) AS label").join(
            docs.select("doc_id"), "doc_id", "semi"
        )
        texts, targets = collect_labelled_sample(
            docs, matched, sample_rows, sample_chars
        )
    texts = pa.array(texts, pa.string())
    chunks = text_chunk_slices(texts) or [slice(0)]
    bags = Ragged.joined(
        [passage_features(texts[chunk], passage_words) for chunk in chunks]
    )
    return QualityModel(attention.fit(bags, np.array(targets), seed), passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each document from the attention-weighted mean of all its encoded passages, without a shuffle.

    Returns ``doc_id, score, n_passages, top_passage, top_attention`` for every row, including duplicates and null ids.
    ``score`` is the probability of label 1. ``top_passage`` is the zero-based index of the highest-weighted passage
    (the first, on ties). Null or blank text is scored as one empty passage. Other columns are ignored, and empty input
    yields an empty result.
    """
    schema = "doc_id long, score double, n_passages long, top_passage long, top_attention double"
    return select_texts(docs).mapInArrow(partial(_score_batches, model=model), schema)


def _score_batches(batches: Batches, model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags = passage_features(batch["text"], model.passage_words)
        output = attention.forward(model.network, bags)
        top_passages = np.array(
            [weights.argmax() for weights in bags.holding(output.weights)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": output.scores,
                "n_passages": bags.sizes,
                "top_passage": top_passages,
                "top_attention": output.weights[bags.bounds[:-1] + top_passages].astype(
                    np.float64
                ),
            }
        )
