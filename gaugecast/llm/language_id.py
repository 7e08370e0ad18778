"""Language identification using error-correcting output codes, trained on the corpus' own language labels."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from gaugecast.llm.corpus import collect_labelled_sample, select_texts
from gaugecast.llm.kernels import output_codes
from gaugecast.llm.kernels.output_codes import LanguageModel
from gaugecast.llm.kernels.text import Alphabet, text_chunk_slices
from gaugecast.workspace import ScratchScope

MIN_MARGIN = 0.2


def fit_languages(
    docs: DataFrame,
    sample_rows: int = 1000,
    sample_chars: int = 8_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the documents that have both a ``lang`` label and an id.

    The training sample is balanced across languages and capped at ``sample_rows`` full texts or ``sample_chars``
    characters, whichever is reached first. With no training data, the model predicts ``und`` for every text.
    """
    with ScratchScope(docs.sparkSession):
        labels = docs.selectExpr("doc_id", "string(lang) AS label")
        return output_codes.fit(
            *collect_labelled_sample(
                docs, labels, sample_rows, sample_chars, balanced=True
            ),
            seed,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each document's language from its full text alone, without a shuffle.

    Returns ``doc_id, lang_pred, score, ambiguous, rejected`` for every row, including duplicates and null ids.
    ``score`` is the probability of the nearest codeword, with ties broken alphabetically by language. A text is
    ambiguous if its margin over the runner-up is below ``min_margin``. A text that is null or has no letters is ``und``
    with score 0. Both cases are rejected. Other columns are ignored, and empty input yields an empty result.
    """
    return (
        select_texts(docs)
        .select("doc_id", _prediction_column(model, min_margin).alias("found"))
        .select("doc_id", "found.*")
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, preserving all columns."""
    return docs.where(~_prediction_column(model, min_margin)["rejected"])


def _prediction_column(model: LanguageModel, min_margin: float) -> Column:
    @arrow_udf("lang_pred string, score double, ambiguous boolean, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = Alphabet()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    model.predict(texts[chunk], alphabet, min_margin)
                    for chunk in text_chunk_slices(texts)
                ]
            )

    return predict(expr("string(text)"))
