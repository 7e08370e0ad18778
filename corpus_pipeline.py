"""From a raw corpus to a token store: identify languages, drop near copies and benchmark leaks, mix, and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER STORE_FOLDER

Each stage consumes the previous stage's output. All but the last return input rows with every column preserved,
regardless of column names. Empty input yields empty output, and there is no limit on text length. The first stage sets
a small Arrow batch size, unless one is already configured, so that the pipeline runs on executors with little memory
overhead. `run` restores the setting on exit.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from gaugecast.llm.corpus import configure_arrow_batch_size, read_table, small_batches
from gaugecast.llm.decontamination import drop_contaminated
from gaugecast.llm.jaccard_join import drop_near_duplicates
from gaugecast.llm.jobs import SOURCE_WEIGHTS, store_and_list_tokens
from gaugecast.llm.language_id import fit_languages, keep_identified
from gaugecast.llm.mixing import mix_documents
from gaugecast.session import build_session
from gaugecast.workspace import ScratchScope, stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' tags, and drop texts that are null, have no letters or are ambiguous.

    Each row is classified by its text alone, including duplicate rows and rows without an id or a tag.
    """
    configure_arrow_batch_size(spark)
    return keep_identified(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

    Rows are deduplicated by id. Null or blank texts and rows without an id never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, even with different numbers, names or units.

    Rows are deduplicated by id before matching. Null or blank texts and rows without an id are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Upsampled copies share the same id.

    Null is treated as a regular source, and a null text has zero words. Input rows with the same id count as one
    document, and a row without an id is emitted once.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write all rows to a token store in id order (nulls first) and list its contents. Null texts count as empty."""
    return store_and_list_tokens(docs, out)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the token store to ``out`` and return its listing.

    Each stage's result is materialized as Parquet for the next stage. These tables are deleted at the end.
    """
    *cleaning_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark), ScratchScope(spark) as scratch:
        for name, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir), name)
        return scratch.keep(encode(spark, docs, sf_dir, out), "token-list")


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="the folder of the new token store")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    arguments = parser.parse_args()
    listing_df = run(
        build_session(arguments.local_cores), arguments.corpus, arguments.store
    )
    listing_df.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
