"""Five-stage pipeline that converts raw documents into token shards for training.

    python corpus_pipeline.py CORPUS OUTPUT

`CORPUS` is a directory containing the Parquet tables `documents` and `benchmark`. Each stage reads
the full output of the previous one. Intermediate results are materialized to Parquet, so losing an
executor only reruns a few tasks of one stage.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language_id import drop_rejected, fit_language_identifier
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.queries import (
    TRAINING_MIX,
    read_table,
    summarize_shards,
    write_training_shards,
)
from tillhouse.llm.tasks import workspace
from tillhouse.runtime.scratch import drop_materialized
from tillhouse.runtime.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the `lang` labels and drop documents that match no language."""
    return drop_rejected(docs, fit_language_identifier(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return mix_documents(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token shards and return each document's shard position, length and checksum."""
    return summarize_shards(write_training_shards(docs, folder))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents. Shards go to scratch space if `folder` is not set."""
    *transforms, write_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in [*transforms, partial(write_stage, folder=folder)]:
        with workspace(spark) as materialize:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    args = parser.parse_args()
    summary_df = run(build_session(), args.corpus, args.output)
    summary_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
