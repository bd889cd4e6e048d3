"""Five-stage pipeline that converts raw documents into training sequences.

Each stage reads the previous stage's output, and all but the last preserve the schema. `run`
writes every stage to Parquet, so losing an executor never recomputes an earlier stage.
Null text is treated as empty, every row is a document even if its id is null or duplicated, and
empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import curriculum, packing, recipe, simhash
from marketloom.llm.corpus import read_table
from marketloom.session import build_session, output_folder, trigger_context_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_cleanup(stage: Stage) -> Stage:
    """Trigger Spark context cleanup before and after a stage to release unused resources."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trigger_context_cleanup(spark)
        result = stage(spark, docs, sf_dir)
        trigger_context_cleanup(spark)
        return result

    return wrapper


@_with_cleanup
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a filter trained on the labelled documents in `sf_dir`."""
    return recipe.train_toxicity_filter(spark, sf_dir).keep_clean(docs)


@_with_cleanup
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


@_with_cleanup
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder, keeping every document."""
    return recipe.train_secret_scanner(docs).redact(docs)


@_with_cleanup
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample non-empty documents according to the source mix and sort into training order."""
    return curriculum.explode_in_training_order(
        recipe.assign_curriculum_positions(docs)
    ).select("doc.*")


@_with_cleanup
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row into sequences, numbered per sequence length in stored row order."""
    order = [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    return packing.list_pieces(
        recipe.pack(docs, output_folder(spark, None), order=order)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sequences with their ids.

    Each stage is written under its name in `output_dir`, by default a new shared folder.
    """
    root = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}", compression="zstd")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the documents and labels tables"
    )
    parser.add_argument("output_dir", help="a new folder for the stages")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)
