"""Production settings for the corpus operators, shared by the jobs and the pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import curriculum, markov, packing
from marketloom.llm.corpus import read_table
from marketloom.llm.secret_scan import SecretScanner
from marketloom.llm.tokens import vocabulary_file
from marketloom.llm.toxicity import ToxicityFilter, train_filter

ARCHIVE_VOCABULARY = "byte_bpe_50k.json"
ARCHIVE_END_ID = 2

TRAINING_VOCABULARY = "word_bpe_49k.json"
TRAINING_END_ID = 1
SEQUENCE_LENGTH = 2048

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Source weights at the start, middle and end of training, with time averages of 5, 2 and 1.
# Training starts on a broad mix and ends mostly on the preferred sources.
WEIGHT_CYCLE = ((3.0, 5.0, 7.0), (2.0, 2.25, 1.5), (1.75, 1.0, 0.25))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout, whose labels are evaluation-only."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity_filter(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Train a toxicity filter on the labelled documents in `data_dir`, excluding the holdout."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    return train_filter(read_table(spark, data_dir, "documents"), labels)


def train_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner, using the documents as its source of ordinary words."""
    return SecretScanner(markov.train_model(markov.build_labelled_samples(docs)))


def assign_curriculum_positions(
    docs: DataFrame, size: Column | None = None
) -> DataFrame:
    """Assign training positions, allocating `WEIGHT_CYCLE` schedules to sources round-robin."""
    schedules = curriculum.cyclic_schedules(docs, WEIGHT_CYCLE)
    return curriculum.assign_training_positions(
        docs, schedules, MIX_BUDGET, MAX_EPOCHS, size
    )


def pack(
    docs: DataFrame,
    path: str,
    tokenizer_dir: str | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Pack the documents into training sequences, write them to `path` and read them back."""
    vocabulary_path = vocabulary_file(TRAINING_VOCABULARY, tokenizer_dir)
    packing.write_sequences(
        docs, path, vocabulary_path, TRAINING_END_ID, SEQUENCE_LENGTH, order
    )
    return packing.read_sequences(docs.sparkSession, path)
