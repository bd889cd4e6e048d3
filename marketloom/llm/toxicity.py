"""A toxicity filter: a convolutional classifier, and a threshold for each language.

The network is fitted on a bounded sample of the labelled documents. The thresholds are calibrated
on a reserved fold and on every other labelled document whose text was not drawn for that sample.
A score depends on the text alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.convnet import NetworkConfig, ConvNet
from marketloom.llm.corpus import batched_arrow_udf, source_key, text_or_empty
from marketloom.operators.keys import Lookup

DEFAULT_THRESHOLD = 0.7

# One labelled id in this many is never drawn, so that a small corpus has labels left to calibrate.
_FOLDS = 8
# Thresholds are multiples of one over this.
_STEPS = 100


@dataclass(frozen=True)
class SampleLimits:
    """The most distinct texts, and bytes of text, that each class contributes to fitting."""

    rows: int = 3000
    size: int = 8 * 2**20


@dataclass(frozen=True)
class ToxicityFilter:
    """A fitted network, and the languages whose `threshold` is not the default."""

    network: ConvNet
    thresholds: Lookup

    def judge(self, docs: DataFrame) -> DataFrame:
        """Per row: `doc` (all its columns), `score`, its language's `threshold` and `rejected`.

        A null text is scored as an empty one. The null language is a language like any other, and
        an unknown one has the default threshold. A score equal to the threshold rejects. Repeated
        rows are judged alike, and an empty table stays empty.
        """
        scored = docs.select(
            F.struct("*").alias("doc"),
            source_key("lang").alias("language"),
            _score(self.network).alias("score"),
        )
        return (
            self.thresholds.join(scored, ["language"], "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
            .selectExpr("doc", "score", "threshold", "score >= threshold AS rejected")
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """The rows that are not rejected, unchanged."""
        return self.judge(docs).filter("NOT rejected").select("doc.*")


def train_filter(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits | None = None,
    shape: NetworkConfig | None = None,
) -> ToxicityFilter:
    """Learn from the `labels` (`doc_id`, `toxic` 0 or 1) of some of the documents.

    Null labels and ids are ignored, and an id that is labelled both ways counts as toxic. Without
    examples of both classes, every text scores 0.5.
    """
    verdicts = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    verdicts = verdicts.agg(F.max("toxic").alias("toxic"))
    calibrates = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_FOLDS)) == 0
    texts = docs.select("doc_id", "lang", text_or_empty().alias("text"))

    examples = _draw(texts, verdicts.filter(~calibrates), sample or SampleLimits())
    drawn = docs.sparkSession.createDataFrame(examples.select(["lot"])).distinct()
    network = ConvNet(shape or NetworkConfig())
    network.fit(examples["text"].combine_chunks(), examples["toxic"].to_numpy())
    # Arrow would keep the sample's memory for reuse as long as the application runs.
    del examples
    pa.default_memory_pool().release_unused()

    unseen = (
        Lookup(verdicts)
        .join(texts, ["doc_id"])
        .join(F.broadcast(drawn), F.xxhash64("text") == F.col("lot"), "left")
        .filter(calibrates | F.isnull("lot"))
    )
    scored = unseen.select("lang", "toxic", _score(network).alias("score"))
    return ToxicityFilter(network, Lookup(calibrate(scored)))


def calibrate(scored: DataFrame) -> DataFrame:
    """From `lang`, `toxic` and `score`: each `language` with a better `threshold` than the default.

    The best threshold makes the fewest errors, and of equals is the nearest to the default. It is
    adopted only if a sign test on the documents whose verdict it changes favours it by two standard
    deviations, so a language with few labels keeps the default.
    """
    default = round(DEFAULT_THRESHOLD * _STEPS)
    step = F.least(F.floor(F.col("score") * _STEPS), F.lit(_STEPS - 1))
    histogram = scored.groupBy(
        source_key("lang").alias("language"), step.alias("step")
    ).agg(F.count("*").alias("n"), F.sum(2 * F.col("toxic") - 1).alias("toxic_excess"))
    # Each step is a candidate: move the threshold from the default to just beyond that step.
    raises = F.col("step") >= default
    edge = F.col("step") + raises.cast("int")
    passed = Window.partitionBy("language", raises).orderBy(F.abs(edge - default))
    candidates = histogram.select(
        "language",
        edge.alias("edge"),
        F.sum(F.when(raises, -1).otherwise(1) * F.col("toxic_excess"))
        .over(passed)
        .alias("gain"),
        F.sum("n").over(passed).alias("changed"),
    )
    merit = F.struct("gain", -F.abs(F.col("edge") - default), "edge")
    proven = candidates.filter("gain >= 2 * sqrt(changed)")
    return proven.groupBy("language").agg(
        (F.max_by("edge", merit) / _STEPS).alias("threshold")
    )


def _draw(texts: DataFrame, verdicts: DataFrame, sample: SampleLimits) -> pa.Table:
    """Of each class, the distinct texts with the lowest hashes that fit the sample's bounds."""
    hashed = texts.select("doc_id", "text", F.xxhash64("text").alias("lot"))
    candidates = (
        hashed.select("doc_id", "lot", F.octet_length("text").alias("size"))
        .join(verdicts, "doc_id")
        .filter(F.col("size") <= sample.size)
        .groupBy("lot", "size")
        .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    )
    clean, toxic = (
        candidates.filter(F.col("toxic") == label).orderBy("lot").limit(sample.rows)
        for label in (0, 1)
    )
    drawn = clean.union(toxic).toArrow().sort_by("lot")
    classes = drawn["toxic"].to_numpy()
    sizes = drawn["size"].to_numpy()
    used = np.where(
        classes, np.cumsum(sizes * classes), np.cumsum(sizes * (1 - classes))
    )
    chosen = texts.sparkSession.createDataFrame(drawn.filter(used <= sample.size))
    examples = hashed.join(F.broadcast(chosen), ["doc_id", "lot"]).select(
        "lot", "text", "toxic"
    )
    return examples.distinct().toArrow().sort_by("lot")


def _score(network: ConvNet) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.score(texts))

    # Marked so that a filter on the score reuses it, and does not compute it a second time.
    return batched_arrow_udf(score, "double").asNondeterministic()(text_or_empty())
