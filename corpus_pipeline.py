"""From raw documents to packed token ids: the stages of the training-data pipeline.

Each stage takes (spark, docs, folder) and works on everything the stage before it kept. ``run`` applies
them to the documents of a folder, with a Parquet table between any two, so a restart or a lost executor
repeats one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.llm import contamination, mixing, near_copies, packing, quality
from odflow.llm.stage import stored
from odflow.sources.tables import read_input


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts; it is fitted on the documents at hand."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_input(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies (five-word shingles, similarity of at least 0.8)."""
    return near_copies.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a ten-word passage of a benchmark item."""
    return contamination.drop_contaminated(docs, read_input(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target."""
    return mixing.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed rows of token ids."""
    return packing.pack_tokens(docs, packing.default_vocabulary())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing to target weights", mix_sources),
    ("token-id output", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_input(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
