"""Turn the raw ``documents`` table into packed training sequences, one written stage after another.

Every stage works on all that the one before it kept. Its result is written as
Parquet and read back, so that a stage can be repeated alone and a lost executor
never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.decontamination import drop_contaminated
from fuelstar.llm.packing import packed_texts
from fuelstar.llm.quality import fit_quality, quality
from fuelstar.llm.shared import keep
from fuelstar.llm.simhash import drop_near_duplicates
from fuelstar.llm.toxicity import fit_nearest_examples, toxicity
from fuelstar.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more."""
    model = fit_nearest_examples(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model, spark).getField("score") < 0.7)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of poor quality than of good quality."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality(F.col("text"), model, spark) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window_words=10)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs
