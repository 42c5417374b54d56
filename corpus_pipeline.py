"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's result as Parquet in the session's checkpoint folder, so a lost executor
or a failed stage never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscore.llm import benchmark_leaks, mixing, near_duplicates, personal_data, quality_rules
from linkscore.session import scratch_path
from linkscore.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def sanitisation(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and the words that reveal it."""
    return personal_data.sanitise(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Weight the sources and put their documents in training order."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("benchmark decontamination", decontamination),
    ("personal data", sanitisation),
    ("source mixing", mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
