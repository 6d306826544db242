"""From raw documents to balanced training shards, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents that go
on; its result is written as Parquet and read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.decontaminate import drop_contaminated
from lakeshore.llm.language import keep_known_languages
from lakeshore.llm.mixing import mix_sources
from lakeshore.llm.near_duplicates import drop_near_duplicates
from lakeshore.llm.shards import shard_by_bytes
from lakeshore.session import work_dir
from lakeshore.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without a recognisable language."""
    return keep_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mix_sources(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its place there."""
    return shard_by_bytes(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("mixing", weighted_sources),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
