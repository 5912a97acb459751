"""Readers for the corpus input tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskweir.sources.feeds import feed_path, repartition_if_needed


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, "documents"), feed_path(data_dir, "documents")
    )
