"""Raw input tables, read with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickermood.schemas import RAW_TABLES


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table (``candle_responses``, ``markets``, ``index_responses``,
    ``post_fetches`` or ``forum_feeds``) from a folder of Parquet files."""
    return spark.read.schema(RAW_TABLES[name]).parquet(raw_path(data_dir, name))
