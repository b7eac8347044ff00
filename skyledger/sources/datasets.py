"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUT_SCHEMAS


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flight records, without validation or deduplication."""
    return read_input(spark, data_dir, "legs")


def read_line_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read archived text files as ``(file_name, position, line)``, where ``position`` is the line's byte offset."""
    return read_input(spark, data_dir, table_name).withColumnRenamed(
        "byte_offset", "position"
    )
