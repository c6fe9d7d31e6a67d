"""Readers for the stored input tables.

Every job reads its inputs from one folder holding one Parquet file (or folder)
per table: ``roster``, ``affinity``, ``tag_docs``, ``allow_docs`` and
``pair_requests``. Only the columns a job selects are read, and filters on them
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("roster", "affinity", "tag_docs", "allow_docs", "pair_requests")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table of the input folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_roster(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "roster")


def read_affinity(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "affinity")


def read_tag_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tag_docs")


def read_allow_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "allow_docs")


def read_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pair_requests")
