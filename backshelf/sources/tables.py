"""Typed reads of the catalog service's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backshelf.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema.

    Columns are selected by name in declared order, so filters and
    projections applied later are pushed into the Parquet scan.
    """
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*schema.fieldNames())


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster")


def backlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backlist")


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_pages")


def search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_results")


def link_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_cache")


def page_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_uses")


def crawl_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_attempts")
