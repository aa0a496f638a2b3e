"""The link cache as one JSON object: name -> {"Website", "Amazon Page", "Goodreads Page"}.

The writer sorts the entries by name over part files, one entry to a line. The
files joined in name order form one JSON object, yet no task holds more than its
share of it. Such a folder is read back line by line, so large files split. Any
other cache, made by hand or by another program, is read file by file, each a
whole JSON object in whatever layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from backshelf.schemas import LINK_CACHE, LINK_CACHE_JSON_FIELDS
from backshelf.sources.snapshots import MARKER, path_exists

_ENTRY = StructType([StructField(v, StringType()) for v in LINK_CACHE_JSON_FIELDS.values()])
_OBJECT = MapType(StringType(), _ENTRY)


def _json_objects(spark: SparkSession, path: str) -> DataFrame:
    """``value``: JSON objects that together hold every entry of the cache."""
    if not path_exists(spark, f"{path}/{MARKER}"):
        return spark.read.text(path, wholetext=True).where(F.length(F.trim("value")) > 0)
    # A line is '{' or ',' and an entry; the last one only closes the object.
    entries = spark.read.text(path).where(~F.col("value").isin("}", "{}"))
    return entries.select(F.concat(F.lit("{"), F.expr("substring(value, 2)"), F.lit("}")).alias("value"))


def scan_link_cache(spark: SparkSession, path: str, absent: str | None = "") -> DataFrame:
    """One row per cached name; an absent field reads as ``absent`` and a missing path as no rows.

    ``write_link_cache`` leaves null links out, so with None they come back as they were.

    Text that is not a JSON object of link entries fails the read.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], LINK_CACHE)
    entries = _json_objects(spark, path).select(
        F.explode(F.from_json("value", _OBJECT, {"mode": "FAILFAST"})).alias("author_name", "links")
    )
    return entries.select(
        "author_name",
        *[
            F.coalesce(F.col("links").getField(field), F.lit(absent)).alias(name)
            for name, field in LINK_CACHE_JSON_FIELDS.items()
        ],
    )


def _entry() -> Column:
    """``"name":{...}``: an object of one name without its outer braces."""
    links = F.struct(*[F.col(name).alias(field) for name, field in LINK_CACHE_JSON_FIELDS.items()])
    whole = F.to_json(F.create_map("author_name", links))
    return F.substring(whole, F.lit(2), F.length(whole) - 2)


def write_link_cache(cache: DataFrame, path: str) -> None:
    """Write ``cache`` under ``path`` as one name-keyed JSON object, spread over files in name order.

    Null links are left out of an entry and null names out of the cache. An object
    holds a name once: of several rows for a name, the greatest entry stays.
    """
    named = cache.where(F.col("author_name").isNotNull())
    entries = named.select("author_name", _entry().alias("entry")).groupBy("author_name").agg(F.max("entry").alias("entry"))
    first = entries.agg(F.min("author_name")).first()[0]
    opening = F.when(F.col("author_name") == F.lit(first), "{").otherwise(",")
    lines = entries.select(F.lit(False).alias("closes"), "author_name", F.concat(opening, "entry").alias("value"))
    end = cache.sparkSession.range(1).select(
        F.lit(True).alias("closes"), F.lit("").alias("author_name"), F.lit("{}" if first is None else "}").alias("value")
    )
    lines.unionByName(end).orderBy("closes", "author_name").select("value").write.mode("errorifexists").text(path)
