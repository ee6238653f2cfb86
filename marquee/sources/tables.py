"""The service's input tables, one Parquet file (or folder) each.

Every reader selects the documented columns with their types, so a scan reads
only what a plan needs (Catalyst prunes the rest) and filters are pushed into
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "titles": [
        ("item_id", "bigint"), ("name", "string"), ("genre", "string"), ("type", "string"),
        ("episodes", "string"), ("rating", "double"), ("members", "bigint"), ("row_ord", "bigint"),
    ],
    "ratings": [("user_id", "bigint"), ("item_id", "bigint"), ("rating", "int")],
    "action_messages": [
        ("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("key", "string"),
        ("value", "string"), ("ts", "timestamp"),
    ],
    "title_pages": [
        ("item_id", "bigint"), ("url", "string"), ("fetched_at", "timestamp"),
        ("status", "int"), ("html", "string"),
    ],
    "title_details": [
        ("item_id", "bigint"), ("alt_title", "array<string>"), ("aired", "array<string>"),
        ("image_url", "string"), ("row_ord", "bigint"),
    ],
    "vector_store": [("kind", "string"), ("key", "string"), ("value", "string")],
    "rec_requests": [
        ("query_id", "bigint"), ("kind", "string"), ("user_id", "bigint"),
        ("item_id", "bigint"), ("requested_at", "timestamp"),
    ],
}

CATALOG_COLUMNS = ["item_id", "name", "genre", "type", "episodes", "rating", "members"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def ddl(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its documented column types."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def titles(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "titles")


def ratings(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "ratings")


def action_messages(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "action_messages")


def title_pages(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "title_pages")


def title_details(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "title_details")


def vector_store(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "vector_store")


def rec_requests(spark: SparkSession, base: str, kind: str | None = None) -> DataFrame:
    df = load_table(spark, base, "rec_requests")
    return df if kind is None else df.where(F.col("kind") == kind)
