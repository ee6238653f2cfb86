"""The embedding store: text codec and versioned Parquet snapshots.

The store's own format keeps one row per ``(kind, key)`` with the vector as
colon-joined decimal numbers, ``''`` meaning "no vector". Typed vectors are
``array<float>``. Saved stores are immutable versions: an update writes a new
version folder and marks it complete with ``_SUCCESS``; readers take the
newest complete version, so the previous one stays readable until then.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VECTOR_DIM = 128


def text_import(store: DataFrame) -> DataFrame:
    """Parse ``kind, key, value`` text rows into ``kind, id, vector``.

    ``''`` becomes a null vector. The store holds one row per ``(kind,
    key)``, so this is a per-row projection with no shuffle.
    """
    return store.select(
        "kind",
        F.expr("try_cast(key as bigint)").alias("id"),
        F.when(F.col("value") == "", F.lit(None))
        .otherwise(F.expr("try_cast(split(value, ':') as array<float>)"))
        .alias("vector"),
    )


def text_export(emb: DataFrame) -> DataFrame:
    """Write ``kind, id, vector`` back as ``kind, key, value`` text rows.

    Each float is written in its shortest round-tripping form, so importing
    the export gives back the same floats.
    """
    return emb.select(
        "kind",
        F.col("id").cast("string").alias("key"),
        F.coalesce(F.array_join(F.col("vector").cast("array<string>"), ":"), F.lit("")).alias("value"),
    )


def item_vectors(emb: DataFrame) -> DataFrame:
    """Non-null item vectors as ``id, vector``."""
    return emb.where((F.col("kind") == "item") & F.col("vector").isNotNull()).select("id", "vector")


def user_vectors(emb: DataFrame) -> DataFrame:
    """Non-null user vectors as ``id, vector``."""
    return emb.where((F.col("kind") == "user") & F.col("vector").isNotNull()).select("id", "vector")


def lookup(ids: DataFrame, emb: DataFrame, kind: str, id_col: str = "id") -> DataFrame:
    """Attach the stored vector of ``kind`` to each row; null when absent."""
    side = emb.where(F.col("kind") == kind).select(F.col("id").alias(id_col), "vector")
    return ids.join(side, id_col, "left")


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace the given ``(kind, id)`` entries; every other entry survives."""
    kept = old.join(new.select("kind", "id"), ["kind", "id"], "left_anti")
    return kept.unionByName(new.select("kind", "id", "vector"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the completely written versions under ``root``, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(name)
    return sorted(out)


def save_version(emb: DataFrame, root: str) -> str:
    """Write ``emb`` as a new version under ``root`` and return its path.

    The version becomes current only once Spark has written ``_SUCCESS``;
    one writer per store is assumed.
    """
    spark = emb.sparkSession
    existing = complete_versions(spark, root)
    stamp = max(time.time_ns(), int(existing[-1][2:]) + 1 if existing else 0)
    path = f"{root.rstrip('/')}/v={stamp:020d}"
    emb.select("kind", "id", "vector").write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version under ``root``, or None when there is none."""
    versions = complete_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{versions[-1]}")
