"""Saved walk model: transition and entrance tables plus what they were built from.

A model lives in a version folder holding ``transitions/`` (a title's edges in
runs, as walks read them), ``entrances/`` and ``meta/`` (layout, like threshold
and an input fingerprint), with ``meta`` written last, so a folder without
``meta/_SUCCESS`` is incomplete and never read. A rebuild writes a new version; the old one stays readable until then.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: changes with the columns of the saved tables; models of another layout are rebuilt
LAYOUT = 2


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_version(spark: SparkSession, root: str) -> str | None:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    done = [
        s.getPath().getName()
        for s in fs.listStatus(hroot)
        if s.getPath().getName().startswith("v=")
        and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(s.getPath(), "meta/_SUCCESS"))
    ]
    return f"{root.rstrip('/')}/{sorted(done)[-1]}" if done else None


def fingerprint(liked: DataFrame) -> tuple[int, str]:
    """Order-independent digest of the liked rows: (row count, hash sum).

    Computed by one distributed aggregate; only two numbers reach the driver.
    """
    row = liked.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("user_id", "item_id", "rating").cast("decimal(38,0)")).cast("string").alias("h"),
    ).first()
    return int(row["n"]), str(row["h"])


def read_meta(spark: SparkSession, version: str) -> dict:
    row = spark.read.parquet(f"{version}/meta").first()
    return row.asDict() if row else {}


def save(transitions: DataFrame, entrances: DataFrame, root: str, threshold: int, digest: tuple[int, str]) -> str:
    spark = transitions.sparkSession
    path = f"{root.rstrip('/')}/v={time.time_ns():020d}"
    transitions.write.mode("errorifexists").parquet(f"{path}/transitions")
    entrances.write.mode("errorifexists").parquet(f"{path}/entrances")
    meta = spark.createDataFrame(
        [(threshold, digest[0], digest[1], LAYOUT)], "threshold int, n_rows long, digest string, layout int"
    )
    meta.coalesce(1).write.mode("errorifexists").parquet(f"{path}/meta")
    return path


def load(spark: SparkSession, version: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{version}/transitions"), spark.read.parquet(f"{version}/entrances")
