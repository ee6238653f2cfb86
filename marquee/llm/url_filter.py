"""URL filtering against block lists that change over time.

List entries are dated: each change puts an entry on a list or takes it off.
Changes become validity intervals, and every capture is judged by the entries
in force when it was fetched, so a rerun over an old crawl gives the verdicts
of its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry``, ``category``, ``valid_from`` and ``valid_to`` (exclusive,
    null while in force) from changes ``entry``, ``category``, ``listed``
    (true: put on, false: taken off) and ``changed_at``.

    Of changes to an entry at the same time, putting on wins. Rows with a null
    entry, flag or time are left out; a null category is one of its own.
    """
    known = changes.where("entry is not null and listed is not null and changed_at is not null").groupBy(
        F.lower("entry").alias("entry"), "category", "changed_at"
    ).agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("entry", "category").orderBy("changed_at")
    return known.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed").select(
        "entry", "category", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def _entries_of(url: Column) -> Column:
    """List entries that would cover a URL: its host, each parent domain, and
    the host with each leading part of the path."""
    host = F.lower(F.regexp_extract(url, HOST, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*(/[^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    prefixes = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1))),
        lambda i: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(parts, F.lit(1), i), "/"))),
    )).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each capture was on a list when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns one row
    per distinct capture: those columns, ``blocked``, and the most specific
    ``entry`` in force with its ``category`` and ``valid_from``. URLs that are
    null or have no host, and captures without a fetch time, are not blocked.
    """
    captures = captures.select("page_id", "url", "fetched_at").distinct()
    hits = captures.select("*", F.explode(_entries_of(F.col("url"))).alias("entry")).join(
        validity_intervals(changes), "entry"
    ).where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    best = hits.groupBy("page_id", "url", "fetched_at").agg(
        F.max(F.struct(F.char_length("entry").alias("size"), "entry", "category", "valid_from")).alias("best")
    ).select(F.col("page_id").alias("_page"), F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), "best")
    return captures.join(
        best,
        F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")),
        "left",
    ).select(
        "page_id", "url", "fetched_at", F.col("best").isNotNull().alias("blocked"),
        "best.entry", "best.category", "best.valid_from",
    )
