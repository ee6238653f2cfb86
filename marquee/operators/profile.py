"""Data profile of ratings and catalog: counts, histograms, summaries.

Statistics follow the usual data-frame conventions: sample standard
deviation, quartiles by linear interpolation at ``p * (n - 1)``, and
equal-width bins whose last bin also holds the maximum. Exact quartiles use
Spark's ``percentile`` aggregate, whose buffer holds one counter per distinct
value, small for scores and activity counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators import features, ratings


def overview(ratings_df: DataFrame) -> DataFrame:
    """Rows, distinct items, distinct users and distinct non-null scores."""
    return ratings_df.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("rating").alias("n_values"),
    )


def summary(values: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of ``col``."""
    v = F.col(col).cast("double")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = values.where(F.col(col).isNotNull()).agg(
        F.count(v).alias(count_name),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    )
    std = F.when(F.col(count_name) > 1, F.col("std"))
    return agg.select(
        count_name, "mean", std.alias("std"), "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


def histogram(values: DataFrame, col: str, bins: int | None = None, count_name: str = "n",
              bins_from_distinct: bool = False) -> DataFrame:
    """Equal-width histogram of ``col`` with empty bins included.

    ``bins`` fixes the bin count; with ``bins_from_distinct`` it is twice the
    number of distinct values plus one. The range is [min, max], widened by
    0.5 each way when min = max. Bin i covers [lo0 + i*w, lo0 + (i+1)*w) and
    the last bin also holds the maximum. Returns ``bin, lo, hi, count_name``.
    """
    v = F.col(col).cast("double")
    vals = values.where(F.col(col).isNotNull()).select(v.alias("v"))
    nbins = (F.count_distinct("v") * 2 + 1) if bins_from_distinct else F.lit(bins)
    stats = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), nbins.cast("int").alias("b"))
    stats = stats.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"),
        "b",
    ).withColumn("w", (F.col("hi0") - F.col("lo0")) / F.col("b"))
    # one row of bounds, attached to every value by a broadcast
    edges = vals.crossJoin(F.broadcast(stats))
    guess = F.floor((F.col("v") - F.col("lo0")) / F.col("w")).cast("int")
    edges = edges.withColumn("_g", guess)
    lower = F.col("lo0") + F.col("_g") * F.col("w")
    upper = F.col("lo0") + (F.col("_g") + 1) * F.col("w")
    fixed = F.when(F.col("v") < lower, F.col("_g") - 1).when(F.col("v") >= upper, F.col("_g") + 1).otherwise(F.col("_g"))
    binned = edges.select(F.least(F.greatest(fixed, F.lit(0)), F.col("b") - 1).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias(count_name))
    all_bins = stats.select("lo0", "w", F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo0") + F.col("bin") * F.col("w")).alias("lo"),
        (F.col("lo0") + (F.col("bin") + 1) * F.col("w")).alias("hi"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    )


def rating_histogram(ratings_df: DataFrame) -> DataFrame:
    return histogram(ratings_df, "rating", bins_from_distinct=True)


def rating_summary(ratings_df: DataFrame) -> DataFrame:
    return summary(ratings.valid(ratings_df), "rating", count_name="n")


def activity_histogram(ratings_df: DataFrame, by: str, bins: int = 100) -> DataFrame:
    counts = ratings.valid(ratings_df).groupBy(by).agg(F.count("*").alias("n"))
    name = "n_items" if by == "item_id" else "n_users"
    return histogram(counts, "n", bins, count_name=name)


def activity_summary(ratings_df: DataFrame, by: str) -> DataFrame:
    counts = ratings.valid(ratings_df).groupBy(by).agg(F.count("*").alias("n"))
    return summary(counts, "n")


def genre_frequency(titles: DataFrame) -> DataFrame:
    """Occurrences of each trimmed genre token, most frequent first."""
    tokens = features.genre_explode(titles)
    counts = tokens.groupBy("genre").agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("genre"))


def _label(df: DataFrame, section: str, cols: dict[str, Column]) -> DataFrame:
    return df.select(F.lit(section).alias("section"), F.to_json(F.struct(*[c.alias(k) for k, c in cols.items()])).alias("row"))


def profile_report(ratings_df: DataFrame, titles: DataFrame) -> DataFrame:
    """All profile sections as ``section, row`` with each row as JSON text."""
    parts = [
        ("ratings_overview", overview(ratings_df)),
        ("rating_histogram", rating_histogram(ratings_df)),
        ("rating_summary", rating_summary(ratings_df)),
        ("item_activity_histogram", activity_histogram(ratings_df, "item_id")),
        ("item_activity_summary", activity_summary(ratings_df, "item_id")),
        ("user_activity_histogram", activity_histogram(ratings_df, "user_id")),
        ("user_activity_summary", activity_summary(ratings_df, "user_id")),
        ("genre_frequency", genre_frequency(titles)),
        ("rating_count_vs_mean", ratings.rating_count_vs_mean(ratings_df)),
    ]
    out = None
    for name, df in parts:
        labelled = _label(df, name, {c: F.col(c) for c in df.columns})
        out = labelled if out is None else out.unionByName(labelled)
    return out
