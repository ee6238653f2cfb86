"""Candidate recall and ranking for recommendation requests.

Shared pools (the top titles by published rating and by members) are small
and bounded by their size parameter, so they travel to every task as one
array value (a scalar subquery). Sampling, deduplication and ranking of a
request's list then happen inside its own row with array functions: no
shuffle, no per-request group, and skew in users or titles costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.hashing import DEFAULT_SEED, seeded_hash_sql
from marquee.functions.ordering import exclusive_prefix_sum
from marquee.operators.catalog import latest_rows

POOL_SIZE = 1000
LIST_SIZE = 20

# draw counts, as multiples of the list size plus a margin, tried in turn when
# a list still lacks distinct positions; the last level is so large that
# falling short is practically impossible, and if it ever happens the job
# fails rather than return a short list
DRAW_LEVELS = ((1, 10), (8, 0), (64, 0), (1024, 0))


def top_pool(titles: DataFrame, by: str, size: int = POOL_SIZE) -> DataFrame:
    """The ``size`` current titles with the largest ``by``, nulls last.

    Ties go to the smaller id. Returns ``pos`` (1..), ``item_id`` and ``by``.
    Uses a top-k per partition (TakeOrderedAndProject), never a full sort.
    """
    current = latest_rows(titles, [by])
    order = [F.desc_nulls_last(by), F.asc("item_id")]
    top = current.orderBy(*order).limit(size)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "item_id", by
    )


def high_rated_pool(titles: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    return top_pool(titles, "rating", size)


def popular_pool(titles: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    return top_pool(titles, "members", size)


def pool_row(pool: DataFrame, name: str) -> DataFrame:
    """The pool's item ids in pool order as a one-row table with one array."""
    packed = pool.agg(F.sort_array(F.collect_list(F.struct("pos", "item_id"))).alias("_a"))
    return packed.select(F.col("_a.item_id").alias(name))


def attach_pool(df: DataFrame, pool: DataFrame, name: str) -> DataFrame:
    """Add the pool as array column ``name`` to every row of ``df``.

    The pool table has one row whose size is bounded by the pool size, so it
    is broadcast; the big side is never shuffled.
    """
    return df.crossJoin(F.broadcast(pool_row(pool, name)))


def _draws_sql(salt: str, query_col: str, size_col: str, want_col: str, seed: int) -> str:
    """Distinct draw positions, trying larger draw counts until enough.

    Written as one ``aggregate`` over the draw counts so each level is
    evaluated once per row, and only when the previous level fell short.
    """
    h = seeded_hash_sql(f"'{salt}'", query_col, "j", seed=seed)
    levels = ", ".join(f"{a} * {want_col} + {b}" for a, b in DRAW_LEVELS)
    draws = f"slice(array_distinct(transform(sequence(0, k - 1), j -> pmod({h}, {size_col}))), 1, {want_col})"
    return (
        f"aggregate(array({levels}), cast(null as array<bigint>),"
        f" (acc, k) -> if(acc is not null and size(acc) >= {want_col}, acc, {draws}),"
        f" acc -> if(size(acc) >= {want_col}, acc,"
        f" raise_error('could not draw enough distinct positions for {salt}')))"
    )


def sample_pool(
    requests: DataFrame,
    pool: DataFrame,
    salt: str,
    out: str,
    n: int = LIST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``out``: ``min(n, P)`` pool items drawn without replacement.

    Positions are the first distinct values of ``h(salt, query_id, j) mod P``
    for ``j = 0, 1, ...``; the list is in draw order. An empty pool gives no
    rows.
    """
    df = attach_pool(requests, pool, "_pool").where(F.size("_pool") > 0)
    df = df.withColumn("_p", F.size("_pool")).withColumn("_m", F.least(F.lit(n), F.col("_p")))
    df = df.withColumn("_pos", F.expr(_draws_sql(salt, "query_id", "_p", "_m", seed)))
    df = df.withColumn(out, F.transform("_pos", lambda p: F.element_at(F.col("_pool"), (p + 1).cast("int"))))
    return df.drop("_pool", "_p", "_m", "_pos")


def explode_list(df: DataFrame, list_col: str, keys: list[str], item: str = "item_id") -> DataFrame:
    """One row per list element: ``keys``, ``pos`` (1..) and the element."""
    exploded = df.select(*keys, F.posexplode(list_col).alias("_i", item))
    return exploded.select(*keys, (F.col("_i") + 1).cast("int").alias("pos"), item)


def recall_high_rated(requests: DataFrame, titles: DataFrame, n: int = LIST_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    lists = sample_pool(requests.select("query_id"), high_rated_pool(titles), "high", "items", n, seed)
    return explode_list(lists, "items", ["query_id"])


def recall_popular(requests: DataFrame, titles: DataFrame, n: int = LIST_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    lists = sample_pool(requests.select("query_id"), popular_pool(titles), "pop", "items", n, seed)
    return explode_list(lists, "items", ["query_id"])


def first_listed(titles: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """The first ``n`` distinct ids by their first listing in the file."""
    firsts = titles.groupBy("item_id").agg(F.min("row_ord").alias("first_ord"))
    top = firsts.orderBy("first_ord").limit(n)
    return top.select(F.row_number().over(Window.orderBy("first_ord")).cast("int").alias("pos"), "item_id")


def recall_first_n(requests: DataFrame, titles: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """Every request gets the same list: the catalog's first ``n`` titles."""
    lists = attach_pool(requests.select("query_id"), first_listed(titles, n), "items")
    return explode_list(lists, "items", ["query_id"])


def recall_id_neighbours(requests: DataFrame, titles: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """``n`` consecutive ids in id order starting at the requested id.

    Near the end of the id range the window slides back to stay ``n`` long.
    Unknown or null ids give no rows.
    """
    ids = titles.select("item_id").distinct()
    ranked = exclusive_prefix_sum(ids, "item_id", out="r")
    total = ids.select(F.count("*")).scalar()
    asked = requests.where(F.col("item_id").isNotNull()).select("query_id", "item_id")
    asked = asked.join(ranked, "item_id").withColumn("_n", total)
    start = F.greatest(F.lit(0), F.least(F.col("r"), F.col("_n") - n))
    span = F.sequence(start, start + F.least(F.lit(n), F.col("_n")) - 1)
    slots = asked.select("query_id", F.posexplode(span).alias("_i", "r"))
    out = slots.join(ranked.withColumnRenamed("item_id", "nb"), "r")
    return out.select("query_id", (F.col("_i") + 1).cast("int").alias("pos"), F.col("nb").alias("item_id"))


STRATEGIES = ("user_embedding", "popular", "high_rated")


def union_lists(df: DataFrame, lists: list[tuple[str, str]], out: str = "cands", strategy_out: str | None = None) -> DataFrame:
    """Concatenate array columns in order, keeping each item's first occurrence.

    ``lists`` pairs an array column with a strategy name. A null list counts
    as empty. With ``strategy_out`` a parallel array names the list each kept
    item came from.
    """
    arrays = [F.coalesce(F.col(c), F.array().cast("array<bigint>")) for c, _ in lists]
    df = df.withColumn(out, F.array_distinct(F.concat(*arrays)))
    if strategy_out:

        def origin(x):
            expr = F.lit(lists[-1][1])
            for (c, name), arr in reversed(list(zip(lists[:-1], arrays[:-1]))):
                expr = F.when(F.array_contains(arr, x), F.lit(name)).otherwise(expr)
            return expr

        df = df.withColumn(strategy_out, F.transform(out, origin))
    return df


def rank_list(df: DataFrame, cands: str, out: str, n: int = LIST_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep the ``n`` candidates with the smallest ``h('rank', query, item)``.

    Ties go to the smaller item id. The order is the hash order: the ranker
    uses no preference, rating or history.
    """
    h = seeded_hash_sql("'rank'", "query_id", "x", seed=seed)
    keyed = F.expr(f"transform({cands}, x -> named_struct('k', {h}, 'item', x))")
    return df.withColumn(out, F.slice(F.array_sort(keyed), 1, n).getField("item"))


def union_recalls(lists: list[tuple[str, DataFrame]]) -> DataFrame:
    """Combine named recall strategies given as ``query_id, pos, item_id``
    frames, in priority order: each item keeps its first occurrence, and
    ``pos`` runs over the concatenation. Returns ``query_id, pos, item_id,
    strategy``.

    This is the extension point for new strategies; the built-in flow keeps
    its three lists as arrays in the request row instead, avoiding the
    shuffle on ``query_id`` this general form needs.
    """
    tagged = None
    for rank, (name, df) in enumerate(lists):
        part = df.select("query_id", "item_id", F.struct(F.lit(rank).alias("r"), F.col("pos").alias("p")).alias("_o"),
                         F.lit(name).alias("strategy"))
        tagged = part if tagged is None else tagged.unionByName(part)
    first = tagged.groupBy("query_id", "item_id").agg(F.min(F.struct("_o", "strategy")).alias("_f"))
    w = Window.partitionBy("query_id").orderBy(F.col("_f._o"))
    return first.select(
        "query_id", F.row_number().over(w).cast("int").alias("pos"), "item_id", F.col("_f.strategy").alias("strategy")
    )
