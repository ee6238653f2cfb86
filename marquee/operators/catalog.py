"""Catalog operators: current rows, lookups, merges and the crawl frontier.

The catalog file may list an id more than once; the listing with the largest
``row_ord`` is current. All operators here aggregate per id with ``max_by``,
which Spark computes with a partial (map-side) aggregate before the shuffle,
so a heavily re-listed id does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import CATALOG_COLUMNS


def latest_rows(titles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per ``item_id`` plus ``first_ord``, its first listing.

    Rows are never merged field by field: the latest listing wins whole.
    """
    cols = columns or [c for c in titles.columns if c != "item_id"]
    packed = F.struct(*[F.col(c) for c in cols])
    agg = titles.groupBy("item_id").agg(
        F.max_by(packed, F.col("row_ord")).alias("_row"),
        F.min("row_ord").alias("first_ord"),
    )
    return agg.select("item_id", *[F.col("_row")[c].alias(c) for c in cols], "first_ord")


def current_catalog(titles: DataFrame) -> DataFrame:
    """Current catalog rows with the detail columns other jobs attach."""
    return latest_rows(titles, [c for c in CATALOG_COLUMNS if c != "item_id"])


def title_detail_lookup(requests: DataFrame, titles: DataFrame) -> DataFrame:
    """Answer detail requests with the current catalog row.

    A null or unknown id gives no row; one bad key never fails the batch.
    """
    current = current_catalog(titles)
    asked = requests.where(F.col("item_id").isNotNull()).select("query_id", "item_id")
    return asked.join(current, "item_id", "inner").select("query_id", *CATALOG_COLUMNS)


def attach_details(cands: DataFrame, titles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Replace candidate ids by catalog rows, keeping every slot.

    ``cands`` has ``item_id`` plus the columns in ``keep``; an id missing from
    the catalog keeps its slot with null details.
    """
    current = current_catalog(titles)
    keep = keep or [c for c in cands.columns if c != "item_id"]
    details = [c for c in CATALOG_COLUMNS if c != "item_id"]
    return cands.join(current, "item_id", "left").select(*keep, "item_id", *details)


def latest_details(details: DataFrame) -> DataFrame:
    """Current crawled details per id: the row with the largest ``row_ord``."""
    packed = F.struct("alt_title", "aired", "image_url")
    agg = details.groupBy("item_id").agg(F.max_by(packed, F.col("row_ord")).alias("_d"))
    return agg.select(
        "item_id",
        F.col("_d.alt_title").alias("alt_title"),
        F.col("_d.aired").alias("aired"),
        F.col("_d.image_url").alias("image_url"),
        F.lit(True).alias("_matched"),
    )


def catalog_merge(titles: DataFrame, details: DataFrame) -> DataFrame:
    """Left-merge current catalog rows with current details.

    A matched details row overwrites even with empty lists or ''. Detail ids
    absent from the catalog are ignored.
    """
    current = latest_rows(titles, [c for c in CATALOG_COLUMNS if c != "item_id"])
    merged = current.join(latest_details(details), "item_id", "left")
    return merged.select(
        *CATALOG_COLUMNS,
        "first_ord",
        "alt_title",
        "aired",
        "image_url",
    )


def fetch_frontier(
    titles: DataFrame, details: DataFrame, base_url: str = "https://catalog.example.org/title/"
) -> DataFrame:
    """Catalog ids without crawled details, with the address to fetch."""
    ids = titles.select("item_id").distinct()
    todo = ids.join(details.select("item_id"), "item_id", "left_anti")
    return todo.select("item_id", F.concat(F.lit(base_url), F.col("item_id").cast("string")).alias("url"))


PAGE_FIELDS_SCHEMA = "item_id bigint, fetched_at timestamp, alt_title array<string>, aired array<string>, image_url string"


def page_details(pages: DataFrame) -> DataFrame:
    """Alternative title, airing text and cover image parsed from each page.

    Pages are parsed inside the tasks that hold them, one Arrow batch at a
    time (``mapInPandas``); only the three small fields leave the task.
    """
    from marquee.functions.html_fields import page_fields
    from marquee.session import ship_package

    ship_package(pages.sparkSession)

    def parse_batches(batches):
        import pandas as pd

        for batch in batches:
            fields = [page_fields(h) for h in batch["html"]]
            yield pd.DataFrame({
                "item_id": batch["item_id"],
                "fetched_at": batch["fetched_at"],
                "alt_title": [f[0] for f in fields],
                "aired": [f[1] for f in fields],
                "image_url": [f[2] for f in fields],
            })

    return pages.select("item_id", "fetched_at", "html").mapInPandas(parse_batches, PAGE_FIELDS_SCHEMA)


def details_history(details: DataFrame, parsed: DataFrame) -> DataFrame:
    """Crawled details followed by newly parsed pages.

    ``_ord`` orders the history: old rows by file order, then parsed rows
    after all of them, in fetch order, ties by id.
    """
    fresh = parsed.select(
        "item_id", "alt_title", "aired", "image_url",
        F.struct(F.lit(1).alias("src"), F.col("fetched_at").alias("at"), F.col("item_id").alias("n")).alias("_ord"),
    )
    old = details.select(
        "item_id", "alt_title", "aired", "image_url",
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("at"), F.col("row_ord").alias("n")).alias("_ord"),
    )
    return old.unionByName(fresh)


def enrich(titles: DataFrame, details: DataFrame, pages: DataFrame) -> DataFrame:
    """Catalog merged with current details after appending parsed pages.

    Pages with a status other than 200 are skipped.
    """
    return merge_history(titles, details_history(details, page_details(pages.where(F.col("status") == 200))))


def merge_history(titles: DataFrame, history: DataFrame) -> DataFrame:
    """Catalog rows with the latest details of a ``details_history``."""
    packed = F.struct("alt_title", "aired", "image_url")
    latest = history.groupBy("item_id").agg(F.max_by(packed, F.col("_ord")).alias("_d")).select(
        "item_id", "_d.alt_title", "_d.aired", "_d.image_url"
    )
    current = latest_rows(titles, [c for c in CATALOG_COLUMNS if c != "item_id"])
    return current.join(latest, "item_id", "left").select(
        *CATALOG_COLUMNS, "first_ord", "alt_title", "aired", "image_url"
    )
