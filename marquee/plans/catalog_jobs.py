"""Catalog jobs: current rows, lookups, merges and the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog
from marquee.plans.events_jobs import EVENT_BACKFILL_SQL, stored_events
from marquee.session import scratch_path
from marquee.sources import csv_files, tables
from marquee.sources import vector_store as vs

DEFAULT_BASE_URL = "https://catalog.example.org/title/"


def catalog_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per catalog id, with its first listing position."""
    return catalog.latest_rows(tables.titles(spark, data_dir), [
        "name", "genre", "type", "episodes", "rating", "members", "row_ord",
    ])


def title_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalog row for every title-detail request."""
    requests = tables.rec_requests(spark, data_dir, "detail")
    return catalog.title_detail_lookup(requests, tables.titles(spark, data_dir))


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalog rows left-merged with current crawled details."""
    return catalog.catalog_merge(tables.titles(spark, data_dir), tables.title_details(spark, data_dir))


def fetch_frontier(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Catalog titles without crawled details, with the address to fetch."""
    return catalog.fetch_frontier(tables.titles(spark, data_dir), tables.title_details(spark, data_dir), base_url)


def page_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields parsed from every fetched page."""
    return catalog.page_details(tables.title_pages(spark, data_dir))


def enrich_catalog(spark: SparkSession, data_dir: str, out_root: str | None = None,
                   base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The crawl job: frontier, parsed pages appended to the details, and
    the merged catalog written as CSV (arrays as JSON). Returns the merged
    catalog read back from the file."""
    out = out_root or scratch_path(spark, "enrich")
    titles = tables.titles(spark, data_dir)
    details = tables.title_details(spark, data_dir)
    pages = tables.title_pages(spark, data_dir)
    catalog.fetch_frontier(titles, details, base_url).write.mode("overwrite").parquet(f"{out}/frontier")
    parsed = catalog.page_details(pages.where("status = 200"))
    catalog.details_history(details, parsed).write.mode("overwrite").parquet(f"{out}/details")
    merged = catalog.merge_history(titles, spark.read.parquet(f"{out}/details"))
    csv_files.write_csv(merged, f"{out}/catalog")
    return csv_files.read_back(spark, f"{out}/catalog", merged)


def missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles in use that the catalog lacks, with how much each is used.

    Every source is counted by title before the counts are put together, so a
    title in a large share of the rows is a few partial counts in the shuffle.
    """
    sources = {
        "n_ratings": tables.ratings(spark, data_dir),
        "n_events": stored_events(spark, data_dir),
        "n_requests": tables.rec_requests(spark, data_dir),
        "has_vector": vs.item_vectors(vs.text_import(tables.vector_store(spark, data_dir))).withColumnRenamed("id", "item_id"),
        "has_details": tables.title_details(spark, data_dir),
    }
    used = None
    for name, rows in sources.items():
        counts = rows.where("item_id is not null").groupBy("item_id").agg(F.count("*").alias("n")).select(
            "item_id", *[(F.col("n") if name == other else F.lit(0).cast("long")).alias(other) for other in sources]
        )
        used = counts if used is None else used.union(counts)
    return used.groupBy("item_id").agg(
        *[F.sum(name).alias(name) for name in ("n_ratings", "n_events", "n_requests")],
        *[(F.sum(name) > 0).alias(name) for name in ("has_vector", "has_details")],
    ).join(tables.titles(spark, data_dir).select("item_id"), "item_id", "left_anti")


CATALOG_LATEST_ROWS_SQL = """
SELECT item_id, max_by(name, row_ord) AS name, max_by(genre, row_ord) AS genre, max_by(type, row_ord) AS type,
       max_by(episodes, row_ord) AS episodes, max_by(rating, row_ord) AS rating, max_by(members, row_ord) AS members,
       max(row_ord) AS row_ord, min(row_ord) AS first_ord
FROM titles GROUP BY item_id
"""

TITLE_DETAIL_LOOKUP_SQL = f"""
WITH cur AS ({CATALOG_LATEST_ROWS_SQL})
SELECT r.query_id, c.item_id, c.name, c.genre, c.type, c.episodes, c.rating, c.members
FROM rec_requests r JOIN cur c ON r.item_id = c.item_id WHERE r.kind = 'detail'
"""

CATALOG_MERGE_SQL = f"""
WITH cur AS ({CATALOG_LATEST_ROWS_SQL}),
d AS (SELECT item_id, max_by(alt_title, row_ord) AS alt_title, max_by(aired, row_ord) AS aired,
             max_by(image_url, row_ord) AS image_url FROM title_details GROUP BY item_id)
SELECT c.item_id, c.name, c.genre, c.type, c.episodes, c.rating, c.members, c.first_ord, d.alt_title, d.aired, d.image_url
FROM cur c LEFT JOIN d USING (item_id)
"""

FETCH_FRONTIER_SQL = """
SELECT DISTINCT item_id, 'https://catalog.example.org/title/' || CAST(item_id AS VARCHAR) AS url
FROM titles WHERE item_id NOT IN (SELECT item_id FROM title_details)
"""

MISSING_TITLES_SQL = f"""
WITH e AS ({EVENT_BACKFILL_SQL}),
v AS (SELECT TRY_CAST(key AS BIGINT) AS item_id FROM vector_store WHERE kind = 'item' AND value <> ''),
ids AS (
  SELECT item_id FROM ratings UNION SELECT item_id FROM e UNION SELECT item_id FROM rec_requests
  UNION SELECT item_id FROM v UNION SELECT item_id FROM title_details
)
SELECT item_id,
       (SELECT count(*) FROM ratings r WHERE r.item_id = ids.item_id) AS n_ratings,
       (SELECT count(*) FROM e WHERE e.item_id = ids.item_id) AS n_events,
       (SELECT count(*) FROM rec_requests q WHERE q.item_id = ids.item_id) AS n_requests,
       item_id IN (SELECT item_id FROM v WHERE item_id IS NOT NULL) AS has_vector,
       item_id IN (SELECT item_id FROM title_details WHERE item_id IS NOT NULL) AS has_details
FROM ids WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM titles)
"""
