"""Rare inputs with hand-written results. All rows are made up for the tests."""

from pyspark.sql import functions as F

from marquee.functions.html_fields import page_fields
from marquee.operators import catalog, recall
from marquee.plans import catalog_jobs
from marquee.session import scratch_path
from marquee.sources import csv_files, tables

GOOD = '"user_id":1,"item_id":2,"happened_at":1700000000'
# body, reason (None: accepted)
BODIES = [
    ("{%s}" % GOOD, None),
    ('{"user_id":" 7 ","item_id":-3,"happened_at":5}', None),
    ("{%s} trailing" % GOOD, "bad_json"),
    ("{%s}{%s}" % (GOOD, GOOD), "bad_json"),
    ("{%s},{%s}" % (GOOD, GOOD), "bad_json"),
    ("[1]", "bad_json"),
    ("", "bad_json"),
    (None, "bad_json"),
    ('{"user_id":9,%s}' % GOOD, None),
    ('{"user_id":7.0,"item_id":2,"happened_at":5}', "bad_id"),
    ('{"user_id":1e3,"item_id":2,"happened_at":5}', "bad_id"),
    ('{"user_id":true,"item_id":2,"happened_at":5}', "bad_id"),
    ('{"user_id":"7\\n","item_id":2,"happened_at":5}', "bad_id"),
    ('{"user_id":1,"item_id":2,"happened_at":1700000000000000}', "bad_time"),
    ('{"user_id":1,"item_id":2,"happened_at":5.5}', "bad_time"),
    ('{"user_id":1,"item_id":2,"happened_at":5},0] junk', "bad_json"),
    ('{"user_id":1,"item_id":2,"happened_at":5},"end"] junk', "bad_json"),
    ('{"user_id":1,"item_id":2,"happened_at":5}{}', "bad_json"),
    (' {"user_id":1,"item_id":2,"happened_at":5,"x":[1,{"user_id":"a"}]}\n', None),
]


def _log(spark, bodies):
    rows = [("clicks", 0, n, None, body) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string").withColumn(
        "ts", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("offset"))
    )


def test_csv_keeps_empty_text_apart_from_null(spark):
    rows = [(1, "", "a"), (2, None, ""), (3, 'q"uote, comma', None), (4, "line\nbreak", " space ")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    path = scratch_path(spark, "csv")
    csv_files.write_csv(df, path)
    assert sorted(map(tuple, csv_files.read_back(spark, path, df).collect())) == rows


def test_enrich_job_returns_what_the_operator_does(spark, sf0001):
    want = catalog.enrich(tables.titles(spark, sf0001), tables.title_details(spark, sf0001), tables.title_pages(spark, sf0001))
    got = catalog_jobs.enrich_catalog(spark, sf0001)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    assert got.where("image_url = ''").count() > 0


def test_deep_pages_and_stray_signs_are_parsed():
    page = "<p>" * 5000 + "<div><span>Japanese:</span> a < b & c <br> d</div>"
    assert page_fields(page) == (["a < b & c", "d"], [], "")
    page = "<div><span>Japanese:</span> a<!-- x -->b<?pi?>c <span>Aired:</span><!----> 2009</div>"
    assert page_fields(page) == (["a", "b", "c", "2009"], ["2009"], "")


def test_empty_catalog_gives_no_recommendations(spark, sf0001):
    titles = tables.titles(spark, sf0001).limit(0)
    requests = tables.rec_requests(spark, sf0001, "recommend")
    assert recall.recall_high_rated(requests, titles).count() == 0
