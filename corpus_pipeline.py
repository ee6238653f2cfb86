"""Cleans a document table and turns it into token ids, stage by stage.

Every stage works on all that the one before it kept, and its result is
written as Parquet on shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import bpe, decontaminate, jobs, quality, secret_scan, simhash
from marquee.session import materialize, release, scratch_path
from marquee.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs).where("_kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets replaced by a marker."""
    return secret_scan.redact_secrets(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    ranks = jobs.vocabulary()
    # saved in between, so that an executor runs one kind of Python worker at a time
    ids = materialize(bpe.encode(docs, ranks), "token-ids")
    release(spark)
    return bpe.decode(ids, ranks).selectExpr(
        "doc_id", "ids", "octet_length(ids) div 4 AS n_tokens", "cast(decoded AS string) AS text"
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_documents),
    ("secrets", replace_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        release(spark)
        docs = spark.read.parquet(path)
    return docs
