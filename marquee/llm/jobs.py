"""Training-text jobs over whole tables.

Each takes ``(spark, data_dir)``, reads the tables ``documents``, ``pages``,
``benchmark`` and ``labels`` there, and returns one row per document or page
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    bpe, decontaminate, fill_in_middle, filter_audit, katz, packing, quality, resample, secret_scan, simhash,
    substring_dedup, warc,
)
from marquee.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary() -> dict[bytes, int]:
    """Token ranks from the tokenizer folder named by ``TOKENIZER_DIR``."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    ranks = vocabulary()
    return bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, secret_scan.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")
    )), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each known shape, a digest of their places, and the places
    of all secrets as text."""
    def count(kind: str) -> Column:
        place = secret_scan.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind"] == place)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index("entropy"))
    return secret_scan.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that the document holds."""
    return decontaminate.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    ).drop("text_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has them."""
    return substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the rules."""
    return quality.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "_stats.*", F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept")
    )


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn by importance resampling towards good, clean text.

    The target text is all documents labelled good and not toxic.
    """
    good = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return resample.resample(_table(spark, data_dir, "documents"), good)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives, as read back from them."""
    return warc.archive_round_trip(spark, _table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a Katz backoff model learned
    from four fifths of them, beside a smoothed unigram score."""
    return katz.score_held_out(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, alone and in
    every order, and how many good and toxic documents go with it."""
    return filter_audit.audit(
        filter_audit.find_failures(_table(spark, data_dir, "documents")), _table(spark, data_dir, "labels")
    )


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and restored
    again, as lengths and digests."""
    out = fill_in_middle.rearrange(_table(spark, data_dir, "documents"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training
    sequences of 1024 tokens, with a checksum of its token ids."""
    pieces = packing.cut_documents(_table(spark, data_dir, "documents"), vocabulary())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
