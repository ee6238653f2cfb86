"""Byte-level BPE encoding and decoding over a global word dictionary.

Every text is cut into pre-tokens by the vocabulary's split pattern. The
distinct pre-tokens of the whole corpus are shuffled by word, each is encoded
once, and the ids go back to where the words stood:

1. *Explode with positions.* A task numbers the distinct pre-tokens of a block
   of texts and keeps each text as the sequence of those numbers, so a
   position costs a byte or two instead of a row.
2. *Encode each distinct word once.* The blocks' word lists are dealt out by
   word; a task encodes each word it has not met before.
3. *Join back and reassemble.* Words' ids and texts' sequences meet by block,
   and the ids are laid out in position order.

A very frequent word is one entry per block, so no task gets more than its
share, and no task holds more than one block's texts.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marquee.llm.words import give_back_memory, whole_text
from marquee.session import keep, ship_package

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_CHARS = 6 << 20
KNOWN_WORDS = 1 << 17

_PARTS = (
    "block long, bucket int, n_words int, sizes binary, words binary, checks array<long>, "
    "buckets binary, doc_ids array<long>, lengths array<long>, sequence binary"
)
_ANSWERS = "block long, bucket int, check long, n_words int, n_ids int, counts binary, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes to id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _squeeze(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def _restore(data: bytes, size: int) -> bytes:
    return pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True) if size else b""


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers, most significant bytes together."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return _squeeze(planes.tobytes())


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(_restore(data, 4 * size), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _split_into_blocks(pattern: str, buckets: int, block_chars: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        from pyspark import TaskContext

        pieces = regex.compile(pattern).findall
        schema = pa.schema([
            ("block", pa.int64()), ("bucket", pa.int32()), ("n_words", pa.int32()),
            ("sizes", pa.binary()), ("words", pa.binary()), ("checks", pa.list_(pa.int64())), ("buckets", pa.binary()),
            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
            ("sequence", pa.binary()),
        ])
        block = TaskContext.get().partitionId() << 32

        def finished(number: dict, doc_ids: list, sequences: list) -> Iterator[pa.RecordBatch]:
            words: list[list[bytes]] = [[] for _ in range(buckets)]
            where = np.empty(len(number), np.uint32)
            for place, word in enumerate(map(str.encode, number)):
                where[place] = bucket = zlib.crc32(word) % buckets
                words[bucket].append(word)
            checks = [zlib.crc32(b"\0".join(w)) for w in words]
            rows = [{
                "block": block, "bucket": b, "n_words": len(w), "checks": [checks[b]],
                "sizes": _pack(np.array([len(x) for x in w], np.uint32)), "words": _squeeze(b"".join(w)),
            } for b, w in enumerate(words) if w]
            sequence = np.concatenate(sequences)
            rows.append({
                "block": block, "bucket": -1, "checks": checks, "buckets": _pack(where),
                "doc_ids": doc_ids, "lengths": [len(s) for s in sequences], "sequence": _pack(sequence),
            })
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

        number: dict = defaultdict(count().__next__)
        doc_ids: list = []
        sequences: list = []
        chars = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                found = pieces(text)
                sequences.append(np.fromiter(map(number.__getitem__, found), np.uint32, len(found)))
                doc_ids.append(doc_id)
                chars += len(text)
                if chars >= block_chars:
                    yield from finished(number, doc_ids, sequences)
                    number, doc_ids, sequences, chars = defaultdict(count().__next__), [], [], 0
                    block += 1
        if doc_ids:
            yield from finished(number, doc_ids, sequences)
        del number, doc_ids, sequences
        give_back_memory()

    return split


def _encode_words(ranks, pattern: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding(
            "words", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
        )
        known: dict[bytes, bytes] = {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if len(known) > KNOWN_WORDS:
                    known.clear()
                ends = np.cumsum(_unpack(row["sizes"], row["n_words"]), dtype=np.int64).tolist()
                joined = _restore(row["words"], ends[-1])
                ids = []
                for start, end in zip([0, *ends], ends):
                    word = joined[start:end]
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(known[word])
                flat = b"".join(ids)
                out.append({
                    "block": row["block"], "bucket": row["bucket"], "check": row["checks"][0],
                    "n_words": len(ids), "n_ids": len(flat) // 4,
                    "counts": _pack(np.array([len(i) // 4 for i in ids], np.uint32)),
                    "ids": _pack(np.frombuffer(flat, "<u4")),
                })
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("block", pa.int64()), ("bucket", pa.int32()), ("check", pa.int64()),
                ("n_words", pa.int32()), ("n_ids", pa.int32()), ("counts", pa.binary()), ("ids", pa.binary()),
            ]))
        give_back_memory()

    return encode


def _reassemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Lay out the ids of one block's texts in position order."""
    doc_ids: list = []
    encoded: list = []
    if texts.num_rows != 1:
        raise ValueError("the texts changed between two reads; save them before encoding")
    text = texts.to_pylist()[0]
    found = {a["bucket"]: a for a in answers.to_pylist()}
    for bucket, check in enumerate(text["checks"]):
        if check and (bucket not in found or found[bucket]["check"] != check):
            raise ValueError("the texts changed between two reads; save them before encoding")
    ordered = [found[b] for b in sorted(found)]
    none = np.empty(0, np.uint32)
    counts = np.concatenate([none, *(_unpack(a["counts"], a["n_words"]) for a in ordered)]).astype(np.int64)
    ids = np.concatenate([none, *(_unpack(a["ids"], a["n_ids"]) for a in ordered)]).astype("<u4")
    # words stand by bucket in the answers and by first appearance in the texts
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(_unpack(text["buckets"], len(counts)), kind="stable")] = np.arange(len(counts))
    starts = (np.cumsum(counts) - counts)[rank]
    counts = counts[rank]
    sequence = _unpack(text["sequence"], sum(text["lengths"]))
    at = 0
    for doc_id, length in zip(text["doc_ids"], text["lengths"]):
        words = sequence[at:at + length]
        at += length
        sizes = counts[words]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if length else 0
        picks = np.arange(total) + np.repeat(starts[words] - (ends - sizes), sizes)
        doc_ids.append(doc_id)
        encoded.append(ids[picks].tobytes())
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(encoded, pa.binary())})


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id", text_column: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, packed as little-endian
    unsigned 32-bit integers.

    One row per input row, repeated and null ids included; a null text is
    read as empty and has no ids. Other columns are left out. The input must
    give the same rows again when a task is retried, as saved tables do; if
    it does not, the job fails instead of mixing words up. The split texts
    stay cached until ``session.release`` is called, best once the result is
    written.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
        .mapInArrow(_split_into_blocks(pattern, buckets, block_chars), _PARTS)
    )
    keep(parts)
    answers = (
        parts.where("bucket >= 0").select("block", "bucket", "n_words", "sizes", "words", "checks")
        .repartition(buckets, "bucket")
        .mapInArrow(_encode_words(spark.sparkContext.broadcast(ranks), pattern), _ANSWERS)
    )
    texts = parts.where("bucket < 0").select("block", "checks", "buckets", "doc_ids", "lengths", "sequence")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _reassemble, "doc_id long, ids binary"
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids") -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the bytes of its ids. A
    column of this name that was there before is replaced.

    Each id is looked up in the vocabulary's table of token bytes, which is
    as small as the vocabulary and sent to every task. Null ids decode to no
    bytes; an id outside the vocabulary stops the job.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    encoded = encoded.select(*(F.col(f"`{c}`") for c in encoded.columns if c.lower() != "decoded"))
    at = encoded.columns.index(ids_column)

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for batch in batches:
            decoded = [
                b"".join(map(token, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                for ids in batch.column(at)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(join_bytes, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
