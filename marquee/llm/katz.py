"""Language-model scores with Katz backoff.

A seen n-gram has its Good-Turing discounted probability; a history has a
backoff weight that makes the probabilities after it sum to exactly one.
Scoring goes down the orders token by token: a seen n-gram settles the token,
any other takes its history's weight and asks the next lower order.

Texts are worked on in blocks, and the model's tables are partitioned by
n-gram. A block sends each of its distinct n-grams once, as a hash with its
count, and gets back the count in all texts. One block of those that have an
n-gram is told to answer for it: it adds the n-gram to the sums of its
history, which come back to the blocks in the same way. So no n-gram or
history, however frequent, is more than one entry per block anywhere, and a
token costs about a byte wherever texts move.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import give_back_memory, whole_text, word_hashes
from marquee.session import keep, materialize, ship_package

ORDER = 2
GOOD_TURING_COUNTS = 5
FOLDS, HELD_OUT_FOLD = 5, 1
BLOCK_CHARS = 8 << 20
_START, _END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_TEXTS = "block long, doc_ids array<long>, held array<boolean>, lengths array<long>, words binary, sequence binary"
#: ``topic`` is the order for n-grams and minus the order for their histories
_SENT = "topic int, bucket int, block long, n int, keys binary, amounts array<binary>"
_TOTALS = "topic int, bucket int, block long, n int, check long, amounts array<binary>, answers_for binary, summary array<double>"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _table(rows: list[dict], columns: str) -> pa.Table:
    kinds = {
        "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
        "array<boolean>": pa.list_(pa.bool_()), "array<binary>": pa.list_(pa.binary()),
        "array<double>": pa.list_(pa.float64()), "double": pa.float64(), "boolean": pa.bool_(),
    }
    return pa.Table.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in (c.split() for c in columns.split(", "))]))


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers, bytes of the same weight together."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, decompressed_size=n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(-1)


def good_turing_discounts(counts_of_counts: dict[int, int], highest: int = GOOD_TURING_COUNTS) -> dict[int, float]:
    """Katz's discount factor for every count up to ``highest``.

    Where counts of counts are too few to give a factor between zero and one,
    half a count is taken off instead.
    """
    n = lambda r: counts_of_counts.get(r, 0)
    common = (highest + 1) * n(highest + 1) / n(1) if n(1) else 1.0
    factors = {}
    for r in range(1, highest + 1):
        ratio = (r + 1) * n(r + 1) / (r * n(r)) if n(r) else 0.0
        factor = (ratio - common) / (1 - common) if common < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class _Level:
    """What the driver knows of all n-grams of one order: three kinds of totals."""

    def __init__(self, summary: list[float]):
        self.total, self.distinct, *few = summary
        few = dict(enumerate(map(int, few), 1))
        self.factors = np.array([0.0, *good_turing_discounts(few).values()])
        self.kept = self.total - sum(r * few[r] * (1 - self.factors[r]) for r in range(1, GOOD_TURING_COUNTS + 1))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        few = counts <= GOOD_TURING_COUNTS
        return counts * np.where(few, self.factors[np.where(few, counts, 0).astype(np.int64)], 1.0)


class _Block:
    """The tokens of some texts, and the n-gram and history at each of them."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, held: np.ndarray):
        self.starts = np.cumsum(lengths) - lengths
        self.in_training = np.repeat(~held, lengths)
        self.grams, self.histories = [words], [words]

    def extend(self, order: int) -> None:
        while len(self.grams) < order:
            history = np.roll(self.grams[-1], 1)
            history[self.starts] = _START
            mixed = (history ^ (history >> np.uint64(33))) * _MIX + self.grams[0]
            self.grams.append((mixed ^ (mixed >> np.uint64(29))) * _START)
            self.histories.append(history)


def _read_blocks(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[tuple]:
    """Ids, fold flags, lengths and token hashes of one block after another."""
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    ids, held, words, chars = [], [], [], 0
    for batch in batches:
        for doc_id, text, out in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = text.as_py().encode()
            ids.append(doc_id)
            held.append(out)
            words.append(np.append(word_hashes(text.lower().split()), _END))
            chars += len(text)
            if chars >= block_chars:
                yield block, ids, held, np.array([len(w) for w in words]), np.concatenate(words)
                ids, held, words, chars = [], [], [], 0
                block += 1
    if ids:
        yield block, ids, held, np.array([len(w) for w in words]), np.concatenate(words)


def _pack_texts(block_chars: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, held, lengths, tokens in _read_blocks(batches, block_chars):
            words, sequence = np.unique(tokens, return_inverse=True)
            yield from _table([{
                "block": block, "doc_ids": ids, "held": held, "lengths": lengths.tolist(),
                "words": words.tobytes(), "sequence": _pack(sequence.astype(np.uint32)),
            }], _TEXTS).to_batches()
        give_back_memory()

    return pack


def _send(topic: int, block: int, keys: np.ndarray, amounts: list[np.ndarray], buckets: int) -> list[dict]:
    """Deal sorted keys and their amounts into ranges of hashes."""
    ends = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)).tolist()
    return [{
        "topic": topic, "bucket": bucket, "block": block, "n": end - start,
        "keys": _pack(np.diff(keys[start:end], prepend=np.uint64(0))), "amounts": [_pack(a[start:end]) for a in amounts],
    } for bucket, (start, end) in enumerate(zip([0, *ends], [*ends, len(keys)])) if end > start]


def _send_counts(order: int, buckets: int, block_chars: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, held, lengths, tokens in _read_blocks(batches, block_chars):
            block = _Block(tokens, lengths, np.array(held, bool))
            block.extend(order)
            for topic, grams in enumerate(block.grams, 1):
                keys, place = np.unique(grams, return_inverse=True)
                counts = np.bincount(place, weights=block.in_training, minlength=len(keys))
                yield from _table(_send(topic, number, keys, [counts], buckets), _SENT).to_batches()
        give_back_memory()

    return send


def _add_up(sent: pa.Table) -> pa.Table:
    """Totals of a range of hashes, told to every block that sent them."""
    rows = sorted(sent.to_pylist(), key=lambda r: r["block"])
    ends = np.cumsum([r["n"] for r in rows])
    keys = np.concatenate([np.cumsum(_unpack(r["keys"], r["n"], np.uint64), dtype=np.uint64) for r in rows])
    distinct, place = np.unique(keys, return_inverse=True)
    totals = []
    for part in range(len(rows[0]["amounts"])):
        amounts = np.concatenate([_unpack(r["amounts"][part], r["n"], np.float64) for r in rows])
        totals.append(np.bincount(place, weights=amounts))
        if part == 0:
            # the first block with an n-gram in its training texts answers for it
            there = np.flatnonzero(amounts)
            answers_for = np.zeros(len(keys), bool)
            answers_for[there[np.unique(place[there], return_index=True)[1]]] = True
    out = []
    for row, start, end in zip(rows, [0, *ends], ends):
        out.append({
            "topic": row["topic"], "bucket": row["bucket"], "block": row["block"], "n": row["n"],
            "check": zlib.crc32(keys[start:end]), "amounts": [_pack(t[place[start:end]]) for t in totals],
            "answers_for": np.packbits(answers_for[start:end]).tobytes(),
        })
    few = [int(np.count_nonzero(totals[0] == r)) for r in range(1, GOOD_TURING_COUNTS + 2)]
    summary = [float(totals[0].sum()), float(np.count_nonzero(totals[0])), *map(float, few)]
    out.append({"topic": rows[0]["topic"], "block": -1, "summary": summary})
    return _table(out, _TOTALS)


def _told(rows: list[dict], topic: int, keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A block's totals, in the order of its sorted keys, and what it answers for."""
    rows = sorted((r for r in rows if r["topic"] == topic), key=lambda r: r["bucket"])
    at, totals, answers_for = 0, [], []
    for row in rows:
        if zlib.crc32(keys[at:at + row["n"]]) != row["check"]:
            break
        at += row["n"]
        totals.append([_unpack(a, row["n"], np.float64) for a in row["amounts"]])
        answers_for.append(np.unpackbits(np.frombuffer(row["answers_for"], np.uint8), count=row["n"]).astype(bool))
    if at != len(keys):
        raise ValueError("the texts changed between two reads; save them before scoring")
    return [np.concatenate(t) for t in zip(*totals)], np.concatenate(answers_for)


def _evaluate(text: dict, told: list[dict], levels: list[_Level], order: int) -> tuple[_Block, np.ndarray, np.ndarray]:
    """A block with each token's count in training and its probability."""
    words = np.frombuffer(text["words"], np.uint64)
    lengths = np.array(text["lengths"])
    sequence = _unpack(text["sequence"], int(lengths.sum()), np.uint32)
    block = _Block(words[sequence], lengths, np.array(text["held"], bool))
    known = _told(told, 1, words)[0][0]
    total = levels[0].total + (levels[0].kept >= levels[0].total)
    p = np.where(known > 0, levels[0].discounted(known) / total, 1 - levels[0].kept / total)[sequence]
    for level in range(2, order + 1):
        block.extend(level)
        keys, place = np.unique(block.grams[-1], return_inverse=True)
        kept = levels[level - 1].discounted(_told(told, level, keys)[0][0])[place]
        keys, place = np.unique(block.histories[-1], return_inverse=True)
        after, mass, lower = _told(told, -level, keys)[0]
        # a history whose followers all keep their counts gets one count more to
        # share out, and one that training never saw leaves all to the lower order
        after = after + (mass >= after)
        weight = (1 - mass / after) / np.maximum(1 - lower, 1e-12)
        p = np.where(kept > 0, kept / after[place], weight[place] * p)
    return block, known[sequence], p


def _send_histories(level: int, levels: list[_Level], buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums over the distinct n-grams after each history: their counts, their
    discounted counts and their probabilities in the next lower order."""
    def send(texts: pa.Table, told: pa.Table) -> pa.Table:
        text, told = texts.to_pylist()[0], told.to_pylist()
        block, _, lower = _evaluate(text, told, levels, level - 1)
        block.extend(level)
        keys, first = np.unique(block.grams[-1], return_index=True)
        (counts,), own = _told(told, level, keys)
        histories, place = np.unique(block.histories[-1], return_inverse=True)
        place, counts = place[first[own]], counts[own]
        sums = [
            np.bincount(place, weights=w, minlength=len(histories)).astype(np.float64)
            for w in (counts, levels[level - 1].discounted(counts), lower[first[own]])
        ]
        return _table(_send(-level, text["block"], histories, sums, buckets), _SENT)

    return send


def _score_texts(levels: list[_Level], order: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        text = texts.to_pylist()[0]
        block, known, p = _evaluate(text, told.to_pylist(), levels, order)
        n, v = levels[0].total, levels[0].distinct
        per_text = lambda values: np.add.reduceat(values, block.starts)
        return pa.Table.from_arrays([
            pa.array(text["doc_ids"], pa.int64()), pa.array(text["held"]), pa.array(text["lengths"], pa.int64()),
            pa.array(per_text((known > 0).astype(np.int64))),
            pa.array(per_text(np.log10((known + 0.5) / (n + 0.5 * (v + 1))))), pa.array(per_text(np.log10(p))),
        ], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_held_out(
    docs: DataFrame, order: int = ORDER, id_column: str = "doc_id", text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Learn from four of five folds and score every document.

    The fold is the CRC-32 of the id as text, modulo five; rows with a null id
    belong to the training folds. Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (a unigram model with half a count added)
    and ``score``, the log10 probability under a model of n-grams up to
    ``order``. Null texts are empty; other columns are left out. The input
    must give the same rows again when it is read twice, as saved tables do;
    if it does not, the job fails. Packed texts stay cached until
    ``session.release`` is called.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    ship_package(spark)
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    own_id = F.col(f"`{id_column}`").cast("long")
    docs = docs.select(
        own_id.alias("doc_id"), whole_text(f"`{text_column}`").alias("text"),
        F.coalesce(F.crc32(own_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
    )
    add_up = lambda sent: sent.groupBy("topic", "bucket").applyInArrow(_add_up, _TOTALS)
    told = materialize(add_up(docs.mapInArrow(_send_counts(order, buckets, block_chars), _SENT)), "ngram-counts")
    sums = {r.topic: r for r in told.where("block < 0").groupBy("topic").agg(
        F.array(*(F.sum(F.get("summary", F.lit(i))) for i in range(GOOD_TURING_COUNTS + 3))).alias("all")
    ).collect()}
    none = [0.0] * (GOOD_TURING_COUNTS + 3)
    levels = [_Level(sums[k].all if k in sums else none) for k in range(1, order + 1)]

    texts = keep(docs.mapInArrow(_pack_texts(block_chars), _TEXTS).repartition(buckets, "block")).groupBy("block")
    told = told.where("block >= 0")
    for level in range(2, order + 1):
        sent = texts.cogroup(told.groupBy("block")).applyInArrow(_send_histories(level, levels, buckets), _SENT)
        back = add_up(sent).where("block >= 0")
        told = told.unionByName(back if level == order else materialize(back, "history-sums"))
    scores = texts.cogroup(told.groupBy("block")).applyInArrow(_score_texts(levels, order), _SCORES)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(levels[0].total)).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
