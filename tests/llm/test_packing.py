"""Packing against the tokenizer library and against the least number of
sequences. All texts are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.bpe import read_ranks

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def documents():
    rng = random.Random(8)
    rows = [(i, " ".join(f"word{rng.randrange(99)}" for _ in range(rng.randrange(1, 120)))) for i in range(150)]
    return rows + [(200, None), (201, ""), (None, None), (None, "no id"), (3, rows[3][1]), (3, rows[3][1]),
                   (202, "Ünï <|endoftext|> 😀\n\n  x"), (203, "long " * 600_000), (204, "a" * 30_000)]


def test_pieces_hold_the_library_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = documents()
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    pieces = packing.cut_documents(df, read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")), capacity=64).collect()
    want = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        ends = list(range(len(ids), 0, -64))[::-1]
        want += [(doc_id, k, a, b - a, ids[a:b]) for k, (a, b) in enumerate(zip([0, *ends], ends))]
    got = [(*tuple(r)[:4], np.frombuffer(r.ids, "<u4").tolist()) for r in pieces]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("block", [500, 100_000])
def test_sequences_are_few_and_have_no_gaps(spark, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_PIECES", block)
    rng = random.Random(2)
    sizes = [rng.randrange(1, 1025) for _ in range(2000)] + [1024] * 50 + [rng.randrange(1, 60) for _ in range(500)]
    df = spark.createDataFrame([(i, n, "x", i) for i, n in enumerate(sizes)], "id long, length long, offset string, size long")
    rows = packing.pack(df.repartition(5)).collect()
    assert sorted((r.id, r.length, r.size) for r in rows) == [(i, n, i) for i, n in enumerate(sizes)]
    least = -(-sum(sizes) // 1024)
    assert least <= check_places(rows, 1024) <= 1.02 * least


def test_crossing_does_better_than_best_fit():
    rng = np.random.default_rng(4)
    sizes = np.minimum(rng.lognormal(6, 0.9, 4000).astype(np.int64) + 1, 1023)
    alone = packing._complete(sizes, np.full(len(sizes), -1), np.zeros(0, np.int64), 1024, exact=False)
    best = packing._evolve(sizes, [alone], 1024, rng)[0]
    assert len(best[1]) <= len(alone[1])
    assert (np.bincount(best[0], weights=sizes) == best[1]).all() and best[1].max() <= 1024


def test_odd_lengths(spark):
    rows = packing.pack(spark.createDataFrame([(1, None), (2, 0), (3, 5), (4, 5)], "a int, length int"), capacity=10).collect()
    places = {r.a: (r.sequence_id, r.offset) for r in rows}
    assert places[1] == places[2] == (None, None)
    assert places[3][0] == places[4][0] and {places[3][1], places[4][1]} == {0, 5}
    assert packing.pack(spark.createDataFrame([], "a int, length int")).count() == 0
