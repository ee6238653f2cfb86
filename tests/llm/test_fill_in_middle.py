"""Fill-in-the-middle texts against a version with a regular expression.

All texts are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import fill_in_middle as fim


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if out.startswith("<S>") else "psm", len(prefix), len(middle), out


def test_texts_are_cut_between_units_and_restored(spark):
    rng = random.Random(5)
    signs = ["a", "Zed", "word", " ", "\n", "é", "😀", "<", "S>", "<P", "M", "1", "日本", "\x00", "'"]
    rows = [(i, "".join(rng.choices(signs, k=rng.randrange(40)))) for i in range(400)]
    rows += [(500, None), (501, ""), (None, "no id"), (None, None), (7, rows[7][1]), (502, "has a <S> marker"),
             (503, "x" * 200_000 + " tail"), (504, "é" * 70_000)]
    df = spark.createDataFrame([(i, t, "a", "b", 3) for i, t in rows], "doc_id long, text string, cuts string, form string, n int")
    out = fim.rearrange(df)
    got = out.withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(repr(expected(*r)) for r in rows)
    assert sorted((r.doc_id or -1, r.restored) for r in got) == sorted((i or -1, t or "") for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fim.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
def test_ranks_count_symbols(size):
    symbols = np.random.default_rng(size).integers(0, 8, size).astype(np.uint8)
    matrix = fim.WaveletMatrix(symbols, 3)
    for symbol in range(8):
        want = np.concatenate([[0], np.cumsum(symbols == symbol)])
        assert (matrix.rank(symbol, np.arange(size + 1)) == want).all()
