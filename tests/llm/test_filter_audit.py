"""The filter audit against running the filters one after the other.

All texts are made up for the tests.
"""

import random
from itertools import permutations

from marquee.llm import filter_audit


def fails(name, row, rows):
    doc_id, text = row[0], row[1] or ""
    words = text.encode().split()
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in rows),
    }[name]


def expected(rows, good, toxic):
    failed = [{n for n in "ABCDE" if fails(n, row, rows)} for row in rows]
    out = []
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        runs, removals = {}, dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removals[name] += len(gone)
                runs["".join(order), step] = name, (
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
        out += [(part, order, step, *counts, removals[name]) for (order, step), (name, counts) in runs.items()]
    return sorted(out)


def audit(spark, rows, labels):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, fails int, hash int")
    return filter_audit.audit(
        filter_audit.find_failures(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )


def test_counts_equal_those_of_running_the_filters(spark):
    rng = random.Random(3)
    texts = [None, "", "short", "CAPS", " # "]
    for n in (199, 200, 400):
        texts += [" ".join(f"w{rng.randrange(k)}" for _ in range(n)) + end for k in (90, 5000) for end in ("", " |", " ABCDEFGHIJ" * 9)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(150)]
    rows += [rows[3], rows[3], (None, texts[6], "en"), (None, texts[6], "en"), (-1, "", "fr")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 150, 2)] + [(3, 1, 1), (3, 1, 0), (999, 1, 1), (None, 1, 1), (5, None, None)]
    good = {i for i, q, _ in labels if q == 1} - {None}
    toxic = {i for i, _, t in labels if t == 1} - {None}
    got = audit(spark, rows, labels)
    assert sorted(map(tuple, got.collect())) == expected(rows, good, toxic)


def test_no_documents(spark):
    assert audit(spark, [], []).count() == 0
