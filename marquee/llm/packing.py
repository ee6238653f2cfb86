"""Packs tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into pieces; every piece has to lie
whole in one sequence. Which pieces go together is found by a grouping genetic
algorithm, whose genes are whole sequences:

- *crossover* puts well-filled sequences of one solution into another, drops
  the sequences there that hold any of the same pieces, and fits the pieces
  displaced by this where they leave the least room;
- the pieces are dealt into blocks, and a few *islands* work on each block
  apart from each other, as tasks of their own. After each epoch an island
  keeps its best solutions and sends the best one to the next island.

A block holds up to about 100,000 pieces whatever the size of the table, which
is enough to come within a few sequences of the least possible number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.bpe import SPLIT_PATTERN
from marquee.llm.words import whole_text
from marquee.session import materialize, ship_package

CAPACITY = 1024
END_ID = 2
BLOCK_PIECES = 100_000
CHUNK_PIECES = 8192
LONG_TEXT = 1 << 20
ISLANDS, EPOCHS, GENERATIONS = 3, 3, 40
POPULATION, SURVIVORS = 4, 2

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_CHUNK = "chunk long, ids binary, sizes binary"
_SOLUTION = "block long, island int, n_sequences int, roughness double, ids binary, sizes binary, groups binary"
_PLACES = "id long, sequence_id long, offset long"

#: A solution: the sequence of every piece, and the tokens in every sequence.
Solution = tuple[np.ndarray, np.ndarray]


def cut_documents(
    docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, end_id: int = END_ID,
    pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token ids of every text, followed by ``end_id``, in pieces that fit.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``ids``, packed as little-endian
    unsigned 32-bit integers. Only documents beyond ``capacity`` are cut, and
    all their pieces but the first are full. A null text is empty and consists
    of the end. Repeated rows and null ids are kept, other columns left out.
    """
    ship_package(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=table.value, special_tokens={})
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids", pa.binary())])
        def finished(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                # lists of numbers are faster to get, packed ones take a tenth of the memory
                encode = encoding.encode_ordinary if len(text) < LONG_TEXT else encoding.encode_to_numpy
                ids = np.append(np.asarray(encode(text), "<u4"), np.uint32(end_id))
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start, end = end, end + capacity
                if len(rows) >= CHUNK_PIECES:
                    yield finished(rows)
                    rows = []
            if rows:
                yield finished(rows)

    return docs.select(F.col(id_column).cast("long"), whole_text(text_column)).mapInArrow(cut, _PIECES)


def _best_fit(sizes: np.ndarray, room: list[int], capacity: int) -> list[int]:
    """Put pieces, in the given order, where they leave the least room.

    ``room`` is the free room of the open sequences and grows by those opened.
    The bits of one integer tell for which amounts of room a sequence exists.
    """
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    known = 0
    for group, free in enumerate(room):
        if free:
            with_room[free].append(group)
            known |= 1 << free
    out = []
    for size in sizes.tolist():
        enough = known >> size
        if enough:
            free = size + (enough & -enough).bit_length() - 1
            group = with_room[free].pop()
            if not with_room[free]:
                known ^= 1 << free
        else:
            free, group = capacity, len(room)
            room.append(capacity)
        free -= size
        room[group] = free
        out.append(group)
        if free:
            with_room[free].append(group)
            known |= 1 << free
    return out


def _exact_fit(sizes: np.ndarray, capacity: int) -> list[int]:
    """Put pieces, largest first, into new sequences, each time looking for one
    or two others that fill the sequence to the last token."""
    places = np.argsort(sizes, kind="stable")
    left = np.bincount(sizes, minlength=capacity + 1)
    last = np.cumsum(left).tolist()
    there = left > 0
    left = left.tolist()
    groups = [0] * len(sizes)

    def take(size: int, group: int) -> None:
        left[size] -= 1
        last[size] -= 1
        groups[places[last[size]]] = group
        there[size] = left[size] > 0

    group = -1
    for size in range(capacity, 0, -1):
        while left[size]:
            group += 1
            take(size, group)
            room = capacity - size
            while room:
                if left[room]:
                    take(room, group)
                    break
                pairs = np.flatnonzero(there[1:room] & there[room - 1:0:-1])
                if len(pairs) and (2 * (pairs[-1] + 1) != room or left[room // 2] > 1):
                    one = int(pairs[-1]) + 1
                    take(one, group)
                    take(room - one, group)
                    break
                fitting = np.flatnonzero(there[1:room + 1])
                if not len(fitting):
                    break
                take(int(fitting[-1]) + 1, group)
                room -= int(fitting[-1]) + 1
    return groups


def _complete(sizes: np.ndarray, groups: np.ndarray, fills: np.ndarray, capacity: int, exact: bool) -> Solution:
    """Fit in the pieces that have no sequence yet (group -1), largest first."""
    loose = np.flatnonzero(groups < 0)
    loose = loose[np.argsort(-sizes[loose], kind="stable")]
    if exact:
        groups[loose] = np.array(_exact_fit(sizes[loose], capacity), np.int64) + len(fills)
    else:
        groups[loose] = _best_fit(sizes[loose], (capacity - fills).tolist(), capacity)
    return groups, np.bincount(groups, weights=sizes).astype(np.int64)


def _cross(sizes: np.ndarray, giver: Solution, taker: Solution, capacity: int, rng: np.random.Generator) -> Solution:
    """Inject well-filled sequences of one solution into another one."""
    def well_filled(fills: np.ndarray, share: float) -> np.ndarray:
        return (fills >= np.median(fills)) & (rng.random(len(fills)) < share)

    injected = well_filled(giver[1], rng.choice([0.3, 0.6, 0.9, 1.0]))
    moved = injected[giver[0]]
    kept = well_filled(taker[1], rng.choice([0.8, 0.95, 1.0]))
    kept[taker[0][moved]] = False
    stay = kept[taker[0]]
    groups = np.full(len(sizes), -1)
    groups[moved] = (np.cumsum(injected) - 1)[giver[0][moved]]
    groups[stay] = (np.cumsum(kept) - 1 + injected.sum())[taker[0][stay]]
    fills = np.concatenate([giver[1][injected], taker[1][kept]])
    return _complete(sizes, groups, fills, capacity, exact=rng.random() < 0.5)


def _cost(solution: Solution, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then those whose free room lies together."""
    room = (capacity - solution[1]).astype(float)
    return len(room), -float(room @ room)


def _evolve(sizes: np.ndarray, population: list[Solution], capacity: int, rng: np.random.Generator) -> list[Solution]:
    """Cross solutions, each child taking the place of a worse one; best first."""
    least = -(-int(sizes.sum()) // capacity)
    while len(population) < POPULATION:
        nothing = np.full(len(sizes), -1), np.zeros(0, np.int64)
        population.append(_complete(sizes, *nothing, capacity, exact=len(population) % 2 == 0))
    cost = lambda solution: _cost(solution, capacity)
    population.sort(key=cost)
    for _ in range(GENERATIONS):
        if len(population[0][1]) == least:
            break
        giver, taker = rng.choice(len(population), 2, replace=False)
        child = _cross(sizes, population[giver], population[taker], capacity, rng)
        if cost(child) < cost(population[-1]):
            population[-1] = child
            population.sort(key=cost)
    return population


def _collect_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per few thousand pieces, with their ids and sizes."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_PIECES):
            ids, sizes = (c.to_numpy() for c in batch.slice(start, CHUNK_PIECES).columns)
            yield pa.RecordBatch.from_pydict({
                "chunk": ids[:1], "ids": [ids.tobytes()], "sizes": [sizes.tobytes()],
            })


def _work_on_island(capacity: int, epoch: int):
    """Start an island from its block's chunks, or go on from solutions."""
    def work(key: tuple, rows: pa.Table) -> pa.Table:
        block, island = (k.as_py() for k in key)
        population = []
        # a fixed order, so that a repeated task gives the same solutions again
        rows = sorted(rows.to_pylist(), key=lambda r: r["chunk"] if epoch == 0 else (r["n_sequences"], r["groups"]))
        if epoch == 0:
            ids, data = (b"".join(r[name] for r in rows) for name in ("ids", "sizes"))
        else:
            ids, data = rows[0]["ids"], rows[0]["sizes"]
        sizes = np.frombuffer(data, np.int64)
        if len(sizes) and sizes.max() > capacity:
            raise ValueError(f"a piece of {sizes.max()} tokens does not fit into {capacity}")
        if epoch:
            for row in rows:
                groups = np.frombuffer(row["groups"], np.int32).astype(np.int64)
                population.append((groups, np.bincount(groups, weights=sizes).astype(np.int64)))
        best = _evolve(sizes, population, capacity, np.random.default_rng([block, island, epoch]))[:SURVIVORS]
        sent = [(island, s) for s in best] + [((island + 1) % ISLANDS, best[0])]
        out = []
        for to, solution in sent:
            n_sequences, roughness = _cost(solution, capacity)
            out.append({
                "block": block, "island": to, "n_sequences": n_sequences, "roughness": roughness,
                "ids": ids, "sizes": data, "groups": solution[0].astype(np.int32).tobytes(),
            })
        return pa.Table.from_pylist(out, schema=pa.schema([
            ("block", pa.int64()), ("island", pa.int32()), ("n_sequences", pa.int32()), ("roughness", pa.float64()),
            ("ids", pa.binary()), ("sizes", pa.binary()), ("groups", pa.binary()),
        ]))

    return work


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sequence and offset of every piece of each block's best solution."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes = (np.frombuffer(row["best"][name], np.int64) for name in ("ids", "sizes"))
            groups = np.frombuffer(row["best"]["groups"], np.int32)
            order = np.argsort(groups, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            opens = np.flatnonzero(np.diff(groups[order], prepend=-1))
            offsets = before - np.repeat(before[opens], np.diff(opens, append=len(order)))
            yield pa.RecordBatch.from_pydict({
                "id": ids[order], "sequence_id": (row["block"] << 32) + groups[order].astype(np.int64), "offset": offsets,
            })


def pack(items: DataFrame, length_column: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``items`` a place in a sequence.

    Returns the rows with two more columns: ``sequence_id`` and ``offset``,
    the tokens before it in its sequence; columns of these names that were
    there before are replaced. Sequences have no gaps and hold ``capacity``
    tokens at most. Rows whose length is null or below one need no room and
    get null places; one longer than ``capacity`` stops the job. The rows are
    saved on shared storage first; only their lengths are then sent around.
    """
    spark = items.sparkSession
    ship_package(spark)
    carried = [F.col(f"`{c}`") for c in items.columns if c.lower() not in ("sequence_id", "offset")]
    saved = materialize(
        items.select(F.struct(*carried).alias("item"), F.col(length_column).cast("long").alias("size"))
        .withColumn("id", F.monotonically_increasing_id()), "packing-items",
    )
    blocks = -(-saved.count() // BLOCK_PIECES) or 1
    tasks = 2 * blocks * ISLANDS
    state = (
        saved.where("size > 0").select("id", "size").mapInArrow(_collect_chunks, _CHUNK)
        .withColumn("block", F.pmod(F.xxhash64("chunk"), F.lit(blocks)))
        .withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
    )
    for epoch in range(EPOCHS):
        state = state.repartition(tasks, "block", "island").groupBy("block", "island").applyInArrow(
            _work_on_island(capacity, epoch), _SOLUTION
        )
    best = state.groupBy("block").agg(
        F.min_by(F.struct("ids", "sizes", "groups"), F.struct("n_sequences", "roughness", "groups")).alias("best")
    )
    return saved.join(best.mapInArrow(_place, _PLACES), "id", "left").select("item.*", "sequence_id", "offset")
