"""Word splitting and hashing inside Arrow-batched tasks.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; that is what ``bytes.split()`` gives on
UTF-8 text. All arithmetic on hashes is unsigned, modulo 2**64.
"""

from __future__ import annotations

import numpy as np
import xxhash
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SEED = 0


def whole_text(column: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, ``row``.

    Operators that return the caller's columns carry them this way, so that
    none of them can clash with the operator's own.
    """
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")


def unpacked(docs: DataFrame, *new: str) -> list[Column]:
    """The columns of ``docs`` again, without those that ``new`` ones replace."""
    taken = {name.lower() for name in new}
    return [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in taken]


def give_back_memory() -> None:
    """Return what Arrow keeps for later use. Python workers live on after a
    task, and the next one may do something else."""
    pa.default_memory_pool().release_unused()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


class RollingHash:
    """Rabin-Karp hashes of every ``width`` consecutive word hashes.

    The hash of a window is ``sum(x[i + j] * base**(width - 1 - j))``; each
    step drops the leftmost term and adds the next one, which numpy does for
    the whole text at once through a running sum of ``x[t] * base**-t``.
    """

    def __init__(self, width: int, base: int):
        self.width = width
        self.base = base | 1
        self._up = np.ones(1, np.uint64)
        self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, 2 * len(self._up))
            inverse = pow(self.base, -1, 2**64)
            for name, factor in (("_up", self.base), ("_down", inverse)):
                steps = np.full(size, factor % 2**64, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self._up[:n], self._down[:n]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        count = len(hashes) - self.width + 1
        if count <= 0:
            return np.empty(0, np.uint64)
        up, down = self._powers(len(hashes))
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * down, dtype=np.uint64, out=sums[1:])
        return (sums[self.width:] - sums[:count]) * up[self.width - 1:]
