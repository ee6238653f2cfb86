"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and put together
again with the middle last, behind markers. Cuts fall between units: a run of
letters A to Z is one unit, every other character is one of its own, so no
word is cut in two.

Where a text's k-th unit ends is a question about counts. A wavelet matrix
holds one class per byte of a whole batch of texts and answers how many bytes
of a class lie before any place. Units begun before a place are the sum of two
such counts, characters are the rest after a third, and bisection on the
counts finds the cuts of all texts of the batch at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import whole_text
from marquee.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

#: Classes of bytes: a character that is no letter, the first letter of a run,
#: a later letter of it, and a later byte of a character's encoding.
_OTHER, _RUN_START, _RUN_REST, _CONTINUED = range(4)


class WaveletMatrix:
    """Counts of every symbol before any place of a sequence.

    One plane of bits per binary digit of the symbols, highest first; each
    plane is in the order that sorting by the digits above it gives. Planes
    are packed into 64-bit words with the number of ones before each word.
    """

    def __init__(self, symbols: np.ndarray, digits: int):
        self._digits = digits
        self._planes = []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 + 1, "<u8")
            bits = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[:len(bits)] = bits
            counts = np.bitwise_count(packed).astype(np.int64)
            self._planes.append((packed, np.cumsum(counts) - counts, len(symbols) - int(counts.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of the places ``ends``."""
        start = np.zeros(1, np.int64)
        for digit, (packed, before, zeros) in zip(reversed(range(self._digits)), self._planes):
            def ones(at):
                below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                return before[at >> 6] + np.bitwise_count(packed[at >> 6] & below)

            if symbol >> digit & 1:
                start, ends = zeros + ones(start), zeros + ones(ends)
            else:
                start, ends = start - ones(start), ends - ones(ends)
        return ends - start


def _classify(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte; a run of letters ends where its text ends."""
    lower = data | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    after_letter = np.concatenate([[False], letter[:-1]])
    after_letter[starts[starts < len(data)]] = False
    classes = np.where(letter, np.where(after_letter, _RUN_REST, _RUN_START), _OTHER).astype(np.uint8)
    classes[data & 0xC0 == 0x80] = _CONTINUED
    return classes


def cut_places(texts: list[bytes], draws: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of units of every text, and the characters before each cut.

    A draw ``h`` cuts a text of ``n`` units after ``h % (n + 1)`` of them.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    matrix = WaveletMatrix(_classify(data, starts), 2)
    units = lambda at: matrix.rank(_OTHER, at) + matrix.rank(_RUN_START, at)
    chars = lambda at: at - matrix.rank(_CONTINUED, at)
    first = units(starts)
    n_units = units(ends) - first
    cuts = []
    for draw in draws:
        wanted = first + draw % (n_units + 1)
        low, high = starts, ends
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = units(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        cuts.append(chars(low) - chars(starts))
    return n_units, np.array(cuts)


def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    n_units, cuts = cut_places(text.to_pylist(), [one.to_numpy(), other.to_numpy()])
    return pa.StructArray.from_arrays(
        [pa.array(n_units), pa.array(cuts.min(axis=0)), pa.array(cuts.max(axis=0))], ["n", "first", "second"]
    )


def rearrange(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
    plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Every text with its middle moved to the end.

    Returns per input row ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``: the text as it is,
    with null lengths. Plain are empty texts, texts that hold a marker, and a
    share of the rest. All choices come from the SHA-256 of seed and id, so
    repeated rows and reruns agree; a null id is hashed as empty text, and a
    null text is empty. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}")
    cut = F.arrow_udf(_cuts, "n long, first long, second long")
    text, first, second = F.col("text"), F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    prefix = F.substring(text, F.lit(1), first)
    middle = F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text) - second)
    return (
        docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"), *map(draw, range(4)))
        .withColumn("cuts", cut(text.cast("binary"), F.col("draw_0"), F.col("draw_1")))
        .withColumn("form", F.when((text == "") | marked | (F.col("draw_2") % 100 >= 100 - plain_percent), "plain")
                    .when(F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
        .select(
            "doc_id", "cuts.n", "form",
            F.when(F.col("form") != "plain", F.col("cuts.first")).alias("prefix_chars"),
            F.when(F.col("form") != "plain", F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
            F.when(F.col("form") == "plain", text)
            .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output"),
        )
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from its output and form.

    Each marker occurs once in a rearranged text, and markers cannot overlap,
    so every part runs from its marker to the next one.
    """
    def part(marker: str) -> Column:
        rest = F.split_part(output, F.lit(marker), F.lit(2))
        for other in {PREFIX, SUFFIX, MIDDLE} - {marker}:
            rest = F.split_part(rest, F.lit(other), F.lit(1))
        return rest

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
