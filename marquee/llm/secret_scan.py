"""Finds credentials in text with DataFrame functions only.

Three patterns find credentials of known shape. Other long strings of code
characters are candidates: a window slides over each, and its Shannon entropy
is kept up to date from the counts of the character that enters and the one
that leaves. Stretches whose windows are too random for their character class
are secrets too, unless an allow-list pattern explains the whole candidate or
it is a name made of words, which common pairs of letters tell from random ones.

Everything happens within a document's own row, so nothing is shuffled.
Positions count code points, and ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import packed, unpacked, whole_text

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_VALUE_CHARS = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Long strings are read in pieces of so many characters.
PIECE = 64
GAINS = [(c + 1) * math.log2(c + 1) - (c * math.log2(c) if c else 0.0) for c in range(WINDOW)]
#: Least bits per character of a window that is a secret, by character class.
#: ``PLAIN_BITS`` is for letters only and for digits with letters of one case,
#: such as base32; 99 % of random windows of these classes have more.
HEX_BITS, PLAIN_BITS, CODE_BITS = 3.0, 3.1, 3.8
PLAIN = "^([A-Za-z+/_=-]+|[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+)$"
#: Long strings that are no secrets: numbers, UUIDs and the alphabet.
ALLOWED = (
    "[0-9_/=+-]+",
    "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "(?i)(abcdefghijklmnopqrstuvwxyz)+",
)
#: Words, dashed names and paths, which are no secrets if they look like words.
NAME = "^([A-Za-z_/=+-]+|/?([A-Za-z]+[0-9]{0,4}[/_-]+)+[A-Za-z]*[0-9]{0,4})$"
#: The letters that often follow each letter in European languages. They make up
#: over 90 % of the pairs in words and about 40 % of those in random letters.
FOLLOWERS = {
    "a": "bcdfgiklmnprstuvwy", "b": "aeiloru", "c": "aehikloqrtu", "d": "adeiorsu", "e": "abcdefghilmnprstuvwxz",
    "f": "aefilortu", "g": "aehilnoru", "h": "aeilmnortu", "i": "abcdefgklmnoprstvz", "j": "aeou", "k": "aeilnorst",
    "l": "adeiklostuy", "m": "abeimopu", "n": "acdefgiknostuvz", "o": "bcdfgiklmnoprstuvwy", "p": "aefhiloprtu",
    "q": "u", "r": "abcdegiklmnorstuvy", "s": "acehiklmopqstuw", "t": "aehilorstuyz", "u": "abcdefgilmnprstx",
    "v": "aeior", "w": "aehinor", "x": "aept", "y": "eos", "z": "aeotu",
}
WORD_PERCENT = 70


def _placed(text: Column, pattern: str, kind: str, found: Column, wanted: Column | None = None) -> Column:
    """The spans of ``found``, all matches of ``pattern``, in order.

    A match starts after the text pieces and matches before it. ``wanted``,
    one flag per match, picks the matches to return.
    """
    pieces = F.split(text, F.lit(pattern), -1)
    flags = F.transform(found, lambda _: F.lit(True)) if wanted is None else wanted
    sizes = F.zip_with(
        F.zip_with(found, F.slice(pieces, F.lit(1), F.size(found)),
                   lambda m, p: F.struct(F.char_length(p).alias("gap"), F.char_length(m).alias("size"))),
        flags, lambda s, w: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), w.alias("wanted")),
    )
    none = _no_spans()

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        span = _span(start, kind, start + m["size"])
        return F.struct(
            (start + m["size"]).alias("at"),
            F.when(m["wanted"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(sizes, start, step, lambda s: s["spans"])).otherwise(none)


def _span(start: Column, kind: str, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int>>")


def _like_words(text: Column) -> Column:
    """Whether the letter pairs of ``text``, and of each long part of it without
    separators, are mostly common ones."""
    common = "(?i)(?=" + "|".join(f"{a}[{b}]" for a, b in FOLLOWERS.items()) + ")"
    parts = F.concat(F.array(text), F.regexp_extract_all(text, F.lit(f"[A-Za-z0-9]{{{WINDOW},}}"), F.lit(0)))
    return F.forall(parts, lambda p: (
        100 * F.regexp_count(p, F.lit(common)) >= WORD_PERCENT * F.regexp_count(p, F.lit("(?=[A-Za-z]{2})"))
    ))


def _random_ends(piece: Column, bits: Column) -> Column:
    """First and last end of the windows of ``piece`` with at least ``bits``
    of entropy per character; both null if there are none."""
    # a window's entropy follows from the sum of c * log2(c) over the counts c
    # of its characters, which grows by GAINS[c] when a character comes again
    gains = F.array(*map(F.lit, GAINS))

    def change(at: Column) -> Column:
        full = at > WINDOW
        kept_from = F.when(full, at - WINDOW + 1).otherwise(1)
        kept = F.substring(piece, kept_from, at - kept_from)
        among_kept = lambda place: F.get(gains, (
            F.char_length(kept) - F.char_length(F.replace(kept, F.substring(piece, place, F.lit(1)), F.lit("")))
        ))
        return among_kept(at) - F.when(full, among_kept(at - WINDOW)).otherwise(0.0)

    def step(state: Column, change: Column) -> Column:
        at, total = state["at"] + 1, state["sum"] + change
        high = (at >= WINDOW) & (total <= WINDOW * (math.log2(WINDOW) - bits))
        return F.struct(
            at.alias("at"), total.alias("sum"),
            F.when(high, F.coalesce(state["first"], at)).otherwise(state["first"]).alias("first"),
            F.when(high, at).otherwise(state["last"]).alias("last"),
        )

    none = F.lit(None).cast("int")
    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("sum"), none.alias("first"), none.alias("last"))
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.char_length(piece)), change), start, step)


def _random_stretch(word: Column, bits: Column) -> Column:
    """``_random_ends`` of a string of any length, in time proportional to it.

    The string is read in pieces that overlap by all but one character of a
    window, so every window lies whole in one piece.
    """
    pieces = F.regexp_extract_all(word, F.lit(f"(?=(.{{1,{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    ends = F.transform(pieces, lambda piece, k: F.struct(_random_ends(piece, bits).alias("at"), (PIECE * k).alias("before")))
    return F.struct(
        F.array_min(F.transform(ends, lambda e: e["at"]["first"] + e["before"])).alias("first"),
        F.array_max(F.transform(ends, lambda e: e["at"]["last"] + e["before"])).alias("last"),
    )


def _spans(rows: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """``row`` and ``text`` of every row, with the spans found in the text."""
    text = F.col("text")
    found = rows.withColumns({
        "assign": F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(0)),
        "access": F.when(F.contains(text, F.lit("AKIA")), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)))
        .otherwise(F.array().cast("array<string>")),
        "hex": F.regexp_extract_all("text", F.lit(HEX), F.lit(0)),
        "long": F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
    })
    long_enough = F.transform(
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), lambda v: F.char_length(v) >= ASSIGN_VALUE_CHARS
    )
    explained = "^(?:" + "|".join(f"(?:{p})" for p in allowed) + ")$" if allowed else None
    found = found.withColumn("suspect", F.transform("long", lambda w: (
        (~w.rlike(explained) if explained else F.lit(True)) & ~(w.rlike(NAME) & _like_words(w))
    )))
    placed = found.withColumns({
        "base": F.concat(
            _placed(text, ASSIGN, "assign", F.col("assign"), long_enough),
            _placed(text, ACCESS, "access", F.col("access")),
            _placed(text, HEX, "hex", F.col("hex")),
        ),
        "places": _placed(text, CANDIDATE, "entropy", F.col("long"), F.col("suspect")),
        "words": F.filter("long", lambda w, k: F.get("suspect", k)),
    })

    # each transform settles a value that the next one reads many times
    limits = F.transform("words", lambda w: F.struct(w.alias("word"), F.when(
        w.rlike("^[0-9a-fA-F]+$"), HEX_BITS
    ).when(w.rlike(PLAIN) & ~_like_words(w), PLAIN_BITS).otherwise(CODE_BITS).alias("bits")))
    ends = F.transform(limits, lambda w: _random_stretch(w["word"], w["bits"]))
    stretches = F.zip_with("places", ends, lambda s, e: _span(
        s["start"] + e["first"] - WINDOW, "entropy", s["start"] + e["last"]
    ))
    measured = placed.withColumn("stretches", F.when(F.size("places") > 0, stretches).otherwise(_no_spans()))
    new = F.filter("stretches", lambda s: s["start"].isNotNull() & ~F.exists(
        "base", lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])
    ))
    return measured.select("row", "text", F.array_sort(F.concat("base", new)).alias("secrets"))


def find_secrets(docs: DataFrame, text_column: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with one more column, ``secrets``: the spans found. A column
    of this name that was there before is replaced.

    A span is a struct of ``start``, ``kind`` (a place in ``KINDS``) and
    ``end``; spans are sorted and may overlap. ``assign`` is a value of six or
    more characters assigned to a name such as *password*, ``access`` an
    access key id, ``hex`` a long hexadecimal number. ``entropy`` spans are
    stretches of other strings that look random; what one span of a known
    shape covers is not reported again. Null and empty texts have no secrets.
    """
    found = _spans(docs.select(packed(docs), whole_text(text_column).alias("text")), allowed)
    return found.select(*unpacked(docs, "secrets"), "secrets")


def redact_secrets(docs: DataFrame, text_column: str = "text", marker: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``marker``.

    Overlapping secrets become one marker. Texts without secrets, null ones
    included, and all other columns stay as they are.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        apart = (span["start"] >= state["at"]) & ((span["start"] > 0) | (state["at"] == 0))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["parts"], F.array(gap, F.lit(marker)))).otherwise(state["parts"]).alias("parts"),
        )

    cleaned = F.aggregate("secrets", start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring("text", s["at"] + 1, F.char_length("text"))
    ))
    found = _spans(docs.select(packed(docs), whole_text(text_column).alias("text")), ALLOWED)
    old = F.col(f"row.`{text_column}`")
    new = F.when(F.size("secrets") > 0, cleaned).otherwise(old).alias(text_column)
    return found.select(*(new if c == text_column else F.col(f"row.`{c}`") for c in docs.columns))
