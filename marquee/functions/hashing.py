"""Repeatable randomness.

Sampling, ranking, walks and hyperplanes all draw from one seeded hash:
``h(a, b, c)`` is the integer value of the first 13 hex digits (52 bits) of
the lowercase hex MD5 of the text ``'<seed>:a:b:c'``, integers in decimal.
Because it depends only on its arguments, results do not change with
partitioning, retries or executor loss, unlike ``rand()``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# number of leading hex digits of the MD5 taken as the hash value
HEX_DIGITS = 13


def _as_text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def seeded_hash(*parts, seed: int = DEFAULT_SEED) -> Column:
    """``h(parts...)`` as a bigint column; parts are columns or constants."""
    text = F.concat_ws(":", F.lit(str(seed)), *[_as_text(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, HEX_DIGITS), 16, 10).cast("long")


def seeded_hash_sql(*parts: str, seed: int = DEFAULT_SEED) -> str:
    """The same hash as a SQL expression, for use inside lambda functions.

    Each part is a SQL expression; quote constant text yourself. Leading
    constant parts are folded into one literal prefix.
    """
    prefix = [str(seed)]
    rest = list(parts)
    while rest and rest[0].startswith("'") and rest[0].endswith("'"):
        prefix.append(rest.pop(0)[1:-1])
    pieces = ["'" + ":".join(prefix) + "'"] + [f"':', cast({p} as string)" for p in rest]
    return f"cast(conv(substr(md5(concat({', '.join(pieces)})), 1, {HEX_DIGITS}), 16, 10) as bigint)"


def seeded_hash_value(*parts, seed: int = DEFAULT_SEED) -> int:
    """The same hash computed locally, for small constant tables."""
    text = ":".join([str(seed), *[str(p) for p in parts]])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:HEX_DIGITS], 16)
