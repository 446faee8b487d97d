"""Seeded hash used to draw labels, split rows and synthesize data.

h(salt, key) is the first eight hex digits of the MD5 of the text
"<seed>:<salt>:<key>", read as an unsigned integer. It is a pure function of
the key, so every draw made from it is the same on any partitioning, in any
row order and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_hash(salt: str, key: Column | str, seed: int = SEED) -> Column:
    """h(salt, key) as a BIGINT in [0, 2**32)."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def bucket(salt: str, key: Column | str, buckets: int, seed: int = SEED) -> Column:
    """h(salt, key) mod buckets."""
    return F.pmod(seeded_hash(salt, key, seed), F.lit(buckets))


def uuid4_text(salt: str, key: Column | str, seed: int = SEED) -> Column:
    """A UUID version 4 text drawn from the MD5 of "<seed>:<salt>:<key>".

    The 32 hex digits are laid out 8-4-4-4-12, with the version digit set to 4
    and the variant digit to 8.
    """
    key = F.col(key) if isinstance(key, str) else key
    digits = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.concat(F.lit("4"), F.substring(digits, 14, 3)),
        F.concat(F.lit("8"), F.substring(digits, 18, 3)),
        F.substring(digits, 21, 12),
    )
