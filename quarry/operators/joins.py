"""Join helpers: size-checked broadcast and null-safe equi-joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in bytes) that is shipped to every executor.  Above it the join falls
# back to a shuffle join, where adaptive execution still splits skewed keys.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def table_bytes(df: DataFrame) -> int:
    """Size of a table in memory, by estimate: 16 bytes a value, plus the length of texts and
    nested values."""
    wide = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c, kind in df.dtypes
            if kind in ("string", "binary") or "<" in kind]
    return df.agg(F.sum(reduce(lambda a, b: a + b, wide, F.lit(16 * len(df.columns))))).first()[0] or 0


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it at ``max_bytes`` or less.

    Meant for dimension tables (films, sites): the measurement is one cheap job."""
    return F.broadcast(df) if table_bytes(df) <= max_bytes else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join where NULL keys match NULL keys (``<=>``), keeping one copy of each key."""
    r = right.selectExpr(*[f"`{k}` AS `__r_{k}`" for k in keys], *[f"`{c}`" for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
