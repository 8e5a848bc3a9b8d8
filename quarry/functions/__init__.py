"""Column expressions.  All are built-in Spark SQL functions, so they stay inside
whole-stage code generation and never cross into Python."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Haversine sphere radius in metres (mean Earth radius).
EARTH_RADIUS_M = 6371008.8


def clean_text(c: Column) -> Column:
    """Delete every newline, carriage return and no-break space, then trim white space."""
    return F.regexp_replace(F.regexp_replace(c, "[\\n\\r\\u00a0]", ""), "^\\s+|\\s+$", "")


def rtrim_text(c: Column) -> Column:
    """Remove trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, "\\s+$", "")


def parse_amount(c: Column) -> Column:
    """Comma-grouped whole amount: blank is 0, ``-`` and digits parse, anything else is NULL.

    Callers quarantine rows where the cleaned text is non-blank but this gives NULL."""
    digits = F.regexp_replace(clean_text(c), ",", "")
    return (F.when(digits == "", F.lit(0).cast("bigint"))
            .when(digits.rlike("^-?[0-9]+$"), digits.try_cast("bigint")))


def period_key(c: Column) -> Column:
    """``Qq/yyyy`` becomes ``yyyyQq``; a bare ``yyyy`` passes through."""
    return F.when(c.rlike("^Q[1-4]/[0-9]{4}$"),
                  F.concat(F.substring(c, 4, 4), F.substring(c, 1, 2))).otherwise(c)


def nearest_sunday(epoch_seconds: Column) -> Column:
    """Date of the Sunday 00:00 UTC nearest to an epoch-seconds instant.

    Sundays sit at 259200 + k * 604800 seconds (1970-01-04 was a Sunday); shifting by half a
    week (302400 s) and flooring rounds to the nearest one, Wednesday noon going to the later.
    Integer arithmetic throughout, so it is exact and independent of the session time zone."""
    shifted = epoch_seconds + F.lit(43200)
    sunday = shifted - F.pmod(shifted, F.lit(604800)) + F.lit(259200)
    return F.date_from_unix_date((sunday / F.lit(86400)).cast("int"))


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def safe_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; a zero or missing divisor gives NULL."""
    return F.lit(float(scale)) * F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def clamp_lower(c: Column, floor: int = 0) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL."""
    return F.when(c < floor, F.lit(floor)).otherwise(c)


def scrub_tokens(c: Column, drop: tuple[str, ...] = ("Not assigned", "None", ""), sep: str = ",") -> Column:
    """Remove exact tokens from a separated list, keeping order and repeats."""
    parts = F.split(c, sep.replace("|", "\\|"), -1)
    kept = F.filter(parts, lambda t: ~t.isin(*drop))
    return F.array_join(kept, sep)


def split_fixed(c: Column, sep: str, n: int) -> list[Column]:
    """Exactly ``n`` fields of ``c`` split on the literal ``sep``: the last field keeps the
    rest of the text, missing fields are ''."""
    import re
    parts = F.split(c, re.escape(sep), n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]
