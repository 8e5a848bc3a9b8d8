"""Readers for the stored tables (one Parquet dataset per table under a root folder)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.schemas import DECLARED, WIDE_SERIES_KEYS

DAY_COLUMN = re.compile(r"^d(\d{4})_(\d{2})_(\d{2})$")
# Day headers as spreadsheets write them (month/day/two-digit year), also after R's
# read.csv has turned "1/22/20" into "X1.22.20".
SHORT_DAY_COLUMN = re.compile(r"^X?(\d{1,2})[./](\d{1,2})[./](\d{2})$")


def header_date(name: str) -> dt.date | None:
    """The date a day column stands for: ``dYYYY_MM_DD``, ``M/D/YY`` or ``XM.D.YY``.  Two-digit
    years 69-99 are 1969-1999 and 00-68 are 2000-2068.  None for any other name."""
    m = DAY_COLUMN.match(name)
    if m:
        y, mo, d = (int(g) for g in m.groups())
    else:
        m = SHORT_DAY_COLUMN.match(name)
        if not m:
            return None
        mo, d, yy = (int(g) for g in m.groups())
        y = 1900 + yy if yy >= 69 else 2000 + yy
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema; column pruning and filters reach the scan."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(root, name))


def read_wide_days(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a wide cumulative table: four series keys, then one integer column per day.

    The day columns are data-dependent, so the schema comes from the file footer and is
    then checked: keys present with their declared types, every other column an integer
    column named for its day (see ``header_date``).
    """
    df = spark.read.parquet(table_path(root, name))
    fields = {f.name: f.dataType for f in df.schema.fields}
    for key in WIDE_SERIES_KEYS.fields:
        if key.name not in fields:
            raise ValueError(f"{name}: missing series key column {key.name!r}")
    # Expressions as SQL text: one call for hundreds of columns instead of one per column.
    casts = [f"CAST(`{k.name}` AS {k.dataType.simpleString()}) AS `{k.name}`" for k in WIDE_SERIES_KEYS.fields]
    days = [c for c in df.columns if c not in {k.name for k in WIDE_SERIES_KEYS.fields}]
    for c in days:
        if header_date(c) is None:
            raise ValueError(f"{name}: unexpected column {c!r}")
        if not isinstance(fields[c], (T.LongType, T.IntegerType, T.ShortType)):
            raise ValueError(f"{name}: day column {c!r} is {fields[c].simpleString()}, not an integer")
    if not days:
        raise ValueError(f"{name}: no day columns")
    return df.selectExpr(*casts, *[f"`{c}`" if isinstance(fields[c], T.LongType) else f"CAST(`{c}` AS BIGINT) AS `{c}`"
                                    for c in days])


def day_columns(df: DataFrame) -> list[str]:
    """Day columns in date order."""
    return sorted((c for c in df.columns if header_date(c) is not None), key=header_date)
