"""Records nested inside stored JSON documents.

``json_records`` reads every document of a folder (one JSON document per line) in one scan
with a declared schema and explodes the record array found at a path, so a folder of
result pages becomes one table without a driver-side loop.  ``json_statement_facts`` turns
income-statement documents, where each line item carries five numbered date and value
slots, into one row per item and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.schemas import VENUES

SLOTS = 5

# A venue record as the search service returns it: ``id`` rather than ``venue_id``.
VENUE_RECORD = T.StructType([T.StructField("id", T.StringType())]
                            + [f for f in VENUES.fields if f.name != "venue_id"])

# One line item of an income-statement document: a label and five date and value slots.
INCOME_ITEM = T.StructType([T.StructField("itemName", T.StringType())]
                           + [T.StructField(f"strFiscalDate{s}", T.StringType()) for s in range(1, SLOTS + 1)]
                           + [T.StructField(f"strNumericValue{s}", T.StringType()) for s in range(1, SLOTS + 1)])
INCOME_DOC = T.StructType([T.StructField("model", T.StructType([
    T.StructField("financeInfoList", T.ArrayType(INCOME_ITEM))]))])


def document_schema(record_path: list[str], record: T.StructType) -> T.StructType:
    """Schema of a document holding an array of ``record`` at ``record_path``."""
    dtype: T.DataType = T.ArrayType(record)
    for name in reversed(record_path):
        dtype = T.StructType([T.StructField(name, dtype)])
    return dtype


def json_records(spark: SparkSession, path: str, record_path: list[str], record: T.StructType) -> DataFrame:
    """One row per record: ``record_pos`` (position in its document), then the record's
    fields as columns; nested structs and arrays inside a record stay nested."""
    docs = spark.read.schema(document_schema(record_path, record)).json(path)
    rows = docs.select(F.posexplode(F.col(".".join(record_path))).alias("record_pos", "r"))
    return rows.select(F.col("record_pos").cast("int"), "r.*")


def read_venue_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored venue search responses (records at ``response.venues``) in the layout of the
    ``venues`` table."""
    recs = json_records(spark, path, ["response", "venues"], VENUE_RECORD)
    return recs.select(F.col("id").alias("venue_id"), "name", "categories", "location")


def json_statement_facts(docs: DataFrame, json_col: str = "json", keys: tuple[str, ...] = ("entity", "batch"),
                         statement: str = "income") -> DataFrame:
    """Income-statement documents to statement cells: (keys, statement, item_pos, item,
    period, amount_text).

    The period of slot s is the first item's ``strFiscalDate{s}``; every item's value of slot
    s is paired with it by slot number, and slots with a blank or missing period are dropped,
    so a gap in the dates never shifts values onto the wrong period."""
    parsed = docs.select(*keys, F.from_json(F.col(json_col), INCOME_DOC).alias("d"))
    items = parsed.select(*keys, F.get(F.col("d.model.financeInfoList"), 0).alias("first"),
                          F.posexplode("d.model.financeInfoList").alias("item_pos", "it"))
    slots = F.array(*[F.struct(F.col(f"first.strFiscalDate{s}").alias("period"),
                               F.col(f"it.strNumericValue{s}").alias("amount_text")) for s in range(1, SLOTS + 1)])
    cells = items.select(*keys, F.lit(statement).alias("statement"), F.col("item_pos").cast("int"),
                         F.col("it.itemName").alias("item"), F.inline(slots))
    return cells.filter(F.col("period").isNotNull() & (F.trim(F.col("period")) != ""))
