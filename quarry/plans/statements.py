"""Financial statements: scraped cells to typed long facts, then trailing-four-quarter
income metrics, balance-sheet composition and cash-flow summaries for every entity.

Facts stay long ``(entity, statement, period, item, occurrence, amount)``; metrics are
picked by exact label with conditional aggregation (a pivot over a fixed label list), and
every window is partitioned by entity, so work spreads over entities.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import clean_text, parse_amount, period_key, safe_ratio
from quarry.session import work_dir
from quarry.sources import publish, read_table, write_table

# Income-statement and balance-sheet line items behind the quarterly metrics.
INCOME_LABELS = {
    "eps": "Basic earnings per share",
    "revenue": "Net revenue",
    "gross": "Gross profit",
    "profit": "Profit after tax of parent company",
    "selling": "Selling expenses",
    "interest": "Of which: interest expenses",
    "admin": "General and administration expenses",
}
TOTAL_ASSETS = "TOTAL ASSETS"
COMMON_SHARES = "Common shares"

# Asset classes of the balance sheet, in stacking order; "Other" is the remainder.
ASSET_COMPONENTS = [
    "Cash and cash equivalents",
    "Short-term investments",
    "Held-to-maturity investments",
    "Short-term receivables",
    "Inventories",
    "Long-term financial investments",
    "Fixed assets",
    "Long-term assets in progress",
]

# Funding classes: class name -> balance-sheet labels summed into it.
FUNDING_CLASSES = {
    "contributed": ["Owner's contributed capital"],
    "retained": ["Undistributed profit after tax"],
    "development": ["Development fund"],
    "premium": ["Share premium"],
    "short_loans": ["Short-term borrowings"],
    "long_loans": ["Long-term borrowings"],
    "unearned": ["Short-term unearned revenue", "Long-term unearned revenue"],
    "prepayments": ["Customer prepayments"],
}
FLOORED_AT_ZERO = {"retained", "premium", "unearned"}

# Cash-flow measures: name -> label (interest is expense minus paid, handled separately).
CASHFLOW_LABELS = {
    "depreciation": "Depreciation of fixed assets",
    "operating": "Net cash flow from operating activities",
    "investing": "Net cash flow from investing activities",
    "financing": "Net cash flow from financing activities",
    "dividends": "Dividends paid to owners",
    "share_proceeds": "Proceeds from share issuance",
    "fixed_asset_purchases": "Purchase of fixed assets",
}
INTEREST_EXPENSE = "Interest expenses"
INTEREST_PAID = "Interest paid"


def _typed_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = read_table(spark, root, "statement_cells").distinct()
    item = clean_text(F.col("item"))
    amount_clean = clean_text(F.col("amount_text"))
    typed = cells.select(
        "entity", "statement", "batch", "item_pos", item.alias("item"), "period",
        period_key(F.col("period")).alias("period_key"),
        F.col("amount_text"), parse_amount(F.col("amount_text")).alias("amount"),
        amount_clean.alias("amount_clean"))
    occ = Window.partitionBy("entity", "statement", "batch", "item").orderBy("item_pos")
    return typed.withColumn("occurrence", F.dense_rank().over(occ).cast("int"))


def statement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose amount is neither blank nor a whole number, with the reason."""
    t = _typed_cells(spark, root)
    return (t.filter(F.col("amount").isNull())
            .select("entity", "statement", "batch", "item_pos", "item", "period", "amount_text",
                    F.lit("amount does not parse as a whole number").alias("reason")))


def statement_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaning job: write the quarantined cells and the long fact table (partitioned by
    year) under ``out`` (default: a fresh folder under the session's checkpoint folder) and
    return the facts as written."""
    out = out or work_dir(spark, "statement_facts")
    write_table(statement_quarantine(spark, root), f"{out}/quarantine")
    return publish(long_facts(spark, root), f"{out}/facts", partition_by=["year"])


def long_facts(spark: SparkSession, root: str) -> DataFrame:
    """Typed long facts; only (item, occurrence) pairs of an entity's first batch survive."""
    t = _typed_cells(spark, root)
    first = t.groupBy("entity", "statement").agg(F.min("batch").alias("batch"))
    first_items = (t.join(first, ["entity", "statement", "batch"], "left_semi")
                   .select("entity", "statement", "item", "occurrence").distinct())
    kept = t.filter(F.col("amount").isNotNull()).join(first_items, ["entity", "statement", "item", "occurrence"],
                                                      "left_semi")
    pk = F.col("period_key")
    year = F.substring(pk, 1, 4).cast("int")
    quarter = F.when(F.length(pk) == 6, F.substring(pk, 6, 1).cast("int"))
    return kept.select("entity", "statement", pk.alias("period"), year.alias("year"), quarter.alias("quarter"),
                       "item", "occurrence", "amount")


def _pick(statement: str, label: str) -> Column:
    return F.max(F.when((F.col("statement") == statement) & (F.col("item") == label), F.col("amount")))


def _first_facts(spark: SparkSession, root: str) -> DataFrame:
    return long_facts(spark, root).filter(F.col("occurrence") == 1)


def _trailing(c: str, w) -> Column:
    return F.when(F.count(c).over(w) == 4, F.sum(c).over(w))


def income_metrics(spark: SparkSession, root: str) -> DataFrame:
    facts = _first_facts(spark, root).filter(F.col("quarter").isNotNull()
                                             & F.col("statement").isin("income", "balance"))
    wide = facts.groupBy("entity", "period").agg(
        F.max(F.when(F.col("statement") == "income", 1)).alias("has_income"),
        *[_pick("income", label).alias(name) for name, label in INCOME_LABELS.items()],
        _pick("balance", TOTAL_ASSETS).alias("total_assets"),
        _pick("balance", COMMON_SHARES).alias("shares"))
    wide = wide.filter(F.col("has_income") == 1)
    wide = wide.withColumn("eps_calc", safe_ratio(F.col("profit"), F.col("shares"), 10000.0))
    w = Window.partitionBy("entity").orderBy("period").rowsBetween(-3, 0)
    out = wide.select("entity", "period", "total_assets",
                      *[_trailing(n, w).alias(f"{n}_4q") for n in INCOME_LABELS],
                      _trailing("eps_calc", w).alias("eps_calc_4q"))
    return out.select(
        "entity", "period", "eps_4q", "revenue_4q", "gross_4q", "profit_4q", "selling_4q", "interest_4q",
        "admin_4q", "total_assets", "eps_calc_4q",
        *[safe_ratio(F.col(f"{n}_4q"), F.col("revenue_4q")).alias(f"{m}_margin")
          for n, m in [("gross", "gross"), ("selling", "selling"), ("interest", "interest"), ("admin", "admin")]])


MARGINS = ["gross_margin", "selling_margin", "interest_margin", "admin_margin"]


def entity_margin_trends(spark: SparkSession, root: str, lag_quarters: int = 4) -> DataFrame:
    """Per entity, each trailing-four-quarter margin in its latest quarter and the change
    from ``lag_quarters`` quarter rows earlier (null when either is missing)."""
    m = income_metrics(spark, root)
    w = Window.partitionBy("entity").orderBy("period")
    latest = Window.partitionBy("entity").orderBy(F.col("period").desc())
    cols = []
    for c in MARGINS:
        cols += [F.col(c), (F.col(c) - F.lag(c, lag_quarters).over(w)).alias(f"{c}_change")]
    out = m.select("entity", "period", *cols).withColumn("__last", F.row_number().over(latest) == 1)
    return out.filter("__last").drop("__last")


def _balance_wide(spark: SparkSession, root: str, labels: list[str]) -> DataFrame:
    facts = _first_facts(spark, root).filter((F.col("statement") == "balance") & F.col("quarter").isNotNull())
    return facts.groupBy("entity", "period").agg(
        *[_pick("balance", lab).alias(f"c{i}") for i, lab in enumerate(labels)],
        _pick("balance", TOTAL_ASSETS).alias("total"))


def _stack(wide: DataFrame, names: list[str], cols: list[Column]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("component"), c.cast("bigint").alias("amount"))
                     for i, (n, c) in enumerate(zip(names, cols))])
    return wide.select("entity", "period", F.inline(rows))


def asset_composition(spark: SparkSession, root: str) -> DataFrame:
    wide = _balance_wide(spark, root, ASSET_COMPONENTS)
    parts = [F.col(f"c{i}") for i in range(len(ASSET_COMPONENTS))]
    other = F.col("total")
    for p in parts:
        other = other - F.coalesce(p, F.lit(0))
    return _stack(wide, ASSET_COMPONENTS + ["Other"], parts + [other]).select("entity", "period", "component", "amount")


def asset_composition_bands(spark: SparkSession, root: str) -> DataFrame:
    wide = _balance_wide(spark, root, ASSET_COMPONENTS)
    parts = [F.col(f"c{i}") for i in range(len(ASSET_COMPONENTS))]
    other = F.col("total")
    for p in parts:
        other = other - F.coalesce(p, F.lit(0))
    stacked = _stack(wide, ASSET_COMPONENTS + ["Other"], parts + [other])
    w = Window.partitionBy("entity", "period").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    amount = F.coalesce(F.col("amount"), F.lit(0))
    lower = F.coalesce(F.sum(amount).over(w), F.lit(0)).cast("bigint")
    return stacked.select("entity", "period", "component", F.col("position").cast("int"), lower.alias("lower"),
                          (lower + amount).cast("bigint").alias("upper"))


def funding_composition(spark: SparkSession, root: str) -> DataFrame:
    labels = [lab for labs in FUNDING_CLASSES.values() for lab in labs]
    wide = _balance_wide(spark, root, labels)
    col_of = {lab: F.col(f"c{i}") for i, lab in enumerate(labels)}
    classes = []
    for name, labs in FUNDING_CLASSES.items():
        v = reduce(add, [col_of[lab] for lab in labs])  # missing when any part is missing
        if name in FLOORED_AT_ZERO:
            v = F.when(v < 0, F.lit(0)).otherwise(v)
        classes.append(F.coalesce(v, F.lit(0)))
    total = F.coalesce(F.col("total"), F.lit(0))
    other = total
    for c in classes:
        other = other - c
    return _stack(wide, list(FUNDING_CLASSES) + ["Other"], classes + [other]).select(
        "entity", "period", "component", "amount")


def entity_screening(spark: SparkSession, root: str) -> DataFrame:
    """All companies ranked by growth, profitability and debt in their latest quarter.

    A measure is null, and so is its rank, when an input is missing or the divisor is 0.  Equal values
    share a rank.  The ranks of a measure come from one sort of one short row per company."""
    by_period = Window.partitionBy("entity").orderBy("period")
    metrics = income_metrics(spark, root).select(
        "entity", "period", "revenue_4q", "profit_4q", "total_assets", F.lag("revenue_4q", 4).over(by_period).alias("earlier"),
        F.lead("period").over(by_period).isNull().alias("latest")).where("latest")
    loans = funding_composition(spark, root).where(F.col("component").isin("short_loans", "long_loans")).groupBy(
        "entity", "period").agg(F.sum("amount").alias("loans"))
    measures = {
        "revenue_growth": safe_ratio(F.col("revenue_4q"), F.col("earlier")) - 1,
        "net_margin": safe_ratio(F.col("profit_4q"), F.col("revenue_4q")),
        "return_on_assets": safe_ratio(F.col("profit_4q"), F.col("total_assets")),
        "debt_share": safe_ratio(F.col("loans"), F.col("total_assets"))}
    rows = metrics.join(loans, ["entity", "period"], "left").select("entity", "period", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])))
    falling = F.rank().over(Window.partitionBy("measure").orderBy(F.desc_nulls_last("value")))
    return rows.select("entity", "measure", "period", "value", F.when(F.col("value").isNotNull(), falling).alias("rank"))


def cashflow_summary(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Annual cash-flow measures per entity plus a year-to-date row for ``year`` built from
    the quarterly statement and labelled with its newest quarter."""
    facts = _first_facts(spark, root)
    annual = facts.filter(F.col("statement") == "cashflow_annual").select("entity", "period", "item", "amount")
    quarters = facts.filter((F.col("statement") == "cashflow") & (F.col("year") == year)
                            & F.col("quarter").isNotNull())
    ytd = (quarters.groupBy("entity", "item").agg(F.sum("amount").alias("amount"))
           .join(quarters.groupBy("entity").agg(F.max("period").alias("period")), "entity")
           .select("entity", "period", "item", "amount"))
    long = annual.unionByName(ytd)

    def pick(label: str) -> Column:
        return F.max(F.when(F.col("item") == label, F.col("amount")))

    wide = long.groupBy("entity", "period").agg(
        *[pick(lab).alias(name) for name, lab in CASHFLOW_LABELS.items()],
        pick(INTEREST_EXPENSE).alias("interest_expense"), pick(INTEREST_PAID).alias("interest_paid"))
    return wide.select("entity", "period", "depreciation",
                       (F.col("interest_expense") - F.col("interest_paid")).alias("interest"),
                       "operating", "investing", "financing", "dividends", "share_proceeds", "fixed_asset_purchases")


def cashflow_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and year, operating cash flow over the interest and dividends paid out of it.

    Payments are reported with or without a minus sign, so their size counts.  ``coverage`` is null
    when one of the three amounts is missing or nothing was paid."""
    year = F.col("period").cast("int")
    annual = _first_facts(spark, root).filter((F.col("statement") == "cashflow_annual") & F.col("period").rlike("^[0-9]{4}$"))
    paid = F.abs("interest_paid") + F.abs("dividends")
    return annual.groupBy("entity", year.alias("year")).agg(
        _pick("cashflow_annual", CASHFLOW_LABELS["operating"]).alias("operating"),
        _pick("cashflow_annual", INTEREST_PAID).alias("interest_paid"),
        _pick("cashflow_annual", CASHFLOW_LABELS["dividends"]).alias("dividends")).withColumn(
        "coverage", safe_ratio(F.col("operating"), paid))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of what the jobs of the same name return, used by the tests.

_CLEAN = "regexp_replace(regexp_replace({}, '[\\n\\r\\x{{00a0}}]', '', 'g'), '^\\s+|\\s+$', '', 'g')"

STATEMENT_FACTS_SQL = f"""
WITH t0 AS (SELECT DISTINCT * FROM statement_cells),
t1 AS (SELECT entity, statement, batch, item_pos, {_CLEAN.format('item')} AS item, period,
              replace({_CLEAN.format('amount_text')}, ',', '') AS digits FROM t0),
t AS (SELECT entity, statement, batch, item_pos, item,
             CASE WHEN regexp_full_match(period, 'Q[1-4]/[0-9]{{4}}') THEN substr(period, 4, 4) || substr(period, 1, 2)
                  ELSE period END AS pk,
             CASE WHEN digits = '' THEN CAST(0 AS BIGINT)
                  WHEN regexp_full_match(digits, '-?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS amount,
             CAST(dense_rank() OVER (PARTITION BY entity, statement, batch, item ORDER BY item_pos) AS INTEGER)
                 AS occurrence
      FROM t1),
first_batch AS (SELECT entity, statement, min(batch) AS batch FROM t GROUP BY entity, statement),
first_items AS (SELECT DISTINCT t.entity, t.statement, t.item, t.occurrence FROM t
                JOIN first_batch USING (entity, statement, batch))
SELECT t.entity, t.statement, t.pk AS period, CAST(substr(t.pk, 1, 4) AS INTEGER) AS year,
       CASE WHEN length(t.pk) = 6 THEN CAST(substr(t.pk, 6, 1) AS INTEGER) END AS quarter,
       t.item, t.occurrence, t.amount
FROM t SEMI JOIN first_items f ON t.entity = f.entity AND t.statement = f.statement AND t.item = f.item
     AND t.occurrence = f.occurrence
WHERE t.amount IS NOT NULL
"""

_FIRST = f"(SELECT * FROM ({STATEMENT_FACTS_SQL}) WHERE occurrence = 1)"


def _pick_sql(statement: str, label: str) -> str:
    quoted = label.replace("'", "''")
    return f"max(CASE WHEN statement = '{statement}' AND item = '{quoted}' THEN amount END)"


def _trail_sql(col: str) -> str:
    return (f"CASE WHEN count({col}) OVER w = 4 THEN CAST(sum({col}) OVER w AS "
            f"{'DOUBLE' if col == 'eps_calc' else 'BIGINT'}) END AS {col}_4q")


INCOME_METRICS_SQL = f"""
WITH wide AS (
  SELECT entity, period, max(CASE WHEN statement = 'income' THEN 1 END) AS has_income,
         {', '.join(f"{_pick_sql('income', lab)} AS {name}" for name, lab in INCOME_LABELS.items())},
         {_pick_sql('balance', TOTAL_ASSETS)} AS total_assets, {_pick_sql('balance', COMMON_SHARES)} AS shares
  FROM {_FIRST} WHERE quarter IS NOT NULL AND statement IN ('income', 'balance') GROUP BY entity, period),
w2 AS (SELECT *, 10000.0 * (CAST(profit AS DOUBLE) / nullif(CAST(shares AS DOUBLE), 0)) AS eps_calc
       FROM wide WHERE has_income = 1),
t AS (SELECT entity, period, total_assets, {', '.join(_trail_sql(n) for n in list(INCOME_LABELS) + ['eps_calc'])}
      FROM w2 WINDOW w AS (PARTITION BY entity ORDER BY period ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT entity, period, eps_4q, revenue_4q, gross_4q, profit_4q, selling_4q, interest_4q, admin_4q, total_assets,
       eps_calc_4q,
       {', '.join(f"CAST({n}_4q AS DOUBLE) / nullif(CAST(revenue_4q AS DOUBLE), 0) AS {n}_margin"
                  for n in ('gross', 'selling', 'interest', 'admin'))}
FROM t
"""

_BALANCE_WIDE = f"""
SELECT entity, period, {', '.join(f"{_pick_sql('balance', lab)} AS c{i}" for i, lab in enumerate(ASSET_COMPONENTS))},
       {_pick_sql('balance', TOTAL_ASSETS)} AS total
FROM {_FIRST} WHERE statement = 'balance' AND quarter IS NOT NULL GROUP BY entity, period
"""

_ASSET_ROWS = f"""
WITH wide AS ({_BALANCE_WIDE})
{' UNION ALL '.join(f"SELECT entity, period, {i + 1} AS position, '{lab}' AS component, c{i} AS amount FROM wide"
                    for i, lab in enumerate(ASSET_COMPONENTS))}
UNION ALL SELECT entity, period, {len(ASSET_COMPONENTS) + 1}, 'Other',
       total - {' - '.join(f'coalesce(c{i}, 0)' for i in range(len(ASSET_COMPONENTS)))} FROM wide
"""

ASSET_COMPOSITION_SQL = f"SELECT entity, period, component, CAST(amount AS BIGINT) AS amount FROM ({_ASSET_ROWS})"

ASSET_COMPOSITION_BANDS_SQL = f"""
SELECT entity, period, component, CAST(position AS INTEGER) AS position,
       CAST(coalesce(sum(coalesce(amount, 0)) OVER w, 0) AS BIGINT) AS lower,
       CAST(coalesce(sum(coalesce(amount, 0)) OVER w, 0) + coalesce(amount, 0) AS BIGINT) AS upper
FROM ({_ASSET_ROWS})
WINDOW w AS (PARTITION BY entity, period ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_FUNDING_LABELS = [lab for labs in FUNDING_CLASSES.values() for lab in labs]


def _funding_class_sql(name: str) -> str:
    labs = FUNDING_CLASSES[name]
    cols = [f"f{_FUNDING_LABELS.index(lab)}" for lab in labs]
    v = " + ".join(cols)
    if name in FLOORED_AT_ZERO:
        v = f"CASE WHEN ({v}) < 0 THEN 0 ELSE ({v}) END"
    return f"coalesce({v}, 0)"


FUNDING_COMPOSITION_SQL = f"""
WITH wide AS (
  SELECT entity, period, {', '.join(f"{_pick_sql('balance', lab)} AS f{i}" for i, lab in enumerate(_FUNDING_LABELS))},
         coalesce({_pick_sql('balance', TOTAL_ASSETS)}, 0) AS total
  FROM {_FIRST} WHERE statement = 'balance' AND quarter IS NOT NULL GROUP BY entity, period),
cls AS (SELECT entity, period, total, {', '.join(f"{_funding_class_sql(n)} AS {n}" for n in FUNDING_CLASSES)} FROM wide)
{' UNION ALL '.join(f"SELECT entity, period, '{n}' AS component, CAST({n} AS BIGINT) AS amount FROM cls"
                    for n in FUNDING_CLASSES)}
UNION ALL SELECT entity, period, 'Other', CAST(total - {' - '.join(FUNDING_CLASSES)} AS BIGINT) FROM cls
"""


def cashflow_summary_sql(year: int = 2019) -> str:
    """Reference SQL of :func:`cashflow_summary` for one year."""
    def pick(label: str) -> str:
        quoted = label.replace("'", "''")
        return f"max(CASE WHEN item = '{quoted}' THEN amount END)"

    return f"""
WITH f AS {_FIRST},
annual AS (SELECT entity, period, item, amount FROM f WHERE statement = 'cashflow_annual'),
q AS (SELECT * FROM f WHERE statement = 'cashflow' AND year = {year} AND quarter IS NOT NULL),
ytd AS (SELECT q.entity, p.period, q.item, CAST(sum(q.amount) AS BIGINT) AS amount
        FROM q JOIN (SELECT entity, max(period) AS period FROM q GROUP BY entity) p USING (entity)
        GROUP BY q.entity, p.period, q.item),
l AS (SELECT * FROM annual UNION ALL SELECT * FROM ytd),
wide AS (SELECT entity, period, {', '.join(f'{pick(lab)} AS {n}' for n, lab in CASHFLOW_LABELS.items())},
                {pick(INTEREST_EXPENSE)} AS ie, {pick(INTEREST_PAID)} AS ip
         FROM l GROUP BY entity, period)
SELECT entity, period, depreciation, ie - ip AS interest, operating, investing, financing, dividends, share_proceeds,
       fixed_asset_purchases
FROM wide
"""


CASHFLOW_SUMMARY_SQL = cashflow_summary_sql(2019)

STATEMENT_QUARANTINE_SQL = f"""
WITH t0 AS (SELECT DISTINCT * FROM statement_cells),
t1 AS (SELECT entity, statement, batch, item_pos, {_CLEAN.format('item')} AS item, period, amount_text,
              replace({_CLEAN.format('amount_text')}, ',', '') AS digits FROM t0)
SELECT entity, statement, batch, item_pos, item, period, amount_text,
       'amount does not parse as a whole number' AS reason
FROM t1
WHERE digits <> '' AND (NOT regexp_full_match(digits, '-?[0-9]+') OR TRY_CAST(digits AS BIGINT) IS NULL)
"""

ENTITY_MARGIN_TRENDS_SQL = f"""
WITH m AS ({INCOME_METRICS_SQL}),
x AS (SELECT entity, period,
             {", ".join(f"{c}, {c} - lag({c}, 4) OVER (PARTITION BY entity ORDER BY period) AS {c}_change"
                        for c in MARGINS)},
             row_number() OVER (PARTITION BY entity ORDER BY period DESC) AS rn
      FROM m)
SELECT entity, period, {", ".join(f"{c}, {c}_change" for c in MARGINS)} FROM x WHERE rn = 1
"""


CASHFLOW_COVERAGE_SQL = f"""
SELECT *, operating / nullif(abs(interest_paid) + abs(dividends), 0) AS coverage
FROM (SELECT entity, CAST(period AS INTEGER) AS year,
             {_pick_sql('cashflow_annual', CASHFLOW_LABELS['operating'])} AS operating,
             {_pick_sql('cashflow_annual', INTEREST_PAID)} AS interest_paid,
             {_pick_sql('cashflow_annual', CASHFLOW_LABELS['dividends'])} AS dividends
      FROM {_FIRST} WHERE statement = 'cashflow_annual' AND regexp_full_match(period, '[0-9]{{4}}') GROUP BY entity, period)
"""

ENTITY_SCREENING_SQL = f"""
WITH m AS (SELECT *, lag(revenue_4q, 4) OVER (PARTITION BY entity ORDER BY period) AS earlier FROM ({INCOME_METRICS_SQL})),
l AS (SELECT entity, period, sum(amount) AS loans FROM ({FUNDING_COMPOSITION_SQL})
      WHERE component IN ('short_loans', 'long_loans') GROUP BY entity, period),
t AS (SELECT m.*, l.loans FROM m LEFT JOIN l USING (entity, period)
      WHERE period = (SELECT max(period) FROM m o WHERE o.entity = m.entity)),
v AS (SELECT entity, 'revenue_growth' AS measure, period, revenue_4q / nullif(earlier, 0) - 1 AS value FROM t
      UNION ALL SELECT entity, 'net_margin', period, profit_4q / nullif(revenue_4q, 0) FROM t
      UNION ALL SELECT entity, 'return_on_assets', period, profit_4q / nullif(total_assets, 0) FROM t
      UNION ALL SELECT entity, 'debt_share', period, loans / nullif(total_assets, 0) FROM t)
SELECT entity, measure, period, CAST(value AS DOUBLE) AS value, CASE WHEN value IS NOT NULL THEN CAST(1 + (
       SELECT count(*) FROM v o WHERE o.measure = v.measure AND o.value > v.value) AS INTEGER) END AS rank
FROM v
"""
