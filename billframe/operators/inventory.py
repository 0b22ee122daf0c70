"""Stock derived from document lines: purchases move stock in, sales move it out.

There is no stock table.  A line's item key is ``id:<item_id>`` when it names
a catalogue item, else ``name:<stripped lower-case name>``; the two kinds of
key never merge.  Valuation uses the all-time average purchase cost without
VAT.  Every per-key figure is an algebraic aggregate (sum, max, max_by), so
Spark combines partial results per task before the shuffle and a hot item
key does not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billframe.functions.dates import iso_date, month_start
from billframe.functions.money import QTY_SUM, as_double
from billframe.functions.text import strip_ws, text_contains
from billframe.operators.ordering import top_k


def item_key():
    by_name = F.concat(F.lit("name:"), F.lower(strip_ws("item_name")))
    return F.when(F.col("item_id").isNotNull(), F.concat(F.lit("id:"), F.col("item_id").cast("string"))).otherwise(by_name)


def stock_movements(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of stored documents as dated movements under an item key."""
    h = headers.select("side", F.col("id").alias("doc_id"), iso_date("doc_date").alias("movement_date"))
    return lines.join(h, ["side", "doc_id"]).select(
        "side",
        F.col("id").alias("line_id"),
        "doc_id",
        F.when(F.col("side") == "purchase", F.lit("in")).otherwise(F.lit("out")).alias("movement"),
        item_key().alias("item_key"),
        "movement_date",
        "item_name",
        "unit",
        "quantity",
        "price",
    )


def stock_valuation(movements: DataFrame) -> DataFrame:
    """Per item key: purchased, sold, available, average cost, value, last dates, label.

    The label (name and unit) comes from the latest sale, else the latest
    purchase, latest meaning greatest date (null lowest) then greatest line id.
    """
    is_in = F.col("movement") == "in"
    is_out = F.col("movement") == "out"
    recency = F.struct(is_out.alias("o"), F.col("movement_date").alias("d"), F.col("line_id").alias("l"))
    agg = movements.groupBy("item_key").agg(
        F.coalesce(F.sum(F.when(is_in, F.col("quantity"))), F.lit(0)).cast(QTY_SUM).alias("purchased"),
        F.coalesce(F.sum(F.when(is_out, F.col("quantity"))), F.lit(0)).cast(QTY_SUM).alias("sold"),
        F.sum(F.when(is_in, F.col("quantity") * F.col("price"))).alias("in_value"),
        F.max(F.when(is_in, F.col("movement_date"))).alias("last_purchase"),
        F.max(F.when(is_out, F.col("movement_date"))).alias("last_sale"),
        F.max_by(F.struct("item_name", "unit"), recency).alias("label"),
    )
    avg_cost = F.when(F.col("purchased") > 0, as_double("in_value") / as_double("purchased")).otherwise(F.lit(0.0))
    return (
        agg.withColumn("available", (F.col("purchased") - F.col("sold")).cast(QTY_SUM))
        .withColumn("avg_cost", avg_cost)
        .select(
            "item_key",
            F.col("label.item_name").alias("name"),
            F.col("label.unit").alias("unit"),
            "purchased",
            "sold",
            "available",
            "avg_cost",
            (as_double("available") * F.col("avg_cost")).alias("value"),
            "last_purchase",
            "last_sale",
        )
    )


def stock_totals(valuation: DataFrame, q: str) -> DataFrame:
    """Number of keys, available quantity and value of keys whose name contains ``q``."""
    kept = valuation if not q.strip() else valuation.filter(text_contains("name", q))
    return kept.agg(
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum("available"), F.lit(0)).cast(QTY_SUM).alias("total_available"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"),
    )


def stock_alerts(valuation: DataFrame, threshold: float = 5, k: int = 5) -> DataFrame:
    """The ``k`` keys with the lowest available quantity at or below ``threshold``."""
    low = valuation.filter(F.col("available") <= F.lit(threshold))
    severity = F.when(F.col("available") < 0, F.lit("danger")).when(F.col("available") <= 2, F.lit("warning"))
    return top_k(low, [F.col("available").asc(), F.col("item_key").asc()], k).select(
        "rank", "item_key", "name", "unit", "available", severity.alias("severity")
    )


def stock_by_month(movements: DataFrame) -> DataFrame:
    """Quantity in and out per item key and calendar month of dated movements."""
    is_in = F.col("movement") == "in"
    out = (
        movements.filter(F.col("movement_date").isNotNull())
        .groupBy("item_key", month_start(F.col("movement_date")).alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(is_in, F.col("quantity"))), F.lit(0)).cast(QTY_SUM).alias("qty_in"),
            F.coalesce(F.sum(F.when(~is_in, F.col("quantity"))), F.lit(0)).cast(QTY_SUM).alias("qty_out"),
        )
    )
    return out.withColumn("net", (F.col("qty_in") - F.col("qty_out")).cast(QTY_SUM))


def stock_levels(movements: DataFrame) -> DataFrame:
    """Purchased, sold and available per item key."""
    is_in = F.col("movement") == "in"
    out = movements.groupBy("item_key").agg(
        F.coalesce(F.sum(F.when(is_in, F.col("quantity"))), F.lit(0)).cast(QTY_SUM).alias("purchased"),
        F.coalesce(F.sum(F.when(~is_in, F.col("quantity"))), F.lit(0)).cast(QTY_SUM).alias("sold"),
    )
    return out.withColumn("available", (F.col("purchased") - F.col("sold")).cast(QTY_SUM))


MOVEMENTS_CTE = """
movements AS (
  SELECT l.side, l.id AS line_id, l.doc_id,
         CASE WHEN l.side = 'purchase' THEN 'in' ELSE 'out' END AS movement,
         CASE WHEN l.item_id IS NOT NULL THEN 'id:' || CAST(l.item_id AS VARCHAR)
              ELSE 'name:' || lower(regexp_replace(l.item_name, '^\\s+|\\s+$', '', 'g')) END AS item_key,
         CASE WHEN regexp_full_match(trim(h.doc_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(h.doc_date) AS DATE) END
           AS movement_date,
         l.item_name, l.unit, l.quantity, l.price
  FROM bill_lines l JOIN bill_headers h ON h.side = l.side AND h.id = l.doc_id
)
"""

VALUATION_CTE = (
    MOVEMENTS_CTE.rstrip()
    + """,
labels AS (
  SELECT item_key, item_name AS name, unit FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY item_key
      ORDER BY (movement = 'out') DESC, movement_date DESC NULLS LAST, line_id DESC) AS rn
    FROM movements) WHERE rn = 1
),
sums AS (
  SELECT item_key,
         COALESCE(SUM(CASE WHEN movement = 'in' THEN quantity END), 0)::DECIMAL(28,2) AS purchased,
         COALESCE(SUM(CASE WHEN movement = 'out' THEN quantity END), 0)::DECIMAL(28,2) AS sold,
         SUM(CASE WHEN movement = 'in' THEN quantity * price END) AS in_value,
         MAX(CASE WHEN movement = 'in' THEN movement_date END) AS last_purchase,
         MAX(CASE WHEN movement = 'out' THEN movement_date END) AS last_sale
  FROM movements GROUP BY item_key
),
valuation AS (
  SELECT s.item_key, l.name, l.unit, s.purchased, s.sold, (s.purchased - s.sold)::DECIMAL(28,2) AS available,
         CASE WHEN s.purchased > 0 THEN CAST(s.in_value AS DOUBLE) / CAST(s.purchased AS DOUBLE) ELSE 0.0 END AS avg_cost,
         s.last_purchase, s.last_sale
  FROM sums s JOIN labels l USING (item_key)
)
"""
)

STOCK_MOVEMENTS_SQL = (
    "WITH " + MOVEMENTS_CTE + "SELECT side, line_id, doc_id, movement, item_key, movement_date, item_name, unit, quantity, price FROM movements"
)

STOCK_VALUATION_SQL = (
    "WITH "
    + VALUATION_CTE
    + """SELECT item_key, name, unit, purchased, sold, available, avg_cost,
       CAST(available AS DOUBLE) * avg_cost AS value, last_purchase, last_sale FROM valuation"""
)

STOCK_TOTALS_SQL = (
    "WITH "
    + VALUATION_CTE
    + """SELECT COUNT(*) AS keys, COALESCE(SUM(available), 0)::DECIMAL(28,2) AS total_available,
       COALESCE(SUM(CAST(available AS DOUBLE) * avg_cost), 0.0) AS total_value
FROM valuation WHERE contains(lower(name), 'bolt')"""
)

STOCK_ALERTS_SQL = (
    "WITH "
    + VALUATION_CTE
    + """SELECT CAST(ROW_NUMBER() OVER (ORDER BY available, item_key) AS INTEGER) AS rank, item_key, name, unit, available,
       CASE WHEN available < 0 THEN 'danger' WHEN available <= 2 THEN 'warning' END AS severity
FROM valuation WHERE available <= 5 ORDER BY available, item_key LIMIT 5"""
)

STOCK_BY_MONTH_SQL = (
    "WITH "
    + MOVEMENTS_CTE
    + """SELECT item_key, date_trunc('month', movement_date)::DATE AS month,
       COALESCE(SUM(CASE WHEN movement = 'in' THEN quantity END), 0)::DECIMAL(28,2) AS qty_in,
       COALESCE(SUM(CASE WHEN movement = 'out' THEN quantity END), 0)::DECIMAL(28,2) AS qty_out,
       (COALESCE(SUM(CASE WHEN movement = 'in' THEN quantity END), 0)
        - COALESCE(SUM(CASE WHEN movement = 'out' THEN quantity END), 0))::DECIMAL(28,2) AS net
FROM movements WHERE movement_date IS NOT NULL GROUP BY 1, 2"""
)

STOCK_LEVELS_SQL = (
    "WITH "
    + VALUATION_CTE
    + "SELECT item_key, purchased, sold, available FROM valuation"
)
