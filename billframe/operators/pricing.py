"""Document pricing: line amounts, document totals, nested detail, VAT rate.

A line is priced exactly: net = quantity x price, VAT = net x percent / 100,
line total = net + VAT.  Nothing is rounded and no discount exists.  Lines are
summed per ``(side, doc_id)`` before they meet their headers, so the join sees
one row per document and both inputs are hash-partitioned on the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billframe.functions.dates import iso_date
from billframe.functions.money import MONEY, zero_money, as_double, money_sum

# quantity decimal(12,2) x price decimal(14,2) x vat decimal(5,2) x 0.01 fits
# decimal(36,8) exactly; results are cast to decimal(28,8).
def one_percent():
    return F.lit(0.01).cast("decimal(2,2)")


def line_net(quantity: str = "quantity", price: str = "price"):
    return (F.col(quantity) * F.col(price)).cast(MONEY)


def line_vat(quantity: str = "quantity", price: str = "price", vat_pct: str = "vat_pct"):
    return (F.col(quantity) * F.col(price) * F.col(vat_pct) * one_percent()).cast(MONEY)


def price_lines(lines: DataFrame) -> DataFrame:
    """Add ``net``, ``vat`` and ``line_total`` to every line."""
    return (
        lines.withColumn("net", line_net())
        .withColumn("vat", line_vat())
        .withColumn("line_total", (F.col("net") + F.col("vat")).cast(MONEY))
    )


def line_sums(lines: DataFrame) -> DataFrame:
    """Per ``(side, doc_id)``: line count, subtotal, VAT total and total."""
    priced = price_lines(lines.select("side", "doc_id", "quantity", "price", "vat_pct"))
    return (
        priced.groupBy("side", "doc_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            money_sum(F.col("net")).alias("subtotal"),
            money_sum(F.col("vat")).alias("vat_total"),
        )
        .withColumn("total", (F.col("subtotal") + F.col("vat_total")).cast(MONEY))
    )


def doc_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every header row with ``line_count``, ``subtotal``, ``vat_total`` and ``total``.

    A document without lines gets zeros; lines whose header is missing are
    ignored.
    """
    sums = line_sums(lines).withColumnRenamed("doc_id", "id")
    return (
        headers.join(sums, ["side", "id"], "left")
        .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint"))
        .withColumn("subtotal", F.coalesce("subtotal", zero_money()))
        .withColumn("vat_total", F.coalesce("vat_total", zero_money()))
        .withColumn("total", F.coalesce("total", zero_money()))
    )


def effective_vat_rate(docs: DataFrame) -> DataFrame:
    """Add ``rate`` = VAT total / subtotal x 100 when the subtotal is positive, else 0."""
    rate = F.when(
        F.col("subtotal") > 0, as_double("vat_total") / as_double("subtotal") * F.lit(100.0)
    ).otherwise(F.lit(0.0))
    return docs.withColumn("rate", rate)


def doc_detail(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each document with its totals and its lines nested in line-id order.

    Lines are numbered from 1 within their document by a window partitioned
    on ``(side, doc_id)`` and gathered with ``collect_list``; a document's
    line list is bounded by what one document holds.  ``array_sort`` on a
    struct led by the line id fixes the order whatever the shuffle delivered.
    """
    priced = price_lines(lines)
    nested = priced.groupBy("side", F.col("doc_id").alias("id")).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("id").alias("line_id"),
                    "item_id",
                    "item_name",
                    "quantity",
                    "unit",
                    "price",
                    "vat_pct",
                    "line_total",
                )
            )
        ).alias("sorted_lines"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum(F.col("net")).alias("subtotal"),
        money_sum(F.col("vat")).alias("vat_total"),
    )
    numbered = F.transform(
        "sorted_lines",
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            x["item_id"].alias("item_id"),
            x["item_name"].alias("item_name"),
            x["quantity"].alias("quantity"),
            x["unit"].alias("unit"),
            x["price"].alias("price"),
            x["vat_pct"].alias("vat_pct"),
            x["line_total"].alias("line_total"),
        ),
    )
    empty = F.array().cast(
        "array<struct<line_no:int,item_id:bigint,item_name:string,quantity:decimal(12,2),unit:string,"
        "price:decimal(14,2),vat_pct:decimal(5,2),line_total:decimal(28,8)>>"
    )
    return (
        headers.select("side", "id", "doc_number", iso_date("doc_date").alias("doc_date"), "party_name")
        .join(nested, ["side", "id"], "left")
        .select(
            "side",
            "id",
            "doc_number",
            "doc_date",
            "party_name",
            F.coalesce("subtotal", zero_money()).alias("subtotal"),
            F.coalesce("vat_total", zero_money()).alias("vat_total"),
            F.coalesce(F.col("subtotal") + F.col("vat_total"), zero_money()).cast(MONEY).alias("total"),
            F.coalesce(numbered, empty).alias("lines"),
        )
    )


PRICE_LINES_SQL = """
SELECT side, id, doc_id,
       CAST(quantity * price AS DECIMAL(28,8)) AS net,
       CAST(quantity * price * vat_pct * 0.01 AS DECIMAL(28,8)) AS vat,
       CAST(quantity * price + quantity * price * vat_pct * 0.01 AS DECIMAL(28,8)) AS line_total
FROM bill_lines
"""

LINE_SUMS_CTE = """
line_sums AS (
  SELECT side, doc_id, COUNT(*) AS line_count,
         CAST(SUM(quantity * price) AS DECIMAL(28,8)) AS subtotal,
         CAST(SUM(quantity * price * vat_pct * 0.01) AS DECIMAL(28,8)) AS vat_total
  FROM bill_lines GROUP BY side, doc_id
),
doc_totals AS (
  SELECT h.*, COALESCE(s.line_count, 0) AS line_count,
         COALESCE(s.subtotal, 0)::DECIMAL(28,8) AS subtotal,
         COALESCE(s.vat_total, 0)::DECIMAL(28,8) AS vat_total,
         (COALESCE(s.subtotal, 0) + COALESCE(s.vat_total, 0))::DECIMAL(28,8) AS total
  FROM bill_headers h LEFT JOIN line_sums s ON s.side = h.side AND s.doc_id = h.id
)
"""

DOC_TOTALS_SQL = (
    "WITH "
    + LINE_SUMS_CTE
    + "SELECT side, id, line_count::BIGINT AS line_count, subtotal, vat_total, total FROM doc_totals"
)

EFFECTIVE_VAT_RATE_SQL = (
    "WITH "
    + LINE_SUMS_CTE
    + """SELECT side, id,
       CASE WHEN subtotal > 0 THEN CAST(vat_total AS DOUBLE) / CAST(subtotal AS DOUBLE) * 100.0 ELSE 0.0 END AS rate
FROM doc_totals"""
)

DOC_DETAIL_SQL = (
    "WITH "
    + LINE_SUMS_CTE.rstrip()
    + """,
numbered AS (
  SELECT side, doc_id, id,
         {'line_no': CAST(ROW_NUMBER() OVER (PARTITION BY side, doc_id ORDER BY id) AS INTEGER), 'item_id': item_id,
          'item_name': item_name, 'quantity': quantity, 'unit': unit, 'price': price, 'vat_pct': vat_pct,
          'line_total': CAST(quantity * price + quantity * price * vat_pct * 0.01 AS DECIMAL(28,8))} AS line
  FROM bill_lines
),
nested AS (SELECT side, doc_id, list(line ORDER BY id) AS lines FROM numbered GROUP BY side, doc_id)
SELECT d.side, d.id, d.doc_number,
       CASE WHEN regexp_full_match(trim(d.doc_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(d.doc_date) AS DATE) END AS doc_date,
       d.party_name, d.subtotal, d.vat_total, d.total, COALESCE(n.lines, []) AS lines
FROM doc_totals d LEFT JOIN nested n ON n.side = d.side AND n.doc_id = d.id"""
)
