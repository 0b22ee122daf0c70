"""Keys and reference data: default currency, currency merge, numbers and ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billframe.functions import sqltext as q
from billframe.functions.numbers import parse_integer
from billframe.functions.text import blank_to_null, strip_ws
from billframe.operators.chosen import narrowed
from billframe.operators.ordering import positions
from billframe.schemas import CONTACT_FIELDS

# Preferred fiat codes for the default currency, in order.
DEFAULT_CURRENCY_ORDER = ("TRY", "USD", "EUR")
FALLBACK_CURRENCY = "USD"


def default_currency(currencies: DataFrame) -> DataFrame:
    """One row, ``code``: the currency used when an input names none.

    Among non-crypto codes the first of TRY, USD, EUR, then the others
    alphabetically; without non-crypto codes the smallest code; with no
    usable code at all, USD.
    """
    code = strip_ws("code")
    rank = F.lit(len(DEFAULT_CURRENCY_ORDER))
    for i, c in reversed(list(enumerate(DEFAULT_CURRENCY_ORDER))):
        rank = F.when(code == c, F.lit(i)).otherwise(rank)
    crypto = F.coalesce(F.col("is_crypto"), F.lit(False))
    order = F.struct(crypto.alias("c"), F.when(crypto, F.lit(0)).otherwise(rank).alias("r"), code.alias("k"))
    picked = currencies.filter(code != "").agg(F.min_by(code, order).alias("code"))
    return picked.select(F.coalesce("code", F.lit(FALLBACK_CURRENCY)).alias("code"))


DEFAULT_CURRENCY_SQL = """
SELECT COALESCE((
  SELECT trim(code) FROM currency_list WHERE trim(code) <> ''
  ORDER BY COALESCE(is_crypto, FALSE),
           CASE WHEN COALESCE(is_crypto, FALSE) THEN 0
                WHEN trim(code) = 'TRY' THEN 0 WHEN trim(code) = 'USD' THEN 1 WHEN trim(code) = 'EUR' THEN 2 ELSE 3 END,
           trim(code) COLLATE "binary"
  LIMIT 1), 'USD') AS code
"""


# Currency merge ------------------------------------------------------------------

# Standard currencies seeded before any typed code: (code, name, is_crypto).
SEED_CURRENCIES = (
    ("USD", "US Dollar", False),
    ("EUR", "Euro", False),
    ("TRY", "Turkish Lira", False),
    ("AED", "UAE Dirham", False),
    ("BTC", "Bitcoin", True),
    ("ETH", "Ethereum", True),
)


def typed_currency_codes(*inputs: DataFrame) -> DataFrame:
    """Distinct stripped, upper-cased, non-blank ``currency_code`` values of the inputs."""
    codes = None
    for df in inputs:
        c = df.select(F.upper(blank_to_null("currency_code")).alias("code"))
        codes = c if codes is None else codes.unionByName(c)
    return codes.filter(F.col("code").isNotNull()).distinct()


def merge_currencies(currencies: DataFrame, typed_codes: DataFrame) -> DataFrame:
    """The currency list after inserting seeds and typed codes that are absent.

    A stored code (compared upper-cased) keeps its row.  Among new rows a seed
    wins over a typed code.  New ids follow the largest stored id in code
    order; the set of new codes is bounded by the currency vocabulary, so one
    small ordered window numbers them.
    """
    spark = currencies.sparkSession
    seeds = spark.createDataFrame(
        [(c, n, k, 0) for c, n, k in SEED_CURRENCIES], "code string, name string, is_crypto boolean, priority int"
    )
    typed = typed_codes.select(
        "code", F.col("code").alias("name"), F.lit(False).alias("is_crypto"), F.lit(1).alias("priority")
    )
    candidates = (
        seeds.unionByName(typed)
        .groupBy("code")
        .agg(F.min_by(F.struct("name", "is_crypto"), F.col("priority")).alias("row"))
        .select("code", "row.name", "row.is_crypto")
    )
    stored_codes = currencies.select(F.upper(F.col("code")).alias("code")).distinct()
    new = candidates.join(stored_codes, "code", "left_anti")
    high_id = currencies.agg(F.coalesce(F.max("id"), F.lit(0)).alias("high")).first()["high"]
    numbered = new.withColumn("n", F.row_number().over(Window.orderBy("code")))
    inserted = numbered.select(
        (F.lit(high_id) + F.col("n")).cast("bigint").alias("id"), "code", "name", "is_crypto", F.lit(True).alias("inserted")
    )
    kept = currencies.select("id", "code", "name", "is_crypto", F.lit(False).alias("inserted"))
    return kept.unionByName(inserted)


# Numbers -------------------------------------------------------------------------

# Number prefixes by kind and side.
NUMBER_PREFIX = {
    ("item", None): "ITM",
    ("party", "sale"): "CUS",
    ("party", "purchase"): "VEN",
    ("doc", "sale"): "INV",
    ("doc", "purchase"): "PUR",
    ("expense", None): "EXP",
}
MAX_ATTEMPTS = 10
HEX_DIGITS = 8
#: So many values of ``seq`` have room for 16 attempts each among numbers of 8 digits.
SEQ_SPAN = 1 << 28


def prefix_col(kind: str, side: Column) -> Column:
    if (kind, None) in NUMBER_PREFIX:
        return F.lit(NUMBER_PREFIX[(kind, None)])
    return F.when(side == "sale", F.lit(NUMBER_PREFIX[(kind, "sale")])).otherwise(F.lit(NUMBER_PREFIX[(kind, "purchase")]))


def scrambled(value: Column, key: str) -> Column:
    """A 32-bit number that ``key`` alone gives for each 32-bit ``value``; different values never give the same.

    A Feistel network: each round mixes one half into the other, which can be
    undone whatever the mixing function is.
    """
    left, right = F.shiftright(value, 16).bitwiseAND(0xFFFF), value.bitwiseAND(0xFFFF)
    for step in range(4):
        left, right = right, left.bitwiseXOR(F.xxhash64(F.lit(f"{key}|{step}"), right).bitwiseAND(0xFFFF))
    return F.shiftleft(left, 16).bitwiseOR(right)


def candidate_number(attempt: int, key: str = "", place: str = "seq", lowest: int = 0) -> Column:
    """A prefixed 8-hex-digit number; rows of a prefix never share one, whatever their places and attempts."""
    value = F.col(place) - F.lit(lowest) + F.lit(attempt * SEQ_SPAN)
    return F.concat(F.col("prefix"), F.lit("-"), F.lpad(F.hex(scrambled(value.cast("bigint"), key)), HEX_DIGITS, "0"))


class NumberCollisionError(RuntimeError):
    """Raised when a row still collides after the last attempt."""


def assign_numbers(
    requests: DataFrame, taken: DataFrame, max_attempts: int = MAX_ATTEMPTS, salt: str = ""
) -> DataFrame:
    """Fresh numbers for ``requests`` (``kind, seq, side, prefix``), unique against ``taken``.

    ``taken`` holds every number already in use (column ``number``).  A keyed
    permutation of ``seq`` gives the digits, so new numbers can't collide with
    each other, and only those that are taken need another attempt.  The key
    follows the count of taken numbers, so a later batch with the same ``seq``
    draws others.  A row still without a number after ``max_attempts`` fails the job.
    """
    from billframe.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(requests.sparkSession)
    pending = requests.select("kind", "seq", "side", "prefix")
    low, high = pending.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return pending.withColumn("number", F.lit("")).select("kind", "seq", "side", "number")
    if high - low >= SEQ_SPAN:
        # Far apart: places take the part of seq.
        pending = positions(pending, ["prefix"], "seq", name="_place").checkpoint()
        if not pending.filter(F.col("_place") >= SEQ_SPAN).isEmpty():
            raise NumberCollisionError(f"more than {SEQ_SPAN} new numbers of a kind at once")
        low, place = 0, "_place"
    else:
        place = "seq"
    used = taken.select("number").filter(F.col("number").isNotNull())
    key = f"{salt}|{used.distinct().count()}"
    won_all = None
    for attempt in range(max_attempts):
        drawn = pending.withColumn("number", candidate_number(attempt, key, place, low))
        held = narrowed(used, drawn.select("number")).distinct().withColumn("_taken", F.lit(True))
        drawn = drawn.join(held, "number", "left").checkpoint()
        won = drawn.filter(F.col("_taken").isNull()).select("kind", "seq", "side", "number")
        won_all = won if won_all is None else won_all.unionByName(won)
        pending = drawn.filter("_taken").drop("number", "_taken")
        if pending.isEmpty():
            return won_all
    raise NumberCollisionError(f"{pending.count()} rows still collide after {max_attempts} attempts")


def number_requests(rows: DataFrame, kind: str) -> DataFrame:
    """``kind, seq, side, prefix`` rows for numbers of one kind."""
    side = F.lit(None).cast("string") if (kind, None) in NUMBER_PREFIX else F.col("side")
    return rows.select(F.lit(kind).alias("kind"), "seq", side.alias("side"), prefix_col(kind, side).alias("prefix"))


def stored_numbers(items: DataFrame, parties: DataFrame, headers: DataFrame) -> DataFrame:
    """Every number in use in the catalogue, the party table and the documents."""
    return (
        items.select(F.col("item_number").alias("number"))
        .unionByName(parties.select(F.col("party_number").alias("number")))
        .unionByName(headers.select(F.col("doc_number").alias("number")))
    )


def resolve_doc_numbers(forms: DataFrame, headers: DataFrame, salt: str = "", kept_only: bool = False) -> DataFrame:
    """Whether each create or edit keeps its requested number, and the number it gets.

    A requested number is kept when no stored document of the side holds it
    (an edit's own target aside) and no form of the side with a lower ``seq``
    requests it.  With ``kept_only``, earlier requests that a stored document
    turned down don't stand in the way.  Otherwise the form gets a new number
    unique within the side.
    """
    rows = forms.select("seq", "side", "action", "doc_id", blank_to_null("doc_number").alias("requested"))
    numbered = headers.select("side", F.col("doc_number").alias("requested"), "id")
    holders = narrowed(numbered, rows.select("side", "requested")).groupBy("side", "requested").agg(
        F.min("id").alias("_hmin"), F.max("id").alias("_hmax")
    )
    own = (F.col("action") == "edit") & (F.col("_hmin") == F.col("doc_id")) & (F.col("_hmax") == F.col("doc_id"))
    held_by_other = F.col("_hmin").isNotNull() & ~F.coalesce(own, F.lit(False))
    held = rows.join(holders, ["side", "requested"], "left").withColumn("_held", held_by_other)
    firsts = (
        held.filter(F.col("requested").isNotNull() & ~(F.col("_held") & F.lit(kept_only)))
        .groupBy("side", "requested")
        .agg(F.min("seq").alias("_first"))
    )
    j = held.join(firsts, ["side", "requested"], "left")
    kept = F.col("requested").isNotNull() & ~F.col("_held") & (F.col("_first") == F.col("seq"))
    decided = j.withColumn("kept", F.coalesce(kept, F.lit(False))).select("seq", "side", "requested", "kept")
    decided = decided.checkpoint()
    taken = headers.select(F.col("doc_number").alias("number")).unionByName(
        decided.filter("kept").select(F.col("requested").alias("number"))
    )
    fresh = assign_numbers(number_requests(decided.filter(~F.col("kept")), "doc"), taken, salt=salt)
    return decided.join(fresh.select("seq", F.col("number").alias("_new")), "seq", "left").select(
        "seq", "side", "requested", "kept", F.when(F.col("kept"), F.col("requested")).otherwise(F.col("_new")).alias("doc_number")
    )


def high_water(df: DataFrame, part_cols: list[str]) -> DataFrame:
    """Largest stored id per key (0 when none)."""
    return df.groupBy(*part_cols).agg(F.coalesce(F.max("id"), F.lit(0)).alias("_high"))


def assign_ids(rows: DataFrame, stored: DataFrame, part_cols: list[str] | None = None, order_col: str = "seq") -> DataFrame:
    """Add ``id`` = largest stored id of the key plus the row's rank by ``order_col``.

    Ranks come from the chunked ranking, so a side with most of the rows is
    still numbered by many tasks.
    """
    part_cols = part_cols if part_cols is not None else ["side"]
    ranked = positions(rows, part_cols, order_col, name="_rank")
    if part_cols:
        ranked = ranked.join(high_water(stored, part_cols), part_cols, "left")
    else:
        ranked = ranked.withColumn("_high", F.lit(stored.agg(F.max("id")).first()[0] or 0))
    return ranked.withColumn("id", (F.coalesce(F.col("_high"), F.lit(0)) + F.col("_rank")).cast("bigint")).drop(
        "_rank", "_high"
    )


def snapshot_party(forms: DataFrame, parties: DataFrame) -> DataFrame:
    """Party name and contact fields of each form, entered values winning over the record."""
    master = parties.dropDuplicates(["side", "id"]).select(
        "side", F.col("id").alias("party_id"), *[F.col(c).alias("m_" + c) for c in ("party_name", *CONTACT_FIELDS)]
    )
    rows = forms.withColumn("party_id", parse_integer("party_id"))
    j = rows.join(master, ["side", "party_id"], "left")
    return j.select(
        "seq",
        "side",
        "party_id",
        *[
            F.coalesce(blank_to_null(c), blank_to_null("m_" + c)).alias(c)
            for c in ("party_name", *CONTACT_FIELDS)
        ],
    )


# Reference SQL --------------------------------------------------------------------

ASSIGN_IDS_SQL = f"""
SELECT seq, side, (COALESCE((SELECT MAX(h.id) FROM bill_headers h WHERE h.side = c.side), 0)
                   + ROW_NUMBER() OVER (PARTITION BY side ORDER BY seq))::BIGINT AS id
FROM (SELECT DISTINCT ON (seq) seq, side FROM doc_submissions
      WHERE action = 'create' AND {q.valid_date('doc_date')} IS NOT NULL) c
"""

_SNAP_FIELDS = ("party_name", *CONTACT_FIELDS)

SNAPSHOT_PARTY_SQL = (
    "SELECT f.seq, f.side, f.pid AS party_id, "
    + ", ".join(f"COALESCE({q.blank_null('f.' + c)}, {q.blank_null('p.' + c)}) AS {c}" for c in _SNAP_FIELDS)
    + f"""
FROM (SELECT DISTINCT ON (seq) *, {q.integer('party_id')} AS pid FROM doc_submissions WHERE action IN ('create', 'edit')) f
LEFT JOIN (SELECT DISTINCT ON (side, id) * FROM party_master) p ON p.side = f.side AND p.id = f.pid
"""
)

MERGE_CURRENCIES_SQL = f"""
WITH typed AS (
  SELECT DISTINCT upper({q.blank_null('currency_code')}) AS code FROM (
    SELECT currency_code FROM doc_submissions UNION ALL SELECT currency_code FROM payment_requests)
  WHERE {q.blank_null('currency_code')} IS NOT NULL
),
seeds AS (
  SELECT * FROM (VALUES ('USD', 'US Dollar', FALSE), ('EUR', 'Euro', FALSE), ('TRY', 'Turkish Lira', FALSE),
                        ('AED', 'UAE Dirham', FALSE), ('BTC', 'Bitcoin', TRUE), ('ETH', 'Ethereum', TRUE)) s(code, name, is_crypto)
),
candidates AS (
  SELECT code, name, is_crypto FROM seeds
  UNION ALL
  SELECT code, code, FALSE FROM typed WHERE code NOT IN (SELECT code FROM seeds)
),
new AS (SELECT * FROM candidates WHERE code NOT IN (SELECT upper(code) FROM currency_list))
SELECT id, code, name, is_crypto, FALSE AS inserted FROM currency_list
UNION ALL
SELECT ((SELECT COALESCE(MAX(id), 0) FROM currency_list) + ROW_NUMBER() OVER (ORDER BY code COLLATE "binary"))::BIGINT,
       code, name, is_crypto, TRUE FROM new
"""

RESOLVED_KEPT_SQL = f"""
WITH forms AS (
  SELECT DISTINCT ON (seq) seq, side, action, doc_id, {q.blank_null('doc_number')} AS requested
  FROM doc_submissions WHERE action IN ('create', 'edit'))
SELECT seq, side, requested,
       COALESCE(requested IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM bill_headers h WHERE h.side = f.side AND h.doc_number = f.requested
                         AND NOT (f.action = 'edit' AND h.id IS NOT DISTINCT FROM f.doc_id))
         AND NOT EXISTS (SELECT 1 FROM forms g WHERE g.side = f.side AND g.requested = f.requested AND g.seq < f.seq),
         FALSE) AS kept
FROM forms f
"""
