"""Sale details: orders paired with their lines and enriched with the buyer's profile.

Orders (valid, first arrival per id) and lines (first arrival per line id)
pair when the order ids are equal and their arrival times lie at most 300 s
apart, either side first; this is the live job's join, restated as a batch
interval join. Each pair takes the user profile as known when the later of
the two arrived (an as-of lookup into the user change history). Lines that
miss the 300 s bound, and rows that found no user, have their own repair
jobs. Province reports join order facts to all of their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from ..functions.parsing import decimal_text_double, digits_long
from ..functions.profile import age_band, age_on
from ..operators.intervals import interval_join
from ..operators.ranking import first_per_key
from ..sources.schemas import SCHEMAS
from ..sources.sinks import KeyedTable
from ..sources.storage import materialize, new_run_dir
from ..sources.tables import read_table
from .inputs import first_lines, first_orders, latest_users, order_facts, usable_events
from .profiles import bucketed_users, profile_periods

PAIR_SECONDS = 300

SALE_DETAIL_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "user_gender",
    "user_age", "user_level", "sku_price", "sku_name", "dt", "user_matched", "doc_id",
]
USER_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender", "ingest_time"]
# The profile that a sale detail was written with; a greater one is newer, and null is the least.
PROFILE = ["ingest_time", "login_name", "user_level", "birthday", "gender"]
SALE_TABLE_SCHEMA = """order_detail_id string, order_id string, order_status string, create_time string, user_id string,
    sku_id string, user_gender string, user_age int, user_level string, sku_price double, sku_name string, dt string,
    user_matched boolean, doc_id string, profile struct<ingest_time: timestamp, login_name: string,
    user_level: string, birthday: string, gender: string>"""


# ---------------------------------------------------------------- transforms


def pair_lines(orders: DataFrame, lines: DataFrame, seconds: int | None = PAIR_SECONDS, how: str = "inner") -> DataFrame:
    """Lines with their order: equal order id, arrivals at most ``seconds`` apart (None: any gap)."""
    o = orders.select(
        F.col("id").alias("o_id"), F.col("order_status"), F.col("create_time"), F.col("user_id"),
        F.col("create_date").alias("dt"), F.col("ingest_time").alias("order_ingest_time"),
    )
    line = lines.select(
        F.col("id").alias("order_detail_id"), F.col("order_id"), F.col("sku_id"), F.col("sku_name"),
        F.col("order_price"), F.col("ingest_time").alias("line_ingest_time"),
    )
    return interval_join(line, o, "order_id", "o_id", "line_ingest_time", "order_ingest_time", seconds, how)


def users_as_of(pairs: DataFrame, users: DataFrame, at: Column) -> DataFrame:
    """Add the user row (``u`` struct) with the pair's user_id and the latest ingest_time not after ``at``.

    Each received profile holds until the next one, so a pair meets one row at
    most. Where a buyer holds a large share of all orders, Spark splits that
    partition of the pairs at run time and copies only its users.
    """
    known = profile_periods(users).select(
        F.col("id").alias("u_id"), "until", F.struct("ingest_time", "profile.*").alias("u")
    )
    held = (F.col("u.ingest_time") <= F.col("__at")) & (F.col("until").isNull() | (F.col("__at") < F.col("until")))
    joined = pairs.withColumn("__at", at).join(known, (F.col("user_id") == F.col("u_id")) & held, "left")
    return joined.drop("__at", "u_id", "until")


def users_latest(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user dimension row (``u`` struct): the latest received profile of the pair's user_id."""
    dim = latest_users(users).select(F.col("id").alias("u_id"), F.struct(*PROFILE).alias("u"))
    return pairs.join(dim, F.col("user_id") == F.col("u_id"), "left").drop("u_id")


def user_fields(u: Column, day: Column) -> dict[str, Column]:
    """Profile columns from a found user struct ``u`` (or null): gender, age on ``day``, level, matched.

    With no user the age is 0 and gender and level are null; with a user
    whose birthday is not a real date the age is null.
    """
    matched = u.isNotNull()
    return {
        "user_gender": F.when(matched, u["gender"]),
        "user_age": F.when(matched, age_on(u["birthday"], day.cast("date"))).otherwise(F.lit(0)),
        "user_level": F.when(matched, u["user_level"]),
        "user_matched": matched,
    }


def sale_detail_rows(enriched: DataFrame) -> DataFrame:
    """Shape enriched pairs into the sale-detail table's columns and the ``profile`` they were enriched with."""
    user = user_fields(F.col("u"), F.col("dt"))
    return enriched.select(
        "order_detail_id",
        "order_id",
        "order_status",
        "create_time",
        "user_id",
        "sku_id",
        user["user_gender"].alias("user_gender"),
        user["user_age"].alias("user_age"),
        user["user_level"].alias("user_level"),
        decimal_text_double(F.col("order_price")).alias("sku_price"),
        "sku_name",
        "dt",
        user["user_matched"].alias("user_matched"),
        F.concat_ws(
            ":", F.coalesce("user_id", F.lit("")), F.coalesce("order_id", F.lit("")),
            F.coalesce("order_detail_id", F.lit("")),
        ).alias("doc_id"),
        F.col("u").alias("profile"),
    )


def sale_details(orders: DataFrame, lines: DataFrame, users: DataFrame, day: str | None = None) -> DataFrame:
    """Sale details with the profiles known at the time; with ``day``, only those of orders created then."""
    chosen = first_orders(orders)
    if day is not None:
        chosen = chosen.where(F.col("create_date") == day)
    pairs = pair_lines(chosen, first_lines(lines))
    later = F.greatest(F.col("order_ingest_time"), F.col("line_ingest_time"))
    return sale_detail_rows(users_as_of(pairs, users, later))


def _read3(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "order_info"),
        read_table(spark, root, "order_detail"),
        read_table(spark, root, "user_info"),
    )


def line_units(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of order facts (no time bound) with province_id, create_date and units (plain-digit sku_num, else 0)."""
    o = facts.select(F.col("id").alias("o_id"), "province_id", "create_date")
    line = lines.select(
        F.col("order_id"), F.col("sku_id"), F.coalesce(digits_long(F.col("sku_num")), F.lit(0).cast("long")).alias("units")
    )
    return line.join(o, F.col("order_id") == F.col("o_id"), "inner")


# ---------------------------------------------------------------- jobs over tables


def user_table(path: str) -> KeyedTable:
    """The user dimension: the latest received profile per id."""
    schema = StructType([*SCHEMAS["user_info"].fields, StructField("bucket", LongType())])
    return KeyedTable(path, schema, ["id", "bucket"], ["ingest_time"], ["bucket"])


def sale_table(path: str) -> KeyedTable:
    """The sale-detail table by doc_id, partitioned by dt: of two rows, the one with the newer user profile wins."""
    return KeyedTable(path, StructType.fromDDL(SALE_TABLE_SCHEMA), ["doc_id", "dt"], ["profile"], ["dt"])


def user_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest received profile per user id in a table bucketed by a hash of the id."""
    table = user_table(f"{new_run_dir(spark, 'user_dimension')}/table")
    table.write(bucketed_users(read_table(spark, root, "user_info")))
    return table.read(spark).select(*USER_COLUMNS)


def sale_detail_load(spark: SparkSession, root: str) -> DataFrame:
    """Build the sale-detail table (partitioned by dt, upserted by doc_id) next to the user dimension."""
    orders, lines, users = _read3(spark, root)
    run = new_run_dir(spark, "sale_detail")
    user_table(f"{run}/users").write(bucketed_users(users))
    table = sale_table(f"{run}/table")
    table.write(sale_details(orders, lines, users))
    return table.read(spark).select(*SALE_DETAIL_COLUMNS)


def order_line_interval_join(spark: SparkSession, root: str) -> DataFrame:
    orders = first_orders(read_table(spark, root, "order_info"))
    lines = first_lines(read_table(spark, root, "order_detail"))
    pairs = pair_lines(orders, lines)
    return pairs.select(
        "order_detail_id", "order_id", "order_ingest_time", "line_ingest_time",
        ((F.unix_micros("line_ingest_time") - F.unix_micros("order_ingest_time")).cast("double") / 1e6).alias(
            "gap_seconds"
        ),
    )


def order_line_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders (any non-null id) and lines (first arrival per line id) by order id: matched, order-only, line-only."""
    orders = read_table(spark, root, "order_info").where(F.col("id").isNotNull()).select(F.col("id").alias("o_id")).distinct()
    lines = first_per_key(
        read_table(spark, root, "order_detail").where(F.col("id").isNotNull()), ["id"], ["ingest_time"]
    ).select(F.col("id").alias("order_detail_id"), "order_id")
    # Lines without an order id match nothing; joined, they would all meet in one task.
    named = lines.where(F.col("order_id").isNotNull()).join(orders, F.col("order_id") == F.col("o_id"), "full_outer")
    both = named.unionByName(lines.where(F.col("order_id").isNull()), allowMissingColumns=True)
    return both.select(
        F.coalesce("order_id", "o_id").alias("order_id"),
        "order_detail_id",
        F.when(F.col("order_detail_id").isNull(), F.lit("order_only"))
        .when(F.col("o_id").isNull(), F.lit("line_only"))
        .otherwise(F.lit("matched"))
        .alias("match_state"),
    )


def late_lines(orders: DataFrame, lines: DataFrame, users: DataFrame) -> DataFrame:
    """Sale details, with the latest profiles, of lines that arrived more than 300 s apart from their order."""
    pairs = pair_lines(first_orders(orders), first_lines(lines), seconds=None)
    gap = F.abs(F.unix_micros("line_ingest_time") - F.unix_micros("order_ingest_time"))
    return sale_detail_rows(users_latest(pairs.where(gap > F.lit(PAIR_SECONDS * 1_000_000)), users))


def with_latest_profile(details: DataFrame, users: DataFrame) -> DataFrame:
    """Stored sale details enriched again from the latest user profiles."""
    stale = ["user_gender", "user_age", "user_level", "user_matched", "profile"]
    found = users_latest(details.drop(*stale), users)
    return found.withColumns(user_fields(F.col("u"), F.col("dt"))).withColumnRenamed("u", "profile").select(*details.columns)


def recover_unjoined_lines(spark: SparkSession, root: str, table: KeyedTable | None = None) -> DataFrame:
    """Write the sale details that the live join loses into the sale-detail ``table`` (a new one if not given).

    Returns the recovered rows.
    """
    table = table or sale_table(f"{new_run_dir(spark, 'sale_detail_recovered')}/table")
    rows = materialize(late_lines(*_read3(spark, root)))
    table.write(rows)
    return rows.select(*SALE_DETAIL_COLUMNS)


def _stored_details(spark: SparkSession, root: str, job: str) -> KeyedTable:
    table = sale_table(f"{new_run_dir(spark, job)}/table")
    table.write(sale_details(*_read3(spark, root)))
    return table


def repair_unmatched_users(spark: SparkSession, root: str, table: KeyedTable | None = None) -> DataFrame:
    """Enrich again the rows of the sale-detail ``table`` that found no user, and write them back.

    Without a ``table``, one is built from the inputs first. Returns the rows
    looked at, those that still have no user included.
    """
    table = table or _stored_details(spark, root, "sale_detail_repaired")
    unmatched = table.read(spark).where(~F.col("user_matched"))
    rows = materialize(with_latest_profile(unmatched, read_table(spark, root, "user_info")))
    table.write(rows.where("user_matched"))
    return rows.select("order_detail_id", "user_id", "user_gender", "user_level", "user_age", "user_matched")


def sale_detail_user_refresh(spark: SparkSession, root: str, table: KeyedTable | None = None) -> DataFrame:
    """Write newer user profiles into the matched rows of the sale-detail ``table``.

    Without a ``table``, one is built from the inputs first. Returns the rows
    whose gender, level or age changed.
    """
    table = table or _stored_details(spark, root, "sale_detail_refreshed")
    shown = ["user_gender", "user_level", "user_age"]
    matched = table.read(spark).where("user_matched").withColumn("was", F.struct(*shown))
    rows = with_latest_profile(matched, read_table(spark, root, "user_info"))
    changed = materialize(rows.where(~F.col("was").eqNullSafe(F.struct(*shown))))
    table.write(changed)
    return changed.select("order_detail_id", "user_id", *shown, "doc_id", "dt")


def sale_detail_reconciled(spark: SparkSession, root: str, table: KeyedTable | None = None) -> DataFrame:
    """Bring the stored sale-detail ``table`` up to date in place and return it.

    Lines that the live join lost are added, and every row gets its user's
    latest profile. Running it again changes nothing.
    """
    table = table or _stored_details(spark, root, "sale_detail_reconciled")
    recover_unjoined_lines(spark, root, table)
    repair_unmatched_users(spark, root, table)
    sale_detail_user_refresh(spark, root, table)
    return table.read(spark).select(*SALE_DETAIL_COLUMNS)


AGE_DAY = "2024-03-07"


def user_age_on_day(spark: SparkSession, root: str, as_of: str = AGE_DAY) -> DataFrame:
    users = latest_users(read_table(spark, root, "user_info"))
    age = age_on(F.col("birthday"), F.lit(as_of).cast("date"))
    return users.select("id", "birthday", age.alias("user_age")).withColumn("age_band", age_band(F.col("user_age")))


def _province_lines(spark: SparkSession, root: str) -> DataFrame:
    facts = order_facts(read_table(spark, root, "order_info"))
    lines = first_lines(read_table(spark, root, "order_detail"))
    return line_units(facts, lines)


def units_by_province(spark: SparkSession, root: str) -> DataFrame:
    per = _province_lines(spark, root).groupBy("province_id").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    provinces = read_table(spark, root, "base_province").select(F.col("id").alias("p_id"), F.col("name").alias("province_name"))
    return per.join(provinces, F.col("province_id") == F.col("p_id"), "left").select(
        "province_id", "province_name", "units", "lines"
    )


def sku_funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day and product: clicks, clicking devices and carts, next to order lines and units sold.

    Behaviour and sales are each reduced to one row per day and product
    before they are joined; what is missing on one side is 0.
    """
    events = usable_events(spark, root).where(F.col("itemid").isNotNull() & F.col("evid").isin("clickItem", "addCart"))
    clicked = F.col("evid") == "clickItem"
    seen = events.distinct().groupBy(F.col("logDate").alias("day"), F.col("itemid").alias("sku_id")).agg(
        F.count_if(clicked).alias("clicks"),
        F.count_distinct(F.when(clicked, F.col("mid"))).alias("click_devices"),
        F.count_if(~clicked).alias("carts"),
    )
    lines = _province_lines(spark, root).where(F.col("sku_id").isNotNull())
    sold = lines.groupBy(F.col("create_date").alias("day"), "sku_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("units").alias("units")
    )
    return seen.join(sold, ["day", "sku_id"], "full_outer").na.fill(0)


def top_skus_by_province(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    per = (
        _province_lines(spark, root)
        .where(F.col("sku_id").isNotNull())
        .groupBy("province_id", "sku_id")
        .agg(F.sum("units").alias("units"))
    )
    rank = F.row_number().over(Window.partitionBy("province_id").orderBy(F.desc("units"), F.asc("sku_id")))
    return per.withColumn("rank", rank).where(F.col("rank") <= top).select("province_id", "rank", "sku_id", "units")


def approx_top_skus(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` skus named on the most lines.

    Counts are exact: a per-sku count combines partially before the shuffle,
    so a hot sku costs one row per task, and the top-k keeps ``top`` rows per
    task. Exact counts satisfy any error bound asked of an estimate.
    """
    lines = first_lines(read_table(spark, root, "order_detail")).where(F.col("sku_id").isNotNull())
    counts = lines.groupBy("sku_id").agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    return counts.orderBy(F.desc("approx_lines"), F.asc("sku_id")).limit(top)


# ---------------------------------------------------------------- the same results in SQL

_ASC = ", ".join(
    f"{c} NULLS FIRST"
    for c in ["province_id", "consignee", "order_comment", "consignee_tel", "order_status", "payment_way",
              "user_id", "img_url", "total_amount", "expire_time", "delivery_address", "create_time",
              "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
)
_LINE_ASC = ", ".join(f"{c} NULLS FIRST" for c in ["order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"])
_USER_DESC = "u.ingest_time DESC NULLS LAST, u.login_name DESC NULLS LAST, u.user_level DESC NULLS LAST, " \
             "u.birthday DESC NULLS LAST, u.gender DESC NULLS LAST"

_PAIRS = rf"""
valid AS (
  SELECT *, substr(create_time, 1, 10) AS create_date FROM order_info
  WHERE id IS NOT NULL
    AND regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]{{1,2}})?')),
first_orders AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time, {_ASC}) AS rn FROM valid) WHERE rn = 1),
first_lines AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time, {_LINE_ASC}) AS rn
  FROM order_detail WHERE id IS NOT NULL AND order_id IS NOT NULL) WHERE rn = 1),
all_pairs AS (
  SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id, l.sku_name,
         l.order_price, o.create_date AS dt, o.ingest_time AS oi, l.ingest_time AS li,
         abs(epoch_us(l.ingest_time) - epoch_us(o.ingest_time)) AS gap_us
  FROM first_lines l JOIN first_orders o ON o.id = l.order_id),
pairs AS (SELECT * FROM all_pairs WHERE gap_us <= 300000000)"""

_SALE_COLUMNS = r"""
  SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id,
    CASE WHEN found IS NOT NULL THEN gender END AS user_gender,
    CASE WHEN found IS NULL THEN 0
         WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(birthday AS DATE) IS NOT NULL
         THEN CAST(floor(datediff('day', TRY_CAST(birthday AS DATE), CAST(dt AS DATE)) / 365) AS INTEGER) END AS user_age,
    CASE WHEN found IS NOT NULL THEN user_level END AS user_level,
    CASE WHEN regexp_full_match(order_price, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(order_price AS DOUBLE) END AS sku_price,
    sku_name, dt, found IS NOT NULL AS user_matched,
    coalesce(user_id, '') || ':' || order_id || ':' || order_detail_id AS doc_id"""

SALE_DETAIL_LOAD_SQL = f"""WITH {_PAIRS},
as_of_user AS (
  SELECT p.*, u.id AS found, u.gender, u.user_level, u.birthday,
         row_number() OVER (PARTITION BY p.order_detail_id ORDER BY {_USER_DESC}) AS rn
  FROM pairs p LEFT JOIN user_info u ON u.id = p.user_id AND u.ingest_time <= greatest(p.oi, p.li))
{_SALE_COLUMNS}
FROM as_of_user WHERE rn = 1"""

_LATEST_USERS = f"""
latest_users AS (SELECT * EXCLUDE (rn) FROM (
  SELECT u.*, row_number() OVER (PARTITION BY u.id ORDER BY {_USER_DESC}) AS rn
  FROM user_info u WHERE u.id IS NOT NULL) WHERE rn = 1)"""

RECOVER_UNJOINED_LINES_SQL = f"""WITH {_PAIRS}, {_LATEST_USERS},
late AS (
  SELECT p.*, u.id AS found, u.gender, u.user_level, u.birthday
  FROM all_pairs p LEFT JOIN latest_users u ON u.id = p.user_id WHERE p.gap_us > 300000000)
{_SALE_COLUMNS}
FROM late"""

REPAIR_UNMATCHED_USERS_SQL = f"""WITH {_PAIRS}, {_LATEST_USERS},
as_of_user AS (
  SELECT p.*, u.id AS found, row_number() OVER (PARTITION BY p.order_detail_id ORDER BY {_USER_DESC}) AS rn
  FROM pairs p LEFT JOIN user_info u ON u.id = p.user_id AND u.ingest_time <= greatest(p.oi, p.li)),
unmatched AS (SELECT * EXCLUDE (found) FROM as_of_user WHERE rn = 1 AND found IS NULL),
now AS (SELECT p.*, u.id AS found, u.gender, u.user_level, u.birthday
        FROM unmatched p LEFT JOIN latest_users u ON u.id = p.user_id),
shaped AS ({_SALE_COLUMNS} FROM now)
SELECT order_detail_id, user_id, user_gender, user_level, user_age, user_matched FROM shaped"""

SALE_DETAIL_USER_REFRESH_SQL = f"""WITH {_PAIRS}, {_LATEST_USERS},
as_of_user AS (
  SELECT p.*, u.id AS found, u.gender, u.user_level, u.birthday,
         row_number() OVER (PARTITION BY p.order_detail_id ORDER BY {_USER_DESC}) AS rn
  FROM pairs p JOIN user_info u ON u.id = p.user_id AND u.ingest_time <= greatest(p.oi, p.li)),
written AS ({_SALE_COLUMNS} FROM as_of_user WHERE rn = 1),
now AS (SELECT p.*, u.id AS found, u.gender, u.user_level, u.birthday
        FROM pairs p JOIN latest_users u ON u.id = p.user_id),
fresh AS ({_SALE_COLUMNS} FROM now)
SELECT f.order_detail_id, f.user_id, f.user_gender, f.user_level, f.user_age, f.doc_id, f.dt
FROM fresh f JOIN written w ON w.order_detail_id = f.order_detail_id
WHERE f.user_gender IS DISTINCT FROM w.user_gender OR f.user_level IS DISTINCT FROM w.user_level
   OR f.user_age IS DISTINCT FROM w.user_age"""

SALE_DETAIL_RECONCILED_SQL = f"""WITH {_PAIRS}, {_LATEST_USERS},
now AS (SELECT p.*, u.id AS found, u.gender, u.user_level, u.birthday
        FROM all_pairs p LEFT JOIN latest_users u ON u.id = p.user_id)
{_SALE_COLUMNS}
FROM now"""

ORDER_LINE_INTERVAL_JOIN_SQL = f"""WITH {_PAIRS}
SELECT order_detail_id, order_id, oi AS order_ingest_time, li AS line_ingest_time,
       (epoch_us(li) - epoch_us(oi)) / 1e6 AS gap_seconds
FROM pairs"""

ORDER_LINE_MATCH_REPORT_SQL = f"""
WITH orders AS (SELECT DISTINCT id FROM order_info WHERE id IS NOT NULL),
lines AS (SELECT id, order_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time, {_LINE_ASC}) AS rn
  FROM order_detail WHERE id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(l.order_id, o.id) AS order_id, l.id AS order_detail_id,
       CASE WHEN l.id IS NULL THEN 'order_only' WHEN o.id IS NULL THEN 'line_only' ELSE 'matched' END AS match_state
FROM lines l FULL OUTER JOIN orders o ON o.id = l.order_id"""

USER_AGE_ON_DAY_SQL = f"""WITH {_LATEST_USERS},
aged AS (
  SELECT id, birthday,
    CASE WHEN regexp_full_match(birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(birthday AS DATE) IS NOT NULL
         THEN CAST(floor(datediff('day', TRY_CAST(birthday AS DATE), DATE '2024-03-07') / 365) AS INTEGER) END AS user_age
  FROM latest_users)
SELECT id, birthday, user_age,
  CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '<20' WHEN user_age < 30 THEN '20-29'
       ELSE '>=30' END AS age_band
FROM aged"""

_PROVINCE_LINES = rf"""
valid AS (
  SELECT * FROM order_info
  WHERE id IS NOT NULL
    AND regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]{{1,2}})?')),
facts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time DESC) AS rn FROM valid) WHERE rn = 1),
first_lines AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time, {_LINE_ASC}) AS rn
  FROM order_detail WHERE id IS NOT NULL AND order_id IS NOT NULL) WHERE rn = 1),
province_lines AS (
  SELECT f.province_id, l.sku_id, substr(f.create_time, 1, 10) AS day,
         CASE WHEN regexp_full_match(l.sku_num, '[0-9]+') THEN TRY_CAST(l.sku_num AS BIGINT) ELSE 0 END AS units
  FROM first_lines l JOIN facts f ON f.id = l.order_id)"""

UNITS_BY_PROVINCE_SQL = f"""WITH {_PROVINCE_LINES}
SELECT pl.province_id, p.name AS province_name, CAST(sum(pl.units) AS BIGINT) AS units, count(*) AS lines
FROM province_lines pl LEFT JOIN base_province p ON p.id = pl.province_id
GROUP BY pl.province_id, p.name"""

TOP_SKUS_BY_PROVINCE_SQL = f"""WITH {_PROVINCE_LINES},
per AS (SELECT province_id, sku_id, CAST(sum(units) AS BIGINT) AS units FROM province_lines
        WHERE sku_id IS NOT NULL GROUP BY province_id, sku_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY province_id ORDER BY units DESC, sku_id) AS INTEGER) AS rank
           FROM per)
SELECT province_id, rank, sku_id, units FROM ranked WHERE rank <= 3"""

# Counts are exact, so the top 20 can be stated exactly (ties by sku_id).
APPROX_TOP_SKUS_SQL = f"""
WITH first_lines AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time, {_LINE_ASC}) AS rn
  FROM order_detail WHERE id IS NOT NULL AND order_id IS NOT NULL) WHERE rn = 1)
SELECT sku_id, CAST(count(*) AS DOUBLE) AS approx_lines FROM first_lines WHERE sku_id IS NOT NULL
GROUP BY sku_id ORDER BY approx_lines DESC, sku_id LIMIT 20"""

SKU_FUNNEL_BY_DAY_SQL = f"""WITH {_PROVINCE_LINES},
ev AS (SELECT DISTINCT * FROM event_log WHERE mid IS NOT NULL AND ts IS NOT NULL AND itemid IS NOT NULL),
seen AS (
  SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS day, itemid AS sku_id,
    count(*) FILTER (evid = 'clickItem') AS clicks, count(DISTINCT mid) FILTER (evid = 'clickItem') AS click_devices,
    count(*) FILTER (evid = 'addCart') AS carts
  FROM ev WHERE evid IN ('clickItem', 'addCart') GROUP BY ALL),
sold AS (
  SELECT day, sku_id, count(*) AS order_lines, CAST(sum(units) AS BIGINT) AS units
  FROM province_lines WHERE sku_id IS NOT NULL GROUP BY ALL)
SELECT day, sku_id, coalesce(clicks, 0) AS clicks, coalesce(click_devices, 0) AS click_devices, coalesce(carts, 0) AS carts,
  coalesce(order_lines, 0) AS order_lines, coalesce(units, 0) AS units
FROM seen FULL JOIN sold USING (day, sku_id)"""
