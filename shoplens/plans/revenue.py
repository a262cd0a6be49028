"""Order facts and revenue reports (GMV).

The order fact table holds one row per valid order id, the latest-arriving
valid version, with create_date and create_hour cut from the wall-clock text.
Revenue sums the exact decimal amounts (never doubles) and reports doubles;
every order counts whatever its status, and a replayed order counts once
because the facts are keyed by id.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import MONEY
from ..operators.series import compare_days
from ..sources import decode
from ..sources.sinks import KeyedTable, append_quarantine
from ..sources.schemas import SCHEMAS
from ..sources.storage import new_run_dir
from ..sources.tables import read_table
from .activity import day_ts_range
from .inputs import as_facts, order_facts, usable_starts, valid_orders

# Names of the dashboard's three daily totals, as the dashboard shows them.
SUMMARY_NAMES = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}

REPORT_DAY = "2024-03-07"


def _money_sum(col: str = "money"):
    return F.coalesce(F.sum(col), F.lit(0).cast(MONEY)).cast("double")


def revenue_per_day(facts: DataFrame) -> DataFrame:
    return facts.groupBy("create_date").agg(_money_sum().alias("revenue"), F.count(F.lit(1)).alias("orders"))


def revenue_per_hour(facts: DataFrame) -> DataFrame:
    return facts.groupBy("create_date", "create_hour").agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def revenue_per_province_day(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Revenue per (create_date, province_id) with the province name; unknown provinces are kept."""
    per = facts.groupBy("create_date", "province_id").agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    return per.join(names, "province_id", "left").select(
        "create_date", "province_id", "province_name", "revenue", "orders"
    )


def amount_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact order count and approximate p50/p90/p99 of total_amount (rank error <= 1/accuracy)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    per = facts.groupBy("create_date").agg(q.alias("q"), F.count(F.lit(1)).alias("orders"))
    return per.select(
        "create_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "orders"
    )


def replayed_orders(orders: DataFrame) -> DataFrame:
    """Order ids delivered more than once: copies, distinct versions (ignoring ingest_time), first/last arrival."""
    content = [c for c in orders.columns if c != "ingest_time"]
    versions = orders.where(F.col("id").isNotNull()).groupBy(*content).agg(
        F.count(F.lit(1)).alias("n"), F.min("ingest_time").alias("lo"), F.max("ingest_time").alias("hi")
    )
    per_id = versions.groupBy("id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_ingest"),
        F.max("hi").alias("last_ingest"),
    )
    return per_id.where(F.col("copies") > 1)


# ---------------------------------------------------------------- jobs over tables


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return order_facts(read_table(spark, root, "order_info"), with_money=True)


def order_table(spark: SparkSession, path: str) -> KeyedTable:
    """The order fact table: valid orders as received, by id (latest arrival wins), partitioned by create_date.

    Amounts are kept as received, since that text settles ties; ``as_facts`` gives them their types.
    """
    received = valid_orders(spark.createDataFrame([], SCHEMAS["order_info"]))
    return KeyedTable(path, received.schema, ["id"], ["ingest_time"], ["create_date"])


def order_facts_load(spark: SparkSession, root: str) -> DataFrame:
    """Build the order fact table and quarantine what it rejects."""
    orders = read_table(spark, root, "order_info")
    run = new_run_dir(spark, "order_facts")
    append_quarantine(decode.rejected(decode.decode_order_info(orders)), f"{run}/quarantine")
    table = order_table(spark, f"{run}/table")
    table.write(valid_orders(orders))
    return as_facts(table.read(spark))


def revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    return revenue_per_day(_facts(spark, root))


def revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return revenue_per_hour(_facts(spark, root))


def hourly_revenue_comparison(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    hourly = revenue_per_hour(_facts(spark, root))
    return compare_days(spark, hourly, "create_date", "create_hour", "revenue", day, 0.0)


def revenue_by_province_day(spark: SparkSession, root: str) -> DataFrame:
    return revenue_per_province_day(_facts(spark, root), read_table(spark, root, "base_province"))


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return amount_quantiles(_facts(spark, root))


def replayed_order_report(spark: SparkSession, root: str) -> DataFrame:
    return replayed_orders(read_table(spark, root, "order_info"))


def daily_summary(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """Three dashboard totals for ``day``: active devices, new devices and order revenue (doubles)."""
    lo, hi = day_ts_range(day, day)
    starts = usable_starts(spark, root)
    on_day = starts.where((F.col("ts") >= lo) & (F.col("ts") < hi)).select("mid").distinct()
    before = starts.where(F.col("ts") < lo).select("mid").distinct()
    dau = on_day.agg(F.count(F.lit(1)).cast("double").alias("value"))
    new = on_day.join(before, "mid", "left_anti").agg(F.count(F.lit(1)).cast("double").alias("value"))
    revenue = _facts(spark, root).where(F.col("create_date") == day).agg(_money_sum().alias("value"))

    def tile(df: DataFrame, key: str) -> DataFrame:
        return df.select(F.lit(key).alias("id"), F.lit(SUMMARY_NAMES[key]).alias("name"), "value")

    return tile(dau, "dau").unionByName(tile(new, "new_mid")).unionByName(tile(revenue, "order_amount"))


# ---------------------------------------------------------------- the same results in SQL

_VALID = r"""
valid AS (
  SELECT *, CAST(total_amount AS DECIMAL(38,2)) AS money, CAST(total_amount AS DOUBLE) AS amount,
         substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour
  FROM order_info
  WHERE id IS NOT NULL
    AND regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]{1,2})?')),
facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time DESC,
      province_id DESC NULLS LAST, consignee DESC NULLS LAST, order_comment DESC NULLS LAST,
      consignee_tel DESC NULLS LAST, order_status DESC NULLS LAST, payment_way DESC NULLS LAST,
      user_id DESC NULLS LAST, img_url DESC NULLS LAST, total_amount DESC NULLS LAST,
      expire_time DESC NULLS LAST, delivery_address DESC NULLS LAST, create_time DESC NULLS LAST,
      operate_time DESC NULLS LAST, tracking_no DESC NULLS LAST, parent_order_id DESC NULLS LAST,
      out_trade_no DESC NULLS LAST, trade_body DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1)"""

ORDER_FACTS_LOAD_SQL = f"""WITH {_VALID}
SELECT id, province_id, consignee, order_comment, consignee_tel, order_status, payment_way, user_id, img_url,
       amount AS total_amount, expire_time, delivery_address, create_time, operate_time, tracking_no,
       parent_order_id, out_trade_no, trade_body, create_date, create_hour, ingest_time
FROM facts"""

REVENUE_BY_DAY_SQL = f"""WITH {_VALID}
SELECT create_date, CAST(sum(money) AS DOUBLE) AS revenue, count(*) AS orders FROM facts GROUP BY create_date"""

REVENUE_BY_HOUR_SQL = f"""WITH {_VALID}
SELECT create_date, create_hour, CAST(sum(money) AS DOUBLE) AS revenue, count(*) AS orders
FROM facts GROUP BY create_date, create_hour"""

HOURLY_REVENUE_COMPARISON_SQL = f"""WITH {_VALID},
hours AS (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS hour FROM range(24))
SELECT h.hour,
       CAST(coalesce(sum(f.money) FILTER (WHERE f.create_date = '2024-03-07'), 0) AS DOUBLE) AS today,
       CAST(coalesce(sum(f.money) FILTER (WHERE f.create_date = '2024-03-06'), 0) AS DOUBLE) AS yesterday
FROM hours h LEFT JOIN facts f ON f.create_hour = h.hour GROUP BY h.hour"""

REVENUE_BY_PROVINCE_DAY_SQL = f"""WITH {_VALID}
SELECT f.create_date, f.province_id, p.name AS province_name, CAST(sum(f.money) AS DOUBLE) AS revenue,
       count(*) AS orders
FROM facts f LEFT JOIN base_province p ON p.id = f.province_id
GROUP BY f.create_date, f.province_id, p.name"""

REPLAYED_ORDER_REPORT_SQL = """
SELECT id, count(*) AS copies,
       count(DISTINCT (province_id, consignee, order_comment, consignee_tel, order_status, payment_way, user_id,
                       img_url, total_amount, expire_time, delivery_address, create_time, operate_time,
                       tracking_no, parent_order_id, out_trade_no, trade_body)) AS versions,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM order_info WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

DAILY_SUMMARY_SQL = f"""WITH {_VALID},
starts AS (SELECT mid, ts, strftime(epoch_ms(ts), '%Y-%m-%d') AS d FROM startup_log
           WHERE mid IS NOT NULL AND ts IS NOT NULL),
first_day AS (SELECT mid, strftime(epoch_ms(min(ts)), '%Y-%m-%d') AS d FROM starts GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name, CAST(count(DISTINCT mid) AS DOUBLE) AS value FROM starts WHERE d = '2024-03-07'
UNION ALL
SELECT 'new_mid', '新增设备', CAST(count(*) AS DOUBLE) FROM first_day WHERE d = '2024-03-07'
UNION ALL
SELECT 'order_amount', '新增交易额', CAST(coalesce(sum(money), 0) AS DOUBLE) FROM facts WHERE create_date = '2024-03-07'"""
