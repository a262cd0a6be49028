"""Visits: what people do on a device between one app start and the next.

Every start opens a visit, and an event belongs to the device's last start at
or before it. Looking that start up in one sorted pass per device would put a
busy device in one task. So time is cut into slots of about 17 minutes: each
slot is searched on its own, and the last start before a slot comes from a
short table with one row per device and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .alerts import CLICK, COUPON, EVENT_COLUMNS
from .inputs import usable_events, usable_starts

CART = "addCart"
SLOT_BITS = 20
COUNTS = ["events", "clicks", "carts", "coupons"]


def with_visit_start(moments: DataFrame) -> DataFrame:
    """Set ``start_ts`` (given on starts, null on events) of each (mid, ts) to the last start up to then, null if none."""
    slotted = moments.withColumn("slot", F.shiftright("ts", SLOT_BITS))
    earlier = Window.partitionBy("mid").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slotted.groupBy("mid", "slot").agg(F.max("start_ts").alias("last"))
    slots = slots.select("mid", "slot", F.max("last").over(earlier).alias("before"))
    so_far = Window.partitionBy("mid", "slot").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = slotted.join(slots, ["mid", "slot"])
    return found.withColumn("start_ts", F.coalesce(F.max("start_ts").over(so_far), "before")).drop("slot", "before")


def visits(starts: DataFrame, events: DataFrame) -> DataFrame:
    """One row per device and start: how many events followed before the next start, by kind, and the last one's time.

    Starts and events have non-null ``mid`` and ``ts``. Events equal in all
    columns count once; those before a device's first start are left out.
    """
    kinds = {"clicks": CLICK, "carts": CART, "coupons": COUPON}
    acts = events.select(*EVENT_COLUMNS).distinct().groupBy("mid", "ts").agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(F.col("evid") == evid).alias(name) for name, evid in kinds.items()]
    )
    opened = starts.select("mid", "ts").distinct().withColumn("start_ts", F.col("ts"))
    found = with_visit_start(opened.unionByName(acts, allowMissingColumns=True)).where(F.col("start_ts").isNotNull())
    return found.groupBy("mid", "start_ts").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.max(F.when(F.col("events") > 0, F.col("ts"))).alias("last_event_ts"),
    )


def visits_after_launch(spark: SparkSession, root: str) -> DataFrame:
    return visits(usable_starts(spark, root), usable_events(spark, root))


# ---------------------------------------------------------------- the same result in SQL

VISITS_AFTER_LAUNCH_SQL = """
WITH starts AS (SELECT DISTINCT mid, ts AS start_ts FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
acts AS (SELECT DISTINCT * FROM event_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
placed AS (SELECT a.mid, a.evid, a.ts, s.start_ts FROM acts a ASOF JOIN starts s ON a.mid = s.mid AND a.ts >= s.start_ts)
SELECT s.mid, s.start_ts, count(p.ts) AS events,
  count(*) FILTER (WHERE p.evid = 'clickItem') AS clicks,
  count(*) FILTER (WHERE p.evid = 'addCart') AS carts,
  count(*) FILTER (WHERE p.evid = 'coupon') AS coupons,
  max(p.ts) AS last_event_ts
FROM starts s LEFT JOIN placed p ON s.mid = p.mid AND s.start_ts = p.start_ts
GROUP BY s.mid, s.start_ts"""
