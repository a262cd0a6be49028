"""User profiles over time: which profile held when.

Every received profile is kept under its user and time of arrival, so a late
one simply takes its place between the others. From that table follow the
periods in which a user's profile stayed the same, and the one profile that
was known at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.schemas import SCHEMAS
from ..sources.sinks import KeyedTable
from ..sources.storage import new_run_dir
from ..sources.tables import read_table

USER_BUCKETS = 16
FIELDS = ["login_name", "user_level", "birthday", "gender"]


def bucketed_users(users: DataFrame) -> DataFrame:
    """Users with an id and the ``bucket`` of the stored table that holds them."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(USER_BUCKETS))
    return users.where(F.col("id").isNotNull()).withColumn("bucket", bucket)


def received_profiles(path: str) -> KeyedTable:
    """Every received profile by user and time of arrival; of several at one time the greatest counts, nulls lowest."""
    schema = StructType([*SCHEMAS["user_info"].fields, StructField("bucket", LongType())])
    return KeyedTable(path, schema, ["id", "bucket", "ingest_time"], FIELDS, ["bucket"])


def profile_periods(users: DataFrame) -> DataFrame:
    """Received profiles (``id``, ``ingest_time``, ``profile``) with ``until``, the time of the user's next one."""
    received = users.where(F.col("id").isNotNull()).groupBy("id", "ingest_time").agg(F.max(F.struct(*FIELDS)).alias("profile"))
    return received.withColumn("until", F.lead("ingest_time").over(Window.partitionBy("id").orderBy("ingest_time")))


def profile_history(users: DataFrame) -> DataFrame:
    """Unbroken periods with the same profile per user: ``valid_from``, included, to ``valid_to``, excluded or null."""
    by_time = Window.partitionBy("id").orderBy("ingest_time")
    periods = profile_periods(users).withColumn("before", F.lag("profile").over(by_time))
    changed = periods.where(~F.col("profile").eqNullSafe(F.col("before")))
    return changed.select(
        "id", F.col("ingest_time").alias("valid_from"), F.lead("ingest_time").over(by_time).alias("valid_to"), "profile.*"
    )


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each user's profile, with the time during which it held."""
    table = received_profiles(f"{new_run_dir(spark, 'profiles')}/table")
    table.write(bucketed_users(read_table(spark, root, "user_info")))
    return profile_history(table.read(spark))


# ---------------------------------------------------------------- the same result in SQL

USER_PROFILE_HISTORY_SQL = """
WITH received AS (
  SELECT *, row_number() OVER (PARTITION BY id, ingest_time ORDER BY login_name DESC NULLS LAST,
    user_level DESC NULLS LAST, birthday DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM user_info WHERE id IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time) AS n FROM received WHERE rn = 1),
changed AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.id = a.id AND b.n = a.n - 1
  WHERE b.id IS NULL OR a.login_name IS DISTINCT FROM b.login_name OR a.user_level IS DISTINCT FROM b.user_level
     OR a.birthday IS DISTINCT FROM b.birthday OR a.gender IS DISTINCT FROM b.gender)
SELECT id, ingest_time AS valid_from, lead(ingest_time) OVER (PARTITION BY id ORDER BY ingest_time) AS valid_to,
       login_name, user_level, birthday, gender FROM changed"""
