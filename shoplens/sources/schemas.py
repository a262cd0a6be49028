"""Explicit schemas of the shop's input messages and tables.

Every input is read with one of these schemas rather than by inference, so a
producer that adds, drops or retypes a field is caught at the reader and not
deep inside a job. Values that the shop database emits as text (amounts,
prices, quantities, birthdays) stay strings here; the decoders type them and
set aside rows that do not parse.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names):
    return [StructField(n, StringType(), True) for n in names]


STARTUP_LOG = StructType(
    _strings("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
    + [StructField("ts", LongType(), True), StructField("ingest_time", TimestampType(), True)]
)

EVENT_LOG = StructType(
    _strings("mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid")
    + [StructField("ts", LongType(), True), StructField("ingest_time", TimestampType(), True)]
)

ORDER_INFO = StructType(
    _strings(
        "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
        "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
        "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
        "trade_body",
    )
    + [StructField("ingest_time", TimestampType(), True)]
)

ORDER_DETAIL = StructType(
    _strings("id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num")
    + [StructField("ingest_time", TimestampType(), True)]
)

USER_INFO = StructType(
    _strings("id", "login_name", "user_level", "birthday", "gender")
    + [StructField("ingest_time", TimestampType(), True)]
)

CHANGE_ENTRIES = StructType(
    [
        StructField("log_file", StringType(), True),
        StructField("log_offset", LongType(), True),
        StructField("db_name", StringType(), True),
        StructField("table_name", StringType(), True),
        StructField("entry_type", StringType(), True),
        StructField("event_type", StringType(), True),
        StructField("execute_time", TimestampType(), True),
        StructField("rows_json", StringType(), True),
    ]
)

STUDENT = StructType(
    _strings("doc_id", "class_id", "stu_id", "name", "sex", "age", "favo")
    + [StructField("write_seq", LongType(), True)]
)

BASE_PROVINCE = StructType(_strings("id", "name", "region_id", "area_code", "iso_code"))

SCHEMAS = {
    "startup_log": STARTUP_LOG,
    "event_log": EVENT_LOG,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "change_entries": CHANGE_ENTRIES,
    "shop_changes": CHANGE_ENTRIES,
    "student": STUDENT,
    "base_province": BASE_PROVINCE,
}
