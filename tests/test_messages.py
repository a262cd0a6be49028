"""JSON message streams: decoding with an explicit schema, rejects, and a per-topic round trip."""

import json
import os

from pyspark.sql import functions as F

from shoplens.sources.messages import decode_messages, read_messages, write_messages
from shoplens.sources.schemas import ORDER_INFO


def test_decode_quoted_and_broken_messages(spark):
    # Made-up order messages: a good one with a quoted amount, one not JSON, one JSON array.
    good = {"id": "7", "total_amount": "12.50", "create_time": "2024-03-07 10:00:00"}
    rows = [(json.dumps(good),), ("{not json",), ("[1, 2]",)]
    msgs = spark.createDataFrame(rows, "value string").withColumn("ingest_time", F.current_timestamp())
    out = {r["raw_value"]: r for r in decode_messages(msgs, ORDER_INFO).collect()}
    assert out[json.dumps(good)]["reason"] is None
    assert out[json.dumps(good)]["total_amount"] == "12.50"
    assert out[json.dumps(good)]["id"] == "7"
    assert out["{not json"]["reason"] == "bad_json"
    assert out["[1, 2]"]["reason"] == "bad_json"


def test_file_messages_round_trip_by_topic(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    # Made-up messages for two topics.
    lines = [json.dumps({"topic": t, "n": str(i)}) for i, t in enumerate(["orders", "users", "orders"])]
    with open(os.path.join(src, "batch-0.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    stream = read_messages(spark, "text", {}, src)
    routed = stream.select(F.get_json_object("value", "$.topic").alias("topic"), "value")
    out = os.path.join(scratch_dir, "out")
    q = write_messages(routed, "parquet", {"checkpointLocation": os.path.join(scratch_dir, "ck")}, out)
    q.processAllAvailable()
    q.stop()
    back = spark.read.parquet(out)
    assert sorted((r["topic"], r["value"]) for r in back.collect()) == sorted(
        (json.loads(v)["topic"], v) for v in lines
    )
