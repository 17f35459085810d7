"""The gate on a stream of landed files: against equivalent SQL, by hand, and across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfwise.plans import streams
from shelfwise.streaming import live_gate as gate
from tests.oracle import check_against_sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, tmp_path, which):
    root = small_root if which == "small" else odd_root
    assert check_against_sql(streams.live_gate(spark, root, str(tmp_path)), root, streams.LIVE_GATE_SQL)


def test_late_extracts_alert_and_messages_are_sent_once(spark, tmp_path):
    # a made-up listing: on the 1st all in time, on the 2nd sales at 04:00, on the 4th the store list a day late
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    names = ["calendar", "inventory", "product", "sales", "store"]
    rows = [(f"landing/daily/{x}_2024050{d}.csv", 9, at(d, 1)) for d in (1, 2, 4) for x in names]
    rows[8], rows[14] = (rows[8][0], 9, at(2, 4)), (rows[14][0], 9, at(5, 0))
    schema, source, out = "path string, size_bytes long, modified_at timestamp", str(tmp_path / "in"), str(tmp_path / "out")
    for part in (rows[10:], rows[5:10], rows[:5], []):  # latest first, with a restart each time
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        gate.start(spark, spark.readStream.schema(schema).parquet(source), out, str(tmp_path / "ck")).awaitTermination()
    found = gate.outcomes(gate.read_landings(spark, out))
    got = [tuple(r) for r in found.drop("paths").orderBy("run_date").collect()]
    assert got == [(dt.date(2024, 5, 1), None, [], at(1, 1)), (dt.date(2024, 5, 2), at(2, 3), ["sales"], at(2, 4)),
                   (dt.date(2024, 5, 3), at(3, 3), names, None), (dt.date(2024, 5, 4), at(4, 3), ["store"], None)]
    sent = lambda kind: [r[0].day for r in spark.read.parquet(f"{out}/{kind}").orderBy("run_date").select("run_date").collect()]
    gate.send(spark, found, out, now=at(2, 3))
    assert (sent("launch"), sent("alert")) == ([1], [2])
    for _ in range(2):
        gate.send(spark, found, out)
        assert (sent("launch"), sent("alert")) == ([1, 2], [2, 3, 4])
    assert spark.read.parquet(f"{out}/launch").where(F.size("paths") != 5).count() == 0


def test_messages_are_worked_out_by_many_tasks_and_written_by_one(spark, tmp_path):
    task = F.udf(lambda _: [str(TaskContext.get().taskAttemptId())], "array<string>")
    # made-up alerts, each naming the task that worked it out
    found = spark.range(0, 40, 1, 4).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("run_date")).select(
        "run_date", F.col("run_date").cast("timestamp").alias("alerted_at"), task("run_date").alias("missing_tables"),
        F.lit(None).cast("timestamp").alias("launched_at"), F.lit(None).cast("map<string,string>").alias("paths"))
    gate.send(spark, found, str(tmp_path))
    sent = spark.read.parquet(f"{tmp_path}/alert")
    assert sent.count() == 40 and sent.select("missing_tables").distinct().count() > 1
    assert sent.select(F.input_file_name()).distinct().count() == 1
