"""Sinks round-trip, the profile store rerun is idempotent, and a stopped
stream resumes without losing or repeating a line."""

from __future__ import annotations

import os

import pytest

from adlens.operators import reports
from adlens.sources.ingest import parse_log_lines
from adlens.streaming import incremental
from compare import diff, spark_rows
from rows import ad_line


def test_ingest_drops_short_lines_and_zeroes_bad_numbers(spark):
    # Log lines made up for the test, deliberately damaged: a bad number, an
    # extra field, a short line and an empty line.
    good = ad_line({"sessionid": "a", "requestmode": " 2", "processnode": "x", "winprice": "1.5"})
    extra = ad_line({"sessionid": "b", "processnode": "1.5"}) + ",extra"
    short = ",".join(good.split(",")[:84])
    lines = spark.createDataFrame([(good,), (extra,), (short,), ("",)], "line string")
    got = {r.sessionid: (r.requestmode, r.processnode, r.winprice) for r in parse_log_lines(lines).collect()}
    assert got == {"a": (2, 0, 1.5), "b": (0, 0, 0.0)}


def test_stream_resumes_after_stop(spark, scratch, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet").select("line")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    schema = lines.schema
    first.write.parquet(os.path.join(src, "part1"))

    def run():
        stream = incremental.line_stream(spark, os.path.join(src, "*"), schema)
        incremental.start(stream, out, ckpt, incremental.region_partials()).awaitTermination()

    run()
    second.write.parquet(os.path.join(src, "part2"))
    run()
    run()
    want = reports.region_report(parse_log_lines(lines))
    got = incremental.region_report(spark, out)
    assert diff(spark_rows(got), spark_rows(want)) == ""


def test_compaction_keeps_the_result(spark, scratch, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet").select("line")
    parts = lines.randomSplit([0.3, 0.3, 0.4], seed=5)
    src, out, ckpt, compacted = (os.path.join(scratch, d) for d in ("src", "out", "ckpt", "compacted"))

    def run():
        stream = incremental.line_stream(spark, os.path.join(src, "*"), lines.schema)
        incremental.start(stream, out, ckpt, incremental.region_partials()).awaitTermination()

    keys, values = incremental.REGION_KEYS, incremental.REGION_VALUES
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(src, f"part{i}"))
        run()
        first = incremental.compact(spark, out, compacted, keys, values)
        assert incremental.compact(spark, out, compacted, keys, values) == first
    want = reports.region_report(parse_log_lines(lines))
    got = incremental.region_report(spark, out, compacted)
    assert diff(spark_rows(got), spark_rows(want)) == ""


def test_streams_read_a_table_of_several_files(spark, scratch):
    import os

    from adlens.plans import streams

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "log_lines.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(os.path.join(scratch, "tables", "log_lines.parquet"))
    one = streams.region_report_stream(spark, os.path.dirname(source)).collect()
    several = streams.region_report_stream(spark, os.path.join(scratch, "tables")).collect()
    assert one and sorted(map(str, several)) == sorted(map(str, one))


def test_long_runs_of_separators_are_split_quickly(spark):
    from adlens.functions.text import split_pieces

    rows = spark.createDataFrame([("a" + " " * 100_000 + "b",), ("a  ",), ("",), (" ",)], "v string")
    sizes = [r.n for r in rows.selectExpr("v").select(split_pieces("v", " ").alias("p")).selectExpr("size(p) n").collect()]
    assert sizes == [100_001, 1, 1, 0]
