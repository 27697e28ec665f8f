"""Path-based jobs and the command line agree with the table-based jobs."""

from __future__ import annotations

import os

from adlens import cli
from adlens.plans import jobs, profiles, reports
from compare import diff, spark_rows


def _write_lines(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_cli_runs_a_named_job(spark, data_dir, scratch):
    out = os.path.join(scratch, "report")
    cli.main(["run", "region_report", f"{data_dir}/sf0.001", out])
    want = reports.region_report(spark, f"{data_dir}/sf0.001")
    assert diff(spark_rows(spark.read.parquet(out)), spark_rows(want)) == ""
    assert "unified_profiles" in cli.JOBS and "ad_log" not in cli.JOBS


def test_ingest_from_text_files_matches_table_ingest(spark, data_dir, scratch):
    from adlens.plans import ingest

    root = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{root}/log_lines.parquet").orderBy("line_id")
    text_dir = os.path.join(scratch, "raw")
    lines.select("line").coalesce(1).write.text(text_dir)
    out = os.path.join(scratch, "ad_log")
    jobs.ingest(spark, text_dir, out)
    assert diff(spark_rows(spark.read.parquet(out)), spark_rows(ingest.log_ingest(spark, root))) == ""
