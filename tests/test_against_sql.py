"""Every job that has a plain-SQL statement matches it on the shared test
tables (sf0.01) and on the small table copy with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from adlens.plans import people, profiles, tags, text
from compare import diff, duck, spark_rows, sql_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


def test_ingest_matches_sql(spark, tables):
    from adlens.plans import ingest

    root, con = tables
    got = spark_rows(ingest.log_ingest(spark, root))
    assert diff(got, sql_rows(con, ingest.LOG_INGEST_SQL)) == ""


@pytest.mark.parametrize("name", ["region_report_stream", "user_profiles_stream"])
def test_stream_matches_sql(spark, tables, name):
    from adlens.plans import streams

    root, con = tables
    job = getattr(streams, name)
    sql = getattr(streams, name.upper() + "_SQL")
    assert diff(spark_rows(job(spark, root)), sql_rows(con, sql)) == ""
