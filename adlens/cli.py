"""Command line: ``spark-submit -m adlens.cli <job> ...`` or ``python -m adlens.cli``.

Jobs:
  ingest INPUT OUTPUT                 raw log text to typed Parquet
  run NAME TABLES OUTPUT              any named job over a folder of tables, result as Parquet
  profiles LOG STORE DICT STOP CACHE ANSWERS DAY
                                      store one day's unified profiles
  stream-report LINES OUTPUT CHECKPOINT [INTERVAL]
                                      keep the region report up to date from arriving line files
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from adlens.plans import audience, exports, geo, ingest, jobs, people, profiles, reports, streams, tags, text



def _table_jobs() -> dict:
    """Every job of the form job(spark, root) in the plan modules, by name."""
    found = {}
    for module in (ingest, reports, tags, profiles, geo, text, people, exports, streams, audience):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if required == ["spark", "root"]:
                found.setdefault(name, fn)
    return found


JOBS = _table_jobs()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adlens")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("input")
    p.add_argument("output")
    p = sub.add_parser("run")
    p.add_argument("name", choices=sorted(JOBS))
    p.add_argument("tables")
    p.add_argument("output")
    p = sub.add_parser("profiles")
    for a in ("log", "store", "dictionary", "stop_words", "area_cache", "answers", "day"):
        p.add_argument(a)
    p = sub.add_parser("stream-report")
    p.add_argument("lines")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("interval", nargs="?", default="1 minute")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"adlens-{args.job}").getOrCreate()
    if args.job == "ingest":
        jobs.ingest(spark, args.input, args.output)
    elif args.job == "run":
        JOBS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    elif args.job == "profiles":
        jobs.profile_day(spark, args.log, args.store, args.dictionary, args.stop_words,
                         args.area_cache, args.answers, args.day)
    elif args.job == "stream-report":
        from adlens.streaming import incremental

        schema = "line string"
        lines = incremental.line_stream(spark, args.lines, schema)
        query = incremental.start(lines, args.output, args.checkpoint, incremental.region_partials(),
                                  available_now=False, processing_time=args.interval)
        query.awaitTermination()


if __name__ == "__main__":
    main()
