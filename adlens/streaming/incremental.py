"""Incremental reports over a stream of raw log lines.

Each micro-batch is parsed like the batch ingest, aggregated, and its partial
sums are written to ``<output>/batch_id=<n>``.  Spark's checkpoint records
which lines each batch holds, so after a stop or a lost executor the stream
resumes at the first unfinished batch, and a replayed batch overwrites its own
folder: no line is counted twice or lost.  The current result is the sum of
all partial folders, which keeps no per-key state in the stream itself and
works the same for a few regions or billions of (user, tag) pairs.  A
periodic :func:`compact` sums the folders written so far into a snapshot, so
readers combine one snapshot with the few batches written after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions import kpi
from adlens.operators.areas import good_cache, latest_answers, refresh_from
from adlens.operators.profiles import user_profiles
from adlens.sources.ingest import parse_log_lines
from adlens.sources.storage import checkpoint_dir

REGION_KEYS = ["provincename", "cityname"]


def line_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Raw lines as a stream of Parquet files arriving in ``folder``, oldest
    first; ``file_glob`` restricts it to matching file names."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _partial_writer(out_path: str, summarise: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def start(
    lines: DataFrame,
    out_path: str,
    checkpoint_path: str,
    summarise: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes ``summarise(batch)`` for every micro-batch."""
    return start_batches(lines, _partial_writer(out_path, summarise), checkpoint_path, available_now, processing_time)


def start_batches(
    lines: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``write(batch, batch id)`` for every micro-batch."""
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def region_partials(line_col: str = "line") -> Callable[[DataFrame], DataFrame]:
    """Per-batch strict measures by region, prices in thousandths."""

    def summarise(batch: DataFrame) -> DataFrame:
        log = parse_log_lines(batch, line_col)
        return log.groupBy(*REGION_KEYS).agg(*kpi.measure_aggregates("strict", divide=False))

    return summarise


REGION_VALUES = kpi.MEASURES
PROFILE_KEYS = ["user_id", "tag"]
PROFILE_VALUES = ["weight"]


def _latest_compaction(spark: SparkSession, compact_path: str | None):
    """(rows, upto) of the newest compaction under ``compact_path``, or None."""
    if not compact_path:
        return None
    try:
        finished = spark.read.schema("upto bigint").parquet(f"{compact_path}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    upto = finished.agg(F.max("upto")).first()[0]
    return None if upto is None else (spark.read.parquet(f"{compact_path}/sums/{upto}"), upto)


def _summed(frames: list[DataFrame], keys: list[str], values: list[str]) -> DataFrame:
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def current_partials(
    spark: SparkSession, out_path: str, keys: list[str], values: list[str], compact_path: str | None = None
) -> DataFrame:
    """Partial sums over every batch written so far: the newest compaction
    plus the batches written after it."""
    partials = spark.read.parquet(out_path)
    latest = _latest_compaction(spark, compact_path)
    if latest is None:
        return _summed([partials.drop("batch_id")], keys, values)
    rows, upto = latest
    newer = partials.where(F.col("batch_id") > upto).drop("batch_id")
    return _summed([rows.select(*keys, *values), newer.select(*keys, *values)], keys, values)


def compact(
    spark: SparkSession, out_path: str, compact_path: str, keys: list[str], values: list[str]
) -> int:
    """Sum every batch written so far into the new snapshot
    ``compact_path/sums/<last batch id>`` and return that batch id.

    The id is added to ``compact_path/finished`` once the snapshot is complete,
    and readers take the newest finished one, so an interrupted run is never
    read; the next run writes it anew.  Compacting again after no new batch
    rewrites nothing, so a stream and its readers can run meanwhile.
    """
    partials = spark.read.parquet(out_path)
    upto = partials.agg(F.max("batch_id")).first()[0]
    latest = _latest_compaction(spark, compact_path)
    if latest is not None and latest[1] >= upto:
        return latest[1]
    frames = [partials.where(F.col("batch_id") <= upto).drop("batch_id").select(*keys, *values)]
    if latest is not None:
        frames = [
            partials.where((F.col("batch_id") <= upto) & (F.col("batch_id") > latest[1]))
            .drop("batch_id").select(*keys, *values),
            latest[0].select(*keys, *values),
        ]
    _summed(frames, keys, values).write.mode("overwrite").parquet(f"{compact_path}/sums/{upto}")
    spark.range(upto, upto + 1, numPartitions=1).toDF("upto").write.mode("append").parquet(f"{compact_path}/finished")
    return upto


def region_report(spark: SparkSession, out_path: str, compact_path: str | None = None) -> DataFrame:
    """The strict region report over every batch written so far."""
    partials = current_partials(spark, out_path, REGION_KEYS, REGION_VALUES, compact_path)
    return partials.groupBy(*REGION_KEYS).agg(*kpi.combine_partials()).select(
        "*", *kpi.rate_columns()
    )


def profile_partials(
    dictionary: DataFrame,
    stop_words: DataFrame,
    area_cache: DataFrame,
    responses: DataFrame,
    line_col: str = "line",
) -> Callable[[DataFrame], DataFrame]:
    """Per-batch tag weights by primary id.

    The side tables are static: the dictionary, the stop words, the good
    cache entries and the latest answer per cell are prepared and checkpointed
    once, when the stream is set up, instead of being parsed again for every
    batch.  The area table is then refreshed for the batch's own cells; a
    row's area tags depend only on its cell, so this gives the same tags as
    one refresh over all lines.
    """
    checkpoint_dir(dictionary.sparkSession)
    dictionary = dictionary.checkpoint()
    stop_words = stop_words.checkpoint()
    good = good_cache(area_cache).checkpoint()
    answers = latest_answers(responses).checkpoint()

    def summarise(batch: DataFrame) -> DataFrame:
        log = parse_log_lines(batch, line_col)
        areas = refresh_from(log, good, answers)
        return user_profiles(log, dictionary, stop_words, areas)

    return summarise


def profiles(spark: SparkSession, out_path: str, compact_path: str | None = None) -> DataFrame:
    """(user_id, tag, weight) over every batch written so far."""
    partials = current_partials(spark, out_path, PROFILE_KEYS, PROFILE_VALUES, compact_path)
    return partials.select("user_id", "tag", F.col("weight").cast("bigint").alias("weight"))
