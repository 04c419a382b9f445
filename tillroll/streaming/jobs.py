"""Streaming jobs over arriving raw invoice lines and landed files.

Every job keeps its progress in a checkpoint folder, so stopping and
restarting it neither loses nor repeats input:

* appends go through Spark's file sink, which commits each micro-batch's
  files exactly once (silver and fact streams);
* merges and per-batch side outputs are written by ``foreachBatch`` into a
  folder named after the batch id with overwrite, so a replayed batch
  rewrites the same rows instead of adding them twice (dimension upserts,
  incremental bronze); the stored rows themselves record what is done;
* running totals live in Spark's state store and the complete result, a few
  rows, is published as a new version of a stored table after each batch
  (monthly revenue, quality audit).

No job drops late rows: none sets a watermark, and the aggregations keep one
state row per month or per raw country spelling, which stays small.
Each ``start_*`` function returns the running :class:`StreamingQuery`;
``run_until_caught_up`` drives one to the end of the available input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tillroll import schemas
from tillroll.operators import cleaning, history, quality, reports, star
from tillroll.plans.store import TableStore
from tillroll.session import remove_folder
from tillroll.sources.landed_csv import accepted_rows, first_bad_lines, validate_landed

MONTHLY_REVENUE = ("stream", "revenue_by_month")
PROBE_COUNTS = ("stream", "quality_audit")
CUSTOMER_HISTORY = ("stream", "customer_country_history")


def stream_table(
    spark: SparkSession, directory: str, pattern: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``directory`` whose names match ``pattern`` as they appear."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def stream_stored_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Stream a table stored in ``folder`` as one Parquet file or as a folder of part files."""
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def _silver_rows(lines: DataFrame) -> DataFrame:
    return cleaning.silver_classify(lines.drop("ingested_at"))


# Appends.


def start_silver_stream(
    lines: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append every arriving raw line to the stored silver table as its cleaned, flagged row.

    Date text that names no real time stops the query with an error.
    """
    writer = _silver_rows(lines).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start(target)


def start_fact_stream(
    lines: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append the fact row of every arriving raw line the sales fact keeps."""
    writer = star.fact_sales(_silver_rows(lines)).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start(target)


# Running totals.


def _publish_newest(store: TableStore, key: tuple[str, str]) -> Callable[[DataFrame], None]:
    """Publish each result of a run, removing those before the last two: a reader may still hold the older one."""
    written: list[str] = []

    def publish(result: DataFrame) -> None:
        written.append(store.stage(*key, result))
        store.publish({key: written[-1]})
        while len(written) > 2:
            remove_folder(store.spark, written.pop(0))

    return publish


def start_monthly_revenue_stream(
    lines: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep revenue per invoice year and month current, late lines counted in their own month."""
    totals = reports.revenue_by_month(star.fact_sales(_silver_rows(lines)))
    newest = _publish_newest(store, MONTHLY_REVENUE)

    def publish(batch: DataFrame, batch_id: int) -> None:
        newest(batch)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def _job_as_of(spark: SparkSession, path: str, as_of: dt.date | None) -> dt.date:
    """The as-of day fixed when the job first started, kept beside its checkpoint."""
    try:
        return spark.read.parquet(path).first()["as_of"]
    except AnalysisException:
        day = as_of or spark.range(1).select(F.current_date().alias("d")).first()["d"]
        spark.createDataFrame([(day,)], "as_of date").coalesce(1).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).first()["as_of"]


def start_quality_audit_stream(
    lines: DataFrame,
    store: TableStore,
    checkpoint: str,
    as_of: dt.date | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the twenty probe counts current as raw lines arrive.

    The state holds one row per raw country spelling with the probe counts
    of its lines; the spellings counted are the distinct country values and
    the column sums are the probe counts. ``as_of`` (default: the day the job
    first starts) is stored with the job and reused after a restart.
    """
    spark = lines.sparkSession
    day = _job_as_of(spark, f"{checkpoint}_as_of", as_of)
    a: Column = F.lit(day)
    hits = [F.sum(F.when(p.predicate(a), 1).otherwise(0)).cast("bigint").alias(p.name) for p in quality.ROW_PROBES]
    newest = _publish_newest(store, PROBE_COUNTS)
    per_country = quality.with_parsed_date(lines).groupBy("country").agg(*hits)

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.agg(
            *[F.coalesce(F.sum(p.name), F.lit(0)).cast("bigint").alias(p.name) for p in quality.ROW_PROBES],
            F.count(F.lit(1)).cast("bigint").alias("dq_country_values"),
        )
        newest(quality.audit_rows(totals))

    writer = per_country.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


# Merges into stored dimensions.


def _batch_folder(target: str, batch_id: int) -> str:
    return f"{target}/batch_id={batch_id}"


def _read_stored(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        return None


SEED_BATCH = -1  # batch id of the dimension rows present before the stream started


def _null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    match = None
    for k in keys:
        cond = left[k].eqNullSafe(right[k])
        match = cond if match is None else match & cond
    return match


def _start_dimension_upsert(
    pairs: DataFrame,
    keys: list[str],
    target: str,
    checkpoint: str,
    available_now: bool,
    processing_time: str | None,
    initial: DataFrame | None,
) -> StreamingQuery:
    """Append never-seen pairs to the dimension stored under ``target``, one folder per batch.

    Each batch is first reduced to its distinct pairs, a partial aggregate on
    every task, so a pair that a third of all lines carry (the anonymous
    customer in the home country) leaves each task as one row; a streaming
    deduplication would instead shuffle every line by its pair into one task.
    The stored dimension itself records what is present: the batch's pairs
    sit on the build side of a semi-join with it (broadcast by adaptive
    execution when small), and only the pairs it lacks are written. The
    rows present before the stream started (``initial``) are stored once as
    batch -1. A replayed batch ignores its own earlier output and rewrites
    its folder with the same rows.
    """
    spark = pairs.sparkSession
    if initial is not None and _read_stored(spark, target) is None:
        initial.select(*keys).distinct().write.parquet(_batch_folder(target, SEED_BATCH))

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*keys).distinct()
        stored = _read_stored(batch.sparkSession, target)
        if stored is not None:
            others = stored.where(F.col("batch_id") != batch_id).select(*keys)
            present = others.join(new, _null_safe_match(others, new, keys), "left_semi")
            new = new.join(present, _null_safe_match(new, present, keys), "left_anti")
        new.write.mode("overwrite").parquet(_batch_folder(target, batch_id))

    writer = pairs.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def start_dim_customer_upsert(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    initial: DataFrame | None = None,
) -> StreamingQuery:
    """Insert each new (customer, cleaned country) pair into the stored customer dimension.

    ``initial`` holds the dimension's rows from before the stream, if any.
    """
    pairs = star.customer_pairs(_silver_rows(lines))
    keys = ["customer_id", "country"]
    return _start_dimension_upsert(pairs, keys, target, checkpoint, available_now, processing_time, initial)


def start_dim_product_upsert(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    initial: DataFrame | None = None,
) -> StreamingQuery:
    """Insert each new (trimmed code, cleaned description) pair into the stored product dimension.

    ``initial`` holds the dimension's rows from before the stream, if any.
    """
    pairs = star.product_pairs(_silver_rows(lines))
    keys = ["stock_code", "description"]
    return _start_dimension_upsert(pairs, keys, target, checkpoint, available_now, processing_time, initial)


def read_dimension(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The merged dimension: the pairs of every committed batch."""
    return spark.read.parquet(target).select(*keys)


def start_customer_history(
    lines: DataFrame, store: TableStore, days_at: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the history of each customer's country current as raw lines arrive, in whatever order.

    Each batch is reduced to one row per customer and day and stored under
    ``days_at``, in a folder that a replay writes again. Periods are then found anew
    for the customers in the batch, from all their days, so that late lines correct
    what is stored; the periods of all others are taken over as they are.
    """
    spark = lines.sparkSession
    newest = _publish_newest(store, CUSTOMER_HISTORY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        arrived_at = _batch_folder(days_at, batch_id)
        history.daily_countries(_silver_rows(batch)).write.mode("overwrite").parquet(arrived_at)
        concerned = spark.read.parquet(arrived_at).select("customer_id").distinct()
        days = spark.read.parquet(days_at).join(concerned, "customer_id", "left_semi")
        periods = history.country_periods(history.merge_daily_countries(days))
        if store.exists(*CUSTOMER_HISTORY):
            periods = periods.unionByName(store.read(*CUSTOMER_HISTORY).join(concerned, "customer_id", "left_anti"))
        newest(periods)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


# Incremental bronze from landed files.


def start_incremental_bronze(
    landed_files: DataFrame,
    landing_lines: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Load each newly landed file into bronze once, as the bronze ingest would.

    ``landed_files`` is a stream of ``landing_files`` rows; ``landing_lines``
    opens the table of their lines anew for each batch, so that lines which
    arrive while the job runs are seen. A file whose lines aren't there yet is
    put under ``waiting`` and tried again with each later batch and each start of
    the job, so the last file needs no other to follow it. Per batch, under ``target``: ``bronze`` gets
    the records of the accepted files, ``rejects`` the rejected files with
    their first invalid line, and ``done`` every file handled, which also
    keeps a file from loading twice if its row is delivered again. The
    checked records of a batch are written once under ``_checked`` so both
    outputs read them instead of parsing the lines twice, and removed when
    the batch is done.
    """

    spark = landed_files.sparkSession

    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_id", "file_name", "landed_at").dropDuplicates(["file_id"])
        waiting = _read_stored(spark, f"{target}/waiting")
        if waiting is not None:
            earlier = waiting.where(F.col("batch_id") != batch_id).select(*files.columns)
            files = files.unionByName(earlier).dropDuplicates(["file_id"])
        done = _read_stored(spark, f"{target}/done")
        if done is not None:
            files = files.join(done.where(F.col("batch_id") != batch_id).select("file_id"), "file_id", "left_anti")
        ends = files.agg(F.min("file_id"), F.max("file_id")).first()
        lines = landing_lines().where(F.col("file_id").between(*ends))  # lets Parquet skip what other batches loaded
        lines = lines.join(files.select("file_id"), "file_id", "left_semi")
        arrived = lines.select("file_id").distinct()
        files.join(arrived, "file_id", "left_anti").write.mode("overwrite").parquet(_batch_folder(f"{target}/waiting", batch_id))
        files = files.join(arrived, "file_id", "left_semi")
        checked_at = _batch_folder(f"{target}/_checked", batch_id)
        blocks_at = _batch_folder(f"{target}/_blocks", batch_id)
        validate_landed(lines, blocks_at).write.mode("overwrite").parquet(checked_at)
        remove_folder(spark, blocks_at)
        checked = spark.read.parquet(checked_at)
        rejects_at = _batch_folder(f"{target}/rejects", batch_id)
        first_bad_lines(checked, files).write.mode("overwrite").parquet(rejects_at)
        rejects = spark.read.parquet(rejects_at)
        accepted_rows(checked, rejects).write.mode("overwrite").parquet(_batch_folder(f"{target}/bronze", batch_id))
        files.select("file_id", "file_name").write.mode("overwrite").parquet(_batch_folder(f"{target}/done", batch_id))
        remove_folder(spark, checked_at)  # written by this batch; a replay writes it again

    waiting = _read_stored(spark, f"{target}/waiting")
    if waiting is not None:
        # Loads at a start count down from -1. One that didn't finish left nothing under ``done``, so the next takes its number.
        done = spark.read.parquet(f"{target}/done")
        if waiting.join(done, "file_id", "left_anti").count():
            load(waiting.limit(0), min(0, done.agg(F.min("batch_id")).first()[0] or 0) - 1)

    writer = landed_files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_incremental_bronze(spark: SparkSession, target: str) -> DataFrame:
    """Bronze rows loaded so far, with the file each came from."""
    return spark.read.parquet(f"{target}/bronze").select(*schemas.BRONZE_WITH_FILE.fieldNames())
