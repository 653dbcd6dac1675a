"""Structured Streaming over landed order-line files.

Landed files are read as a file stream with the declared raw schema.  Every
query checkpoints its progress (offsets and commits) in a folder given by the
caller, so a stopped job restarts where it left off:

* ``ingest_sales_stream`` appends cleaned lines through Spark's file sink,
  whose commit log makes each micro-batch visible exactly once;
* ``daily_sales_stream`` writes, per micro-batch, partial totals per
  (order date, order) into a folder named after the batch id.  A replayed
  batch rewrites the same folder with the same rows, so nothing is counted
  twice; the daily totals merge the partials;
* ``late_sales_stream`` adds a lateness bound on the order date, kept by Spark's
  watermark.  A day is final once the watermark has reached it; lines that arrive
  after that are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import measures as M
from salesmart.plans import silver as S
from salesmart.runtime import hadoop_path
from salesmart.sources.schemas import RAW_SCHEMAS

TOTAL = M.TOTAL_TYPE
LATENESS_DAYS = 30


def sales_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed order-line Parquet files as a stream, with the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(writer, available_now: bool) -> StreamingQuery:
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_sales_stream(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every landed line, cleaned as the cleaned sales table is and keeping
    load_ts, to the Parquet table at ``target``."""
    lines = S.clean_sales(sales_file_stream(spark, landing, max_files_per_trigger), keep_load_ts=True)
    writer = lines.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table; the file sink's log hides files of uncommitted batches."""
    return spark.read.parquet(target)


# --- running daily totals ------------------------------------------------------------


def _order_key():
    return F.upper(F.trim(F.col("sls_ord_num")))


def _partials(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col("sls_order_dt").alias("order_date"), _order_key().alias("order_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("sales"),
    )


def daily_sales_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day totals of the landed lines, each line in its own order date."""
    lines = S.clean_sales(sales_file_stream(spark, landing, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("sls_order_dt").isNotNull())
        _partials(dated).write.mode("overwrite").parquet(f"{out}/parts/batch={batch_id:012d}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _merge_partials(parts: DataFrame) -> DataFrame:
    per_order = parts.groupBy("order_date", "order_key").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales")
    )
    return per_order.groupBy("order_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("sales").cast(TOTAL).alias("sales"),
        F.count("order_key").alias("orders"),
    )


def daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """Current daily totals: order_date, lines, quantity, sales, distinct orders."""
    return _merge_partials(spark.read.parquet(f"{out}/parts"))


# --- lateness bound ---------------------------------------------------------------

#: One group of lines that the stream takes as a whole: those of one day in one ingested file.
_GROUP = "order_date date, file string, lines bigint"


def late_sales_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, lateness_days: int = LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in all landed lines, then finalise the days that the watermark has reached.

    The watermark is the latest order date of earlier micro-batches less
    ``lateness_days``.  All lines are kept under ``out/lines``.  A second stream reads
    them and counts the lines of every day and file, so its state holds no more than
    the open days.  Spark drops groups behind the watermark and emits the others,
    once their day is final, to ``out/final``.  Run it again after new files have landed.
    """
    ingest_sales_stream(spark, landing, f"{out}/lines", f"{checkpoint}/lines", max_files_per_trigger)
    reader = spark.readStream.schema(read_ingested(spark, f"{out}/lines").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    dated = _with_file(reader.parquet(f"{out}/lines")).withColumn("day", F.col("sls_order_dt").cast("timestamp"))
    groups = dated.withWatermark("day", f"{lateness_days} days").groupBy("day", "file").agg(F.count("*").alias("lines"))
    final = groups.select(F.to_date("day").alias("order_date"), "file", "lines")
    writer = final.writeStream.format("parquet").option("path", f"{out}/final").option("checkpointLocation", f"{checkpoint}/final")
    _run(writer.outputMode("append"), available_now=True)


def _with_file(lines: DataFrame) -> DataFrame:
    return lines.where("sls_order_dt IS NOT NULL").select("*", F.col("_metadata.file_name").alias("file"))


def sales_by_lateness(spark: SparkSession, out: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Every dated line with ``final`` (its day is) and ``late`` (it came after that).

    Call it between runs of ``late_sales_stream``, with the same ``lateness_days``.
    """
    lines = _with_file(read_ingested(spark, f"{out}/lines"))
    reached = lines.agg(F.date_sub(F.max("sls_order_dt"), lateness_days)).first()[0]
    fs, path = hadoop_path(spark, f"{out}/final")
    counted = spark.read.schema(_GROUP).parquet(f"{out}/final") if fs.exists(path) else spark.createDataFrame([], _GROUP)
    counted = counted.select(F.col("order_date").alias("_day"), F.col("file").alias("_file"))
    on_time = (F.col("sls_order_dt") == F.col("_day")) & (F.col("file") == F.col("_file"))
    final = F.col("sls_order_dt") <= F.lit(reached)
    return lines.join(counted, on_time, "left").select(*lines.columns, final.alias("final"), (final & F.col("_day").isNull()).alias("late")).drop("file")


def late_sales_daily(spark: SparkSession, out: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Daily totals of the lines on time, the number of ``late_lines`` set aside, and whether the day is ``final``."""
    on_time = ~F.col("late")
    return sales_by_lateness(spark, out, lateness_days).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count_if(on_time).alias("lines"),
        F.coalesce(F.sum(F.when(on_time, F.col("sls_quantity"))), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum(F.when(on_time, F.col("sls_sales"))), F.lit(0)).cast(TOTAL).alias("sales"),
        F.count_distinct(F.when(on_time, _order_key())).alias("orders"),
        F.count_if("late").alias("late_lines"),
        F.bool_or("final").alias("final"),
    )
