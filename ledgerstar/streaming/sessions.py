"""Buying sessions of customers, kept current while booked sales lines arrive.

A line booked long after its invoice date is late: it joins no session and is kept in a table of its own. All
other lines are logged per customer, day and invoice. Sessions only ever grow and merge, as lines are only added.
So each batch appends the sessions that it changed, and a stored session is outdated if it lies within another.
The order of arrival doesn't matter, nor does a batch that is read again after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstar.operators.hot_keys import HOT_LINES, left_join_spread
from ledgerstar.plans.quality import FACT_COLUMNS, booking_delay_days
from ledgerstar.session import checkpoint_root
from ledgerstar.sources import schema as S
from ledgerstar.sources.versioned import committed_versions, has_tag, partition_folders, write_version
from ledgerstar.streaming.feeds import batch_tag, file_stream, start_stream, tagged_path

MONTH = "log_month"  # yyyy-MM folders of both logs: of the visit's day, or of the session's end
VISITS = "customer_id string, day date, invoice_id string, lines bigint, revenue decimal(28,2)"
SESSIONS = "customer_id string, session_start date, session_end date, invoices bigint, lines bigint, revenue decimal(38,2)"


def visits_of(lines: DataFrame) -> DataFrame:
    """Lines and revenue per customer, day and invoice."""
    return (lines.groupBy("customer_id", F.col("invoice_date").alias("day"), "invoice_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast("decimal(28,2)").alias("revenue")))


def sessions_of(visits: DataFrame, gap_days: int) -> DataFrame:
    """Runs of a customer's days in which each is at most ``gap_days`` after the one before, with distinct invoices.

    Runs are found among distinct days, which the calendar bounds for any account, and then joined with the visits.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True))
    days = visits.select("customer_id", "day").distinct().withColumn("_begin", F.when(begins, F.col("day")))
    start = F.last("_begin", ignorenulls=True).over(by_day)
    return (visits.join(days.select("customer_id", "day", start.alias("session_start")), ["customer_id", "day"])
            .groupBy("customer_id", "session_start")
            .agg(F.max("day").alias("session_end"), F.count_distinct("invoice_id").alias("invoices"), F.sum("lines").alias("lines"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
            .select("customer_id", "session_start", "session_end", "invoices", "lines", "revenue"))


def _current(stored: DataFrame) -> DataFrame:
    """The sessions that lie within no other: of each set that overlaps the one with the most lines."""
    earlier = Window.partitionBy("customer_id").orderBy("session_start", F.col("session_end").desc()).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("session_start") > F.max("session_end").over(earlier), F.lit(True))
    up_to = Window.partitionBy("customer_id").orderBy("session_start", F.col("session_end").desc()).rowsBetween(Window.unboundedPreceding, 0)
    values = F.struct("session_start", "session_end", "invoices", "lines", "revenue")
    return (stored.withColumn("_begin", F.when(begins, F.col("session_start")))
            .withColumn("_set", F.last("_begin", ignorenulls=True).over(up_to))
            .groupBy("customer_id", "_set").agg(F.max_by(values, "lines").alias("s")).select("customer_id", "s.*"))


def _since(spark: SparkSession, table_dir: str, schema: str, day: dt.date | None) -> DataFrame:
    """The rows of a log in the month of ``day`` and later (None: all)."""
    month = f"{day:%Y-%m}" if day else ""
    folders = [f for f in partition_folders(spark, table_dir, MONTH) if f.rpartition("=")[2] >= month]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def visits_since(visits: DataFrame, since: DataFrame, hot_visits: int = HOT_LINES) -> DataFrame:
    """The visits from each customer's day ``_since`` on. Those of very large accounts stay spread over the tasks."""
    return (left_join_spread(visits, since, "customer_id", visits, hot_lines=hot_visits)
            .where(F.col("day") >= F.col("_since")).drop("_since"))


def _changed_sessions(spark: SparkSession, state_dir: str, new: DataFrame, gap_days: int) -> DataFrame:
    """All sessions that the ``new`` visits belong to, from all visits since these sessions began."""
    touched = new.groupBy("customer_id").agg(F.min("day").alias("_first"))
    first = touched.agg(F.min("_first")).first()[0]
    if first is None:  # a batch without such lines
        return spark.createDataFrame([], SESSIONS)
    reach = F.date_sub("_first", gap_days)
    joined = (_current(_since(spark, f"{state_dir}/sessions", SESSIONS, first - dt.timedelta(gap_days)).join(touched, "customer_id", "left_semi"))
              .join(touched, "customer_id").where(F.col("session_end") >= reach)
              .groupBy("customer_id").agg(F.min("session_start").alias("_start")))
    checkpoint_root(spark)
    since = touched.join(joined, "customer_id", "left").select("customer_id", F.least("_first", "_start").alias("_since")).checkpoint()
    visits = _since(spark, f"{state_dir}/visits", VISITS, since.agg(F.min("_since")).first()[0])
    return sessions_of(visits_since(visits, since), gap_days)


def start_buying_sessions(spark: SparkSession, source_dir: str, state_dir: str, gap_days: int = 7, late_days: int = 7,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Group booked lines into sessions: runs of a customer's invoice days at most ``gap_days`` apart.

    Lines booked more than ``late_days`` days after the invoice date go to ``<state_dir>/late_lines``, and so do lines
    without a date; lines without a customer are ignored. Progress is checkpointed under ``state_dir``, where a new
    start goes on. A batch reads only the months since its customers' open sessions began.
    """
    lines = file_stream(spark, source_dir, S.FACT_SALES, files_per_batch).where("customer_id is not null")
    is_late = F.coalesce(booking_delay_days() > late_days, F.col("invoice_date").isNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        late_dir, visits_dir, sessions_dir = (f"{state_dir}/{name}" for name in ("late_lines", "visits", "sessions"))
        if not has_tag(spark, late_dir, tag):
            write_version(batch.where(is_late).select(*FACT_COLUMNS), late_dir, tag=tag)
        if not has_tag(spark, visits_dir, tag):
            write_version(visits_of(batch.where(~is_late)).withColumn(MONTH, F.date_format("day", "yyyy-MM")), visits_dir, [MONTH], tag=tag)
        if not has_tag(spark, sessions_dir, tag):
            new = spark.read.schema(VISITS).parquet(tagged_path(spark, visits_dir, tag))
            changed = _changed_sessions(spark, state_dir, new, gap_days)
            write_version(changed.withColumn(MONTH, F.date_format("session_end", "yyyy-MM")), sessions_dir, [MONTH], tag=tag)

    return start_stream(lines, sink, state_dir, "append", available_now)


def buying_session_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """All sessions so far, open ones included."""
    return _current(_since(spark, f"{state_dir}/sessions", SESSIONS, None)).withColumn("revenue", F.col("revenue").cast("double"))


def late_line_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The lines that joined no session because they were booked late."""
    return spark.read.schema(S.FACT_SALES).parquet(*committed_versions(spark, f"{state_dir}/late_lines"))
