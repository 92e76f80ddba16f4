"""Transfer rows produced continuously as receipts reach the extract.

Receipt headers and lines come as file streams, either half first. Each batch
joins its new lines to the headers known so far and its new headers to the lines
that still wait for one. Halves are kept in tables, not in the memory of the
stream, and only lines without a header wait, so a receipt exported weeks late
still counts for its create_date. A batch reads no other receipt keys than its own.

Where lines carry their arrival time, ``within`` limits how far apart two halves
may come: a batch then reads no half older than that. ``late_rows`` lists what
was further apart, from the same tables, for a rerun.

A batch is written into a folder of its own and counts once it is recorded, so
stopping at any point and starting again neither loses nor repeats rows. A
receipt has one header.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from packshift.operators.allocation import LookupSizes, lookup_sizes
from packshift.plans.transfer import TRANSFER_COLUMNS, apply_rules, to_transfer_rows
from packshift.policy import Policy
from packshift.schemas import RECEIPT_HEADER, RECEIPT_LINE, RECEIPT_LINE_FEED
from packshift.sinks.runs import RunTables
from packshift.sources.tables import Tables, load_tables, table_path

LIVE_WAIT = timedelta(days=7)
HEADERS = "doc_entry bigint, target_date date, exported_at timestamp, batch bigint"
LINES = "doc_entry bigint, line_num int, item_code string, quantity decimal(19,6), arrived_at timestamp, batch bigint"
ROWS = (
    "target_date date, doc_entry bigint, line_num int, item_code string, quantity decimal(19,2), from_whs string, "
    "to_whs string, received_qty decimal(19,2), factor_used decimal(19,6), ready_at timestamp"
)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, whether it is one file or a folder.

    A file stream source needs a folder or a glob; bracketing the last
    character turns a plain path into a glob without widening what it matches.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def receipt_halves(
    spark: SparkSession, header_path: str, line_path: str, lines: StructType, source: str, files_per_trigger: int | None = None
) -> DataFrame:
    """One stream of headers and of the lines received at ``source``."""

    def read(path: str, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(exact_glob(path))

    headers = read(header_path, RECEIPT_HEADER).select(
        F.lit(True).alias("is_header"), "doc_entry", F.col("exported_at").alias("at"), F.col("create_date").alias("target_date")
    )
    arrived = F.col("arrived_at") if "arrived_at" in lines.names else F.lit(None).cast("timestamp")
    received = read(line_path, lines).where(F.col("whs_code") == F.lit(source)).select(
        F.lit(False).alias("is_header"), "doc_entry", arrived.alias("at"), "line_num", "item_code", "quantity"
    )
    return headers.unionByName(received, allowMissingColumns=True)


def apart_by_at_most(wait: timedelta) -> Column:
    """Whether header and line reached the extract within ``wait``, either first."""
    return F.abs(F.unix_micros("exported_at") - F.unix_micros("arrived_at")) <= wait // timedelta(microseconds=1)


def transfers_of(matched: DataFrame, lookups: Tables, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Transfer rows of lines with their header, and when both were there."""
    ready = matched.withColumn("ready_at", F.greatest("exported_at", "arrived_at"))
    rows = to_transfer_rows(
        apply_rules(ready, lookups, policy, sizes), policy.source_whs, policy.destination_whs, policy, keep=["target_date", "ready_at"]
    )
    return rows.select("target_date", *TRANSFER_COLUMNS, "ready_at")


def match_batch(
    batch: DataFrame, number: int, runs: RunTables, lookups: Tables, policy: Policy, sizes: LookupSizes, within: timedelta | None
) -> None:
    """Write the transfer rows that the halves in ``batch`` complete."""
    finished = runs.finished()
    if any(run.number == number for run in finished):
        return
    folder, spark = runs.new_folder(number), runs.spark
    range_of = batch.agg(*(f(c).alias(f"{n}_{c}") for c in ("doc_entry", "at") for n, f in (("least", F.min), ("most", F.max)))).first()
    near = lambda time: F.col("doc_entry").between(range_of["least_doc_entry"], range_of["most_doc_entry"]) & (
        F.lit(True) if within is None else F.col(time).between(F.lit(range_of["least_at"]) - F.lit(within), F.lit(range_of["most_at"]) + F.lit(within))
    )
    batch.where("is_header").select(
        "doc_entry", "target_date", F.col("at").alias("exported_at"), F.lit(number).cast("long").alias("batch")
    ).write.parquet(f"{folder}/headers")
    headers = spark.read.schema(HEADERS).parquet(f"{folder}/headers").drop("batch")
    known = headers.unionByName(runs.read("headers", HEADERS, finished).where(near("exported_at")).drop("batch"))
    lines = batch.where("not is_header").select("doc_entry", "line_num", "item_code", "quantity", F.col("at").alias("arrived_at"))

    def pairs(lines: DataFrame, headers: DataFrame, how: str) -> DataFrame:
        h = headers.withColumnRenamed("doc_entry", "header_entry")
        meets = F.col("doc_entry") == F.col("header_entry")
        return lines.join(h, meets if within is None else meets & apart_by_at_most(within), how)

    pairs(lines, known, "left").select(
        *lines.columns, "target_date", "exported_at", F.lit(number).cast("long").alias("batch"), F.col("header_entry").isNull().alias("waiting")
    ).write.parquet(f"{folder}/lines")
    whole = spark.read.schema(f"{LINES}, target_date date, exported_at timestamp, waiting boolean").parquet(f"{folder}/lines")
    waiting = waiting_lines(runs, finished).where(near("arrived_at"))
    columns = [*lines.columns, "target_date", "exported_at"]
    matched = whole.where("not waiting").select(columns).unionByName(pairs(waiting, headers, "inner").select(columns))
    transfers_of(matched, lookups, policy, sizes).write.parquet(f"{folder}/rows")
    runs.finish(number, folder)


def waiting_lines(runs: RunTables, finished: list | None = None) -> DataFrame:
    """Lines that had no header in reach when they came."""
    return runs.read("lines", f"{LINES}, waiting boolean", finished).where("waiting").drop("waiting")


def start(
    spark: SparkSession,
    header_path: str,
    line_path: str,
    lookups: Tables,
    root: str,
    policy: Policy = Policy(),
    within: timedelta | None = None,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; its tables and its checkpoint lie below ``root``.

    With ``within``, the lines come from a feed that carries their arrival time.
    """
    runs, sizes = RunTables(spark, f"{root}/matched"), lookup_sizes(lookups, policy)
    halves = receipt_halves(
        spark, header_path, line_path, RECEIPT_LINE if within is None else RECEIPT_LINE_FEED, policy.source_whs, files_per_trigger
    )
    writer = halves.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
        lambda batch, number: match_batch(batch, number, runs, lookups, policy, sizes, within)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def streamed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Transfer rows of all finished batches, and when each was complete."""
    return RunTables(spark, f"{root}/matched").read("rows", ROWS)


def late_rows(spark: SparkSession, lookups: Tables, root: str, policy: Policy = Policy(), within: timedelta = LIVE_WAIT) -> DataFrame:
    """The rerun list: transfer rows whose halves came further apart than ``within``.

    Each call adds what the batches since the last one completed, then returns
    the whole list. Only lines that found no header in time are looked up.
    """
    matched, lists = RunTables(spark, f"{root}/matched"), RunTables(spark, f"{root}/reruns")
    finished, listed = matched.finished(), lists.finished()
    upto = int(listed[-1].note) if listed else -1
    if finished and finished[-1].number > upto:
        number, headers = len(listed), matched.read("headers", HEADERS, finished).withColumnRenamed("batch", "header_batch")
        pairs = waiting_lines(matched, finished).join(headers, "doc_entry")
        new = pairs.where((F.greatest("batch", "header_batch") > upto) & ~apart_by_at_most(within))
        folder = lists.new_folder(number)
        transfers_of(new, lookups, policy, lookup_sizes(lookups, policy)).write.parquet(f"{folder}/rows")
        lists.finish(number, folder, str(finished[-1].number))
    return lists.read("rows", ROWS)


def run_to_completion(spark: SparkSession, folder: str, root: str, policy: Policy = Policy()) -> DataFrame:
    """Stream everything present in ``folder`` once and return the transfer rows."""
    paths = [table_path(folder, name) for name in ("receipt_header", "receipt_line")]
    start(spark, *paths, load_tables(spark, folder), root, policy).awaitTermination()
    return streamed_rows(spark, root).drop("ready_at")


def run_live(spark: SparkSession, folder: str, root: str, policy: Policy = Policy()) -> DataFrame:
    """Stream headers and the line feed in ``folder`` once, then list what came late."""
    lookups = load_tables(spark, folder)
    paths = [table_path(folder, name) for name in ("receipt_header", "receipt_line_feed")]
    start(spark, *paths, lookups, root, policy, LIVE_WAIT).awaitTermination()
    live = streamed_rows(spark, root).withColumn("outcome", F.lit("live"))
    return live.unionByName(late_rows(spark, lookups, root, policy).withColumn("outcome", F.lit("late")))
