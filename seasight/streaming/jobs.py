"""Streaming jobs over landing folders.

Each job reads a folder of landing files as a file stream with a fixed schema,
keeps its progress (processed files and aggregation state) in a checkpoint
folder, and writes its result through ``foreachBatch``.  Runs started with
``available_now`` process everything present and stop; starting again with
the same checkpoint continues with new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seasight.functions import money
from seasight.operators.conform import conform_snapshots
from seasight.operators.quality import finding_checks, finding_counts, findings_from_counts, not_blank, with_table_status
from seasight.plans.load import RESULT_SCHEMA, LoadResult, Warehouse, load_table
from seasight.plans.marts import LATEST_KEYS
from seasight.session import shared_dir
from seasight.tables import SCHEMAS, SNAPSHOT_COLUMNS, SPECS


def landing_stream(spark: SparkSession, folder: str, table: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of the landing files of one registered table, read with its schema.

    A CSV file whose header has other names or another order stops the stream.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True).option("timeZone", "UTC").option("enforceSchema", False)
    return reader.format(fmt).load(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    q = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
    if available_now:
        q.awaitTermination()
    return q


def _stored(result: LoadResult) -> LoadResult:
    """A failed load stops the stream, so that its batch is run again at the next start."""
    if result.status == "error":
        raise RuntimeError(f"loading {result.table_name} failed: {result.reason}")
    return result


def stream_ingest(stream: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load each micro-batch into ``warehouse`` with the table load's steps (rules, keys, append).

    Each batch's counts are appended to ``<table>_stream_batches``.  A batch
    replayed after a failure inserts nothing twice: its keys are then stored
    and count as skipped.
    """
    spec = SPECS[table]

    def batch(df: DataFrame, batch_id: int) -> None:
        result = _stored(load_table(df, spec, warehouse))
        audit = df.sparkSession.createDataFrame([(batch_id, *result.row())], f"batch_id bigint, {RESULT_SCHEMA}")
        warehouse.append(f"{table}_stream_batches", audit.withColumn("loaded_at", F.current_timestamp()), rows=1)

    return _run(stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint), available_now)


def _overwrite(path: str):
    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return batch


LATEST_COLUMNS = (*SNAPSHOT_COLUMNS, "star_rating")
PART = "checkin_month"


def _month():
    return F.date_format("checkin_date", "yyyy-MM")


def stream_latest_snapshots(stream: DataFrame, hotels: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the newest conformed snapshot per (check-in date, hotel name, platform, raw room).

    The streaming state holds one struct per key, the maximum of (time, id,
    row), so a late row older than the kept one never wins and any batching
    gives the same result.  Each micro-batch appends only the keys it changed
    (update mode), so its work follows the batch and not the size of the
    result.  ``read_latest_snapshots`` picks the newest row of each key, which
    also makes a repeated batch harmless; ``compact_latest_snapshots`` drops
    the others from time to time.
    """
    conformed = conform_snapshots(stream, with_failures=False)
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("snapshot_datetime", "snapshot_id")]
    best = conformed.groupBy(*LATEST_KEYS).agg(
        F.max(F.struct("snapshot_datetime", "snapshot_id", *rest)).alias("best")
    )
    stars = hotels.select("hotel_id", "star_rating")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        changed = df.select(*[F.col("best").getField(c).alias(c) for c in SNAPSHOT_COLUMNS])
        changed = changed.join(stars, "hotel_id", "left").select(*LATEST_COLUMNS, _month().alias(PART))
        changed.hint("rebalance", PART).write.mode("append").partitionBy(PART).parquet(result_path)

    writer = best.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _newest(stored: DataFrame) -> DataFrame:
    """The newest stored row of each key, with its month."""
    rest = [c for c in (*LATEST_COLUMNS, PART) if c not in ("snapshot_datetime", "snapshot_id")]
    best = stored.groupBy(*LATEST_KEYS).agg(F.max(F.struct("snapshot_datetime", "snapshot_id", *rest)).alias("best"))
    return best.select(*[F.col("best").getField(c).alias(c) for c in (*LATEST_COLUMNS, PART)])


def read_latest_snapshots(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest snapshot of each key that the stream has stored, columns in their usual order."""
    return _newest(spark.read.parquet(result_path)).select(*LATEST_COLUMNS)


def compact_latest_snapshots(spark: SparkSession, result_path: str) -> list[str | None]:
    """Rewrite the check-in months that hold outdated rows, with the newest row of each key alone; returns those months.

    For times when the stream isn't running, such as after a nightly catch-up:
    rows appended to a month while it is rewritten would be lost.
    """
    shared_dir(spark)
    stored = spark.read.parquet(result_path)
    per_key = stored.groupBy(PART, *LATEST_KEYS).agg(F.count(F.lit(1)).alias("n"))
    outdated = per_key.groupBy(PART).agg(F.max("n").alias("n")).where("n > 1").select(PART).checkpoint()
    months = sorted((r[0] for r in outdated.collect()), key=str)
    if months:
        # Stored apart first, as the months are read from the files that they replace.
        kept = _newest(stored.join(F.broadcast(outdated), stored[PART].eqNullSafe(outdated[PART]), "left_semi")).checkpoint()
        kept.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(result_path)
    return months


def stream_daily_totals(stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running revenue totals per date key; late postings update their date's row."""
    totals = stream.groupBy(F.col("date_key").cast("int").alias("date_key")).agg(
        F.sum(F.col("rooms_sold").cast("bigint")).alias("rooms_sold"),
        F.sum(money("gross_room_revenue")).cast("decimal(25,2)").alias("gross_revenue"),
        F.sum(money("net_room_revenue")).cast("decimal(25,2)").alias("net_revenue"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_overwrite(result_path))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def stream_quality_report(stream: DataFrame, table_name: str, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rule-violation counts of one table, kept current as its files arrive."""
    checks = finding_checks([(f.name, f.dataType) for f in stream.schema.fields])
    counts = stream.where(not_blank(stream.columns)).agg(*finding_counts(stream, checks))

    def batch(df: DataFrame, batch_id: int) -> None:
        with_table_status(findings_from_counts(df, table_name, checks)).write.mode("overwrite").parquet(result_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_landing_folder(spark: SparkSession, folder: str, warehouse: Warehouse, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Load every CSV file that arrives in a mixed landing folder into the table its file stem names.

    The stream lists new files (paths only; contents are read by the batch
    reader); each micro-batch groups its files by registered table, loads the
    tables parent-first with the table load's steps, and records one row per
    file in ``landing_files``.  Files with unregistered names are ignored.
    Progress is kept in ``checkpoint``, so a file is loaded once across restarts.
    """
    from seasight.sources.landing import read_landing_csv, table_of_file

    listing = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(listing).option("pathGlobFilter", "*.csv")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrivals = reader.load(folder).select("path")
    order = [s.name for s in SPECS.values()]

    def batch(df: DataFrame, batch_id: int) -> None:
        # File names only: bounded by the files in one micro-batch.
        paths = sorted(r.path for r in df.collect())
        by_table: dict[str, list[str]] = {}
        for p in paths:
            table = table_of_file(p)
            if table is not None:
                by_table.setdefault(table, []).append(p)
        rows = []
        for table in sorted(by_table, key=order.index):
            files = by_table[table]
            result = _stored(load_table(read_landing_csv(df.sparkSession, files, table, check_keys=True), SPECS[table], warehouse))
            rows.extend((batch_id, p, *result.row()) for p in files)
        if rows:
            log = df.sparkSession.createDataFrame(rows, f"batch_id bigint, path string, {RESULT_SCHEMA}")
            warehouse.append("landing_files", log.withColumn("loaded_at", F.current_timestamp()), rows=len(rows))

    return _run(arrivals.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint), available_now)
