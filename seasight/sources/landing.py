"""Landing files: headed UTF-8 CSV folders, their profile, and snapshot CSV output.

CSV columns are matched by header name, never by position: files are read as
text and then cast by name.  A byte-order mark is removed by Spark's reader.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from seasight.plans.load import LANDED, UNREADABLE, LoadResult, Warehouse, load_table, load_with_outcomes
from seasight.tables import SCHEMAS, SNAPSHOT_COLUMNS, SPECS

INT_TEXT = r"^[+-]?[0-9]+$"
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ROWS_PER_FILE = 500_000


def _csv_reader(spark: SparkSession, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _files_by_header(spark: SparkSession, path) -> list[list[str]]:
    """The files under ``path``, those with the same header line together; files without a line are left out."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select("_metadata.file_path", "value", F.monotonically_increasing_id().alias("line"))
    headers = lines.groupBy("file_path").agg(F.regexp_replace(F.min_by("value", "line"), "^\ufeff|\\s+$", "").alias("header"))
    return sorted([unquote(file) for file in r["files"]] for r in headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).select("files").collect())


def csv_text(spark: SparkSession, path, multiline: bool = False) -> DataFrame:
    """All columns as text by header name; empty fields are null, other text is kept exactly.

    Spark reads a folder's files by the header of one of them, so files whose
    headers differ are read apart and put together by column name; a column
    that a file lacks is null there.
    """
    groups = _files_by_header(spark, path) if len(spark.read.text(path).inputFiles()) > 1 else []
    reader = _csv_reader(spark, multiline)
    parts = [reader.csv(files) for files in groups] if len(groups) > 1 else [reader.csv(path)]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])


def csv_scan(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a landing CSV folder, typing as INT each column whose non-empty values are all 32-bit integers.

    The type decision is one aggregation over the data (a ``count_if`` per
    column), so the files are read twice but never collected.
    """
    text = csv_text(spark, path, multiline)
    if not text.columns:
        return text
    probe = text.agg(
        *[
            F.count_if(F.col(c).isNotNull() & (~F.col(c).rlike(INT_TEXT) | F.col(c).try_cast("int").isNull())).alias(c)
            for c in text.columns
        ]
    ).collect()[0]
    return text.select(*[(F.col(c).cast("int") if probe[c] == 0 else F.col(c)).alias(c) for c in text.columns])


def read_landing_csv(spark: SparkSession, path, table: str, multiline: bool = True, check_keys: bool = False) -> DataFrame:
    """A registered table's landing CSV file(s) (a path or a list of paths), cast by column name to the registered types.

    Whole numbers may be written with decimals, such as ``99.0``.  With
    ``check_keys``, each row also carries the names of the key columns whose
    text is no key, and its text as JSON; loads then reject it instead of
    taking such a key for a missing one.
    """
    text = csv_text(spark, path, multiline)
    schema = SCHEMAS[table]
    cols, failed = [], []
    for f in schema.fields:
        if f.name in text.columns:
            whole = isinstance(f.dataType, IntegerType | LongType)
            value = F.regexp_replace(f.name, r"^([+-]?[0-9]+)\.0*$", "$1") if whole else F.col(f.name)
            cols.append(value.try_cast(f.dataType).alias(f.name))
            if f.name in SPECS[table].primary_key or (whole and f.name.endswith(("_id", "_key"))):
                failed.append(F.when(F.col(f.name).isNotNull() & value.try_cast(f.dataType).isNull(), F.lit(f.name)))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if check_keys:
        cols += [F.array_compact(F.array(F.lit(None).cast("string"), *failed)).alias(UNREADABLE), F.to_json(F.struct("*")).alias(LANDED)]
    return text.select(*cols)


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """File name, path, size and modification time of the files in ``folder`` ending in ``suffix``.

    This is file-system metadata only (what Spark's own file index lists on
    the driver), so zero-byte files are included.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix):
            rows.append((name, st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    df = spark.createDataFrame(rows, "file_name string, path string, size_bytes bigint, modified_ms bigint")
    return df.withColumn("modified_at", F.timestamp_millis("modified_ms")).drop("modified_ms")


def landing_profile(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """Per landing file: name, size, modification time and data rows (lines less the header, at least 0).

    Lines are counted by a distributed text read grouped by source file.
    """
    listing = list_files(spark, folder, suffix)
    lines = (
        spark.read.option("pathGlobFilter", f"*{suffix}")
        .text(folder)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        listing.join(lines, "file_name", "left")
        .select(
            "file_name",
            "size_bytes",
            "modified_at",
            F.greatest(F.coalesce("lines", F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("rows"),
        )
        .orderBy("file_name")
    )


def write_snapshots_csv(snapshots: DataFrame, folder: str) -> None:
    """Append headed UTF-8 CSV files in the fixed 18-column order; extra columns are not written.

    Texts may hold line breaks, so a reader can't split a file; no file has more than ``ROWS_PER_FILE`` rows.
    """
    (
        snapshots.select(*SNAPSHOT_COLUMNS)
        .write.mode("append")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", SNAPSHOT_TIME_FORMAT)
        .option("timeZone", "UTC")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def read_snapshots_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot CSV files read back with the snapshot table's types."""
    return (
        _csv_reader(spark, True)
        .option("timestampFormat", SNAPSHOT_TIME_FORMAT)
        .option("timeZone", "UTC")
        .schema(SCHEMAS["price_snapshots"])
        .option("enforceSchema", False)
        .csv(folder)
    )


def table_of_file(path: str) -> str | None:
    """The registered table a landing file feeds, from its file stem; None when unregistered."""
    stem = os.path.splitext(os.path.basename(path.rstrip("/")))[0]
    return stem if stem in SPECS else None


def _needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether a record may span lines, as then a line has an odd number of quotes, or a line is blank but not empty."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return bool(spark.read.text(path).where((quotes % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]+$")).head(1))


def file_sync(spark: SparkSession, path: str, warehouse: Warehouse) -> tuple[str, LoadResult] | None:
    """Load one arrived landing file into the table its stem names; unregistered files are ignored.

    Many tasks share a large file unless its records span lines.
    """
    table = table_of_file(path)
    if table is None:
        return None
    batch = read_landing_csv(spark, path, table, multiline=_needs_whole_files(spark, path), check_keys=True)
    return os.path.basename(path.rstrip("/")), load_table(batch, SPECS[table], warehouse)


def landing_load_outcomes(spark: SparkSession, path: str, table: str, warehouse: Warehouse) -> DataFrame:
    """Load a table's landing CSV file(s) into the warehouse and report each row's outcome and reasons."""
    return load_with_outcomes(read_landing_csv(spark, path, table, check_keys=True), SPECS[table], warehouse)
