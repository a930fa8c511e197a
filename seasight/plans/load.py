"""Loading landing tables into the warehouse: rules, key checks and key-based appends.

One table load is one lazy plan that tags every input row with an outcome
(``blank``, ``rejected``, ``skipped`` or ``inserted``) and its reasons.  A live
load appends the new rows and observes the outcome counts in that same job,
so the counts describe exactly what was written; rejected rows, which do not
depend on the stored keys, then go to the table's quarantine.  A preview runs
the same plan as one aggregation and writes nothing.  Keys never travel to
the driver; only the outcome counts do.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seasight.functions import date_key
from seasight.operators.calendar import DEFAULT_FIRST, DEFAULT_LAST
from seasight.operators.conform import conform_snapshots, normalize_flags
from seasight.operators.keys import KeyCheck, drop_markers, mark_orphans, stored_hits
from seasight.operators.quality import (
    MAX_SELLABLE_ROOMS,
    clamp_negative_money,
    flagged,
    money_columns,
    row_rules,
    violation_tags,
)
from seasight.session import shared_dir
from seasight.tables import CALENDAR, LOAD_ORDER, SPECS, TableSpec

RESULT_COLUMNS = ("table_name", "rows_read", "blank_rows", "inserted", "skipped", "rejected", "status")
RESULT_SCHEMA = (
    "table_name string, rows_read bigint, blank_rows bigint, inserted bigint, skipped bigint, rejected bigint, status string"
)


@dataclass
class LoadResult:
    table_name: str
    rows_read: int = 0
    blank_rows: int = 0
    inserted: int = 0
    skipped: int = 0
    rejected: int = 0
    status: str = "empty"
    errors: int = 0
    reason: str | None = None  # of an error

    def row(self) -> tuple:
        d = asdict(self)
        return tuple(d[c] for c in RESULT_COLUMNS)


STORED_MONTH = "stored_month"
FEW_KEYS = 100_000  # so many stored keys are sent to every task, instead of dealing out a batch's rows to meet them
# What a reader of text files may add to a batch: the key columns whose text is no key, and the row's text.
UNREADABLE, LANDED = "_unreadable", "_landed"


def stored_month(df: DataFrame, column: str) -> Column:
    """The month of a date or yyyyMMdd column as a number like 202605; 0 where there is none."""
    c = F.col(column)
    number = F.floor(c / 100) if isinstance(df.schema[column].dataType, NumericType) else F.year(c) * 100 + F.month(c)
    return F.coalesce(number.cast("int"), F.lit(0)).alias(STORED_MONTH)


def key_code(key: tuple[str, ...], known: DataFrame | None = None) -> Column:
    """A hash of a row's key: 64 bits, or 32 where the hashes ``known`` were stored so."""
    short = known is not None and dict(known.dtypes)["code"] == "int"
    return (F.hash if short else F.xxhash64)(*[F.col(k) for k in key]).alias("code")


class Warehouse:
    """Tables of one catalog database whose files live under a chosen folder.

    Tables that grow are partitioned by month (``TableSpec.month_of``).  Beside
    each lies ``<table>_keys`` with the month and a short hash of every stored
    key, one partition per append: it tells a load which months can hold the
    keys of its batch, and later steps which months an append has touched.  It
    is written before the rows, so a failed append leaves hashes without rows,
    which cost a needless look, and never rows without hashes.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def ensure(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str, months: list[int] | None = None) -> DataFrame | None:
        """The stored table, its file listing refreshed (a stream may have appended from another session).

        With ``months``, only the partitions of those months are read.
        """
        if not self.exists(table):
            return None
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        stored = self.spark.table(self.name(table))
        if months is not None and STORED_MONTH in stored.columns:
            stored = stored.where(F.col(STORED_MONTH).isin(months))
        return stored.drop(STORED_MONTH)

    def by_month(self, table: str) -> bool:
        return self.exists(table) and STORED_MONTH in self.spark.table(self.name(table)).columns

    def keys_by_month(self, spec: TableSpec, batch: DataFrame) -> dict[int, int] | None:
        """The months whose partitions can hold keys of ``batch``, with how many; None if the table isn't kept by month."""
        known = self.read(f"{spec.name}_keys") if self.by_month(spec.name) else None
        if known is None:
            return None
        codes = batch.select(key_code(spec.primary_key, known)).distinct()
        return {r["month"]: r["keys"] for r in known.join(codes, "code", "left_semi").groupBy("month").agg(F.count(F.lit(1)).alias("keys")).collect()}

    def months_holding(self, spec: TableSpec, batch: DataFrame) -> list[int] | None:
        """The months whose partitions can hold keys of ``batch``; None if the table isn't kept by month."""
        found = self.keys_by_month(spec, batch)
        return None if found is None else sorted(found)

    def rows_like(self, spec: TableSpec, batch: DataFrame) -> DataFrame | None:
        """The stored rows among which all with a key of ``batch`` are."""
        return self.read(spec.name, self.months_holding(spec, batch)) if self.exists(spec.name) else None

    def note_keys(self, spec: TableSpec, rows: DataFrame) -> None:
        """Add the months and key hashes of ``rows`` that aren't noted yet."""
        name = f"{spec.name}_keys"
        known = self.read(name)
        codes = rows.select(stored_month(rows, spec.month_of).alias("month"), key_code(spec.primary_key, known))
        if known is not None:
            codes = codes.distinct().join(known, ["month", "code"], "left_anti")
        codes.withColumn("load_id", F.lit(uuid.uuid4().hex)).write.mode("append").partitionBy("load_id").saveAsTable(self.name(name))

    def append(self, table: str, df: DataFrame, rows: int | None = None, keys_of: DataFrame | None = None) -> None:
        """Append a batch, creating database and table when absent; an empty batch writes nothing.

        ``rows``, when the caller already knows it, saves the emptiness check;
        ``rows=-1`` writes without checking (the table is created even if empty).
        ``keys_of`` holds at least the keys of ``df`` and is cheaper to compute.
        """
        if rows is None and df.isEmpty():
            return
        if rows == 0:
            return
        self.ensure()
        spec = SPECS.get(table)
        if spec and spec.month_of in df.columns and (self.by_month(table) or not self.exists(table)):
            self.note_keys(spec, df if keys_of is None else keys_of)
            placed = df.withColumn(STORED_MONTH, stored_month(df, spec.month_of))
            # A first load has many months, and every task would write a file for each.
            placed = placed if self.exists(table) else placed.hint("rebalance", STORED_MONTH)
            placed.write.mode("append").format("parquet").partitionBy(STORED_MONTH).saveAsTable(self.name(table))
        else:
            df.write.mode("append").format("parquet").saveAsTable(self.name(table))

    def replace_months(self, table: str, df: DataFrame, month_of: str) -> None:
        """Put ``df`` in place of the months it has rows of; Spark removes their old files, other months stay as they are."""
        place = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").first()["data_type"]
        placed = df.withColumn(STORED_MONTH, stored_month(df, month_of)).hint("rebalance", STORED_MONTH)
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(STORED_MONTH).parquet(place)
        self.spark.catalog.recoverPartitions(f"{self.database}.{table}")

    def replace(self, table: str, df: DataFrame, month_of: str | None = None) -> None:
        """Give a table new contents: they are written aside, then the table's name is pointed at them.

        Until then readers find the old contents, also when the write fails.  Only new columns
        or types, and tables kept by month, need the table to be created anew.  The old files stay for running readers.
        With ``month_of`` the new table is partitioned by the month of that date column.
        """
        self.ensure()
        home = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        path = f"{home}/{table}-{uuid.uuid4().hex[:12]}"
        if month_of:
            df = df.withColumn(STORED_MONTH, stored_month(df, month_of))
            df.hint("rebalance", STORED_MONTH).write.partitionBy(STORED_MONTH).parquet(path)
        else:
            df.write.parquet(path)
        stored = self.read(table) if not month_of and not self.by_month(table) else None
        if stored is not None and [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in df.schema]:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.catalog.createTable(f"{self.database}.{table}", path=path, source="parquet")
            if month_of:
                self.spark.catalog.recoverPartitions(f"{self.database}.{table}")


def calendar_keys(spark: SparkSession, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """The yyyyMMdd keys of the stay span; a few hundred rows, safe to broadcast."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))).alias("d")
    )
    return F.broadcast(days.select(date_key("d").alias("date_key")))


class ParentView:
    """What each parent table holds at this point of a run (stored rows plus, in a preview, pending ones)."""

    def __init__(self, warehouse: Warehouse, first=DEFAULT_FIRST, last=DEFAULT_LAST):
        self.warehouse = warehouse
        self.pending: dict[str, DataFrame] = {}
        self.first, self.last = first, last

    def keys(self, parent: str, column: str) -> DataFrame | None:
        if parent == CALENDAR:
            return calendar_keys(self.warehouse.spark, self.first, self.last)
        stored = self.warehouse.read(parent)
        parts = [d.select(column) for d in (stored, self.pending.get(parent)) if d is not None]
        return reduce(DataFrame.unionByName, parts) if parts else None


def _key_checks(spec: TableSpec, df: DataFrame, parents: ParentView, strict: bool) -> list[KeyCheck]:
    checks = []
    for fk in spec.foreign_keys:
        if fk.column not in df.columns:
            continue
        keys = parents.keys(fk.parent, fk.parent_column)
        if keys is None or (fk.parent != CALENDAR and keys.isEmpty()):
            if strict:
                raise ValueError(f"parent {fk.parent} of {spec.name}.{fk.column} is empty or missing")
            continue
        # Dimensions and the calendar are small; other parents grow with the data.
        grows = fk.parent != CALENDAR and not fk.parent.startswith("dim_")
        checks.append(KeyCheck(fk.column, keys, narrow=grows))
    return checks


def tag_batch(
    batch: DataFrame,
    spec: TableSpec,
    stored: DataFrame | None,
    checks: list[KeyCheck],
    max_rooms: int = MAX_SELLABLE_ROOMS,
    few_stored: bool = False,
) -> DataFrame:
    """Every input row with ``_outcome``, ``_violations`` and the finding flags used for error counts.

    ``few_stored`` tells that ``stored`` holds at most ``FEW_KEYS`` keys of the batch.
    """
    landed = [c for c in (UNREADABLE, LANDED) if c in batch.columns]
    cols = [c for c in batch.columns if c not in landed]
    money_cols = money_columns(batch)
    unreadable = F.transform(UNREADABLE, lambda c: F.concat(F.lit("unreadable:"), c)) if landed else F.array().cast("array<string>")
    blank = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols]) & (F.size(unreadable) == 0)
    pre = batch.select(
        "*",
        blank.alias("_blank"),
        F.array_compact(F.array(*[F.when(F.col(c) < 0, F.lit(c)) for c in money_cols])).alias("_negative")
        if money_cols
        else F.array().cast("array<string>").alias("_negative"),
    )
    if spec.name == "price_snapshots":
        typed = clamp_negative_money(conform_snapshots(pre, False, ("_blank", "_negative", *landed)), money_cols)
    else:
        typed = clamp_negative_money(normalize_flags(pre), money_cols)
    rules = row_rules(cols, max_rooms)
    marked, orphan = mark_orphans(typed, checks)
    rule_tags = violation_tags(rules)
    fk_tags = (
        F.array_compact(F.array(*[F.when(p, F.lit(f"orphan:{c.column}")) for p, c in zip(orphan, checks)]))
        if checks
        else F.array().cast("array<string>")
    )
    tagged = drop_markers(
        marked.select("*", rule_tags.alias("_rule_tags"), fk_tags.alias("_fk_tags")), checks
    )
    tagged = tagged.withColumn("_violations", F.concat(unreadable, "_rule_tags", "_fk_tags"))
    is_stored = F.lit(False)
    if stored is not None and spec.primary_key:
        # One left join against the stored keys this batch holds; nulls in a key match nulls.
        key = spec.primary_key
        sk = stored_hits(tagged, stored, key).withColumn("_stored", F.lit(True))
        cond = reduce(lambda a, b: a & b, [tagged[k].eqNullSafe(sk[f"_s_{k}"]) for k in key])
        tagged = tagged.join(F.broadcast(sk) if few_stored else sk, cond, "left").drop(*[f"_s_{k}" for k in key])
        is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    outcome = (
        F.when(F.col("_blank"), "blank")
        .when(F.size("_violations") > 0, "rejected")
        .when(is_stored, "skipped")
        .otherwise("inserted")
    )
    return tagged.withColumn("_outcome", outcome).drop("_stored")


def _tag_against(warehouse: Warehouse, batch: DataFrame, spec: TableSpec, checks: list[KeyCheck], max_rooms: int = MAX_SELLABLE_ROOMS) -> DataFrame:
    """``tag_batch`` with the rows that ``warehouse`` holds."""
    found = warehouse.keys_by_month(spec, batch)
    stored = warehouse.read(spec.name, None if found is None else sorted(found))
    return tag_batch(batch, spec, stored, checks, max_rooms, found is not None and sum(found.values()) <= FEW_KEYS)


INTERNAL = ("_blank", "_negative", "_rule_tags", "_fk_tags", "_violations", "_outcome", UNREADABLE, LANDED)


def _finding_counts(tagged: DataFrame, spec_cols: list[str], money_cols: list[str], rules, checks) -> list[Column]:
    """count_if per possible finding, over the non-blank rows; a finding counts once when above 0."""
    nb = ~F.col("_blank")
    out = [F.count_if(nb & F.array_contains("_negative", c)).alias(f"neg:{c}") for c in money_cols]
    out += [F.count_if(nb & F.array_contains("_rule_tags", r.tag())).alias(f"rule:{r.tag()}") for r in rules]
    out += [F.count_if(nb & F.array_contains("_fk_tags", f"orphan:{c.column}")).alias(f"fk:{c.column}") for c in checks]
    return out


def load_table(
    batch: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    parents: ParentView | None = None,
    preview: bool = False,
    strict: bool = False,
    max_rooms: int = MAX_SELLABLE_ROOMS,
) -> LoadResult:
    """Load one batch into ``warehouse``: rules, key checks, then append rows with new keys.

    Returns the counts.  In a live load, inserted rows are appended to the
    table and rejected rows, with their reasons, to ``<table>_quarantine``,
    unless an earlier load has put them there.
    In a preview nothing is written and the would-be rows are remembered in
    ``parents`` so that child tables see them as a live run would.
    """
    spark = batch.sparkSession
    parents = parents or ParentView(warehouse)
    cols = [c for c in batch.columns if c not in (UNREADABLE, LANDED)]
    money_cols = money_columns(batch)
    rules = row_rules(cols, max_rooms)
    checks = _key_checks(spec, batch, parents, strict)
    tagged = _tag_against(warehouse, batch, spec, checks, max_rooms)
    metrics = [
        F.count(F.lit(1)).alias("rows_read"),
        *[F.count_if(F.col("_outcome") == o).alias(o) for o in ("blank", "inserted", "skipped", "rejected")],
        F.count_if(F.size("_rule_tags") > 0).alias("rule_rejected"),
        *_finding_counts(tagged, cols, money_cols, rules, checks),
    ]
    data_cols = [c for c in tagged.columns if c not in INTERNAL]
    write_failed, reason = False, None
    if preview:
        stats = tagged.agg(*metrics).collect()[0].asDict()
    else:
        # The counts are observed while the new rows are appended, in the same
        # job, so they describe exactly the rows that were written.
        obs = Observation(f"load_{spec.name}_{uuid.uuid4().hex[:8]}")
        observed = tagged.observe(obs, *metrics)
        try:
            warehouse.append(spec.name, observed.where(F.col("_outcome") == "inserted").select(*data_cols), rows=-1, keys_of=batch)
        except Exception as error:
            write_failed, reason = True, str(error)
        try:
            stats = None if write_failed else dict(obs.get)
        except Exception:  # Spark keeps no metrics of a plan that it finds to be empty on the way
            stats = None
        # Without new rows the stored keys are as before, so counting again gives the same.
        stats = stats or tagged.agg(*metrics).collect()[0].asDict()
    result = LoadResult(
        spec.name,
        rows_read=stats["rows_read"],
        blank_rows=stats["blank"],
        inserted=0 if write_failed else stats["inserted"],
        skipped=stats["skipped"],
        rejected=stats["rejected"],
    )
    result.errors = sum(1 for k, v in stats.items() if ":" in k and v > 0)
    nonblank = result.rows_read - result.blank_rows
    if nonblank == 0:
        result.status = "empty"
    elif stats["rule_rejected"] == nonblank:
        result.status = "business_rule_violation_all"
    elif result.rejected == nonblank:
        result.status = "fk_violation_all"
    else:
        result.status = "ok"
    if preview:
        parents.pending[spec.name] = tagged.where(F.col("_outcome") == "inserted").select(*data_cols)
        return result
    if write_failed:
        result.status, result.reason = "error", reason
        result.errors += 1
        return result
    try:
        # Rejection does not depend on the stored keys, so the rejected rows
        # are computed again without looking those up.
        text = F.col(LANDED) if LANDED in batch.columns else F.lit(None).cast("string")
        rejected = tag_batch(batch, spec, None, checks, max_rooms).where(F.col("_outcome") == "rejected").select(*data_cols, F.col("_violations").alias("violations"), text.alias("landed_text"))
        quarantine = f"{spec.name}_quarantine"
        known = warehouse.read(quarantine) if result.rejected else None
        if known is not None:
            rejected = rejected.select(*known.columns)
            # A row that comes again is already there.
            row = F.md5(F.to_json(F.struct(*[c for c in known.columns if c != "violations"])))
            rejected = rejected.withColumn("_row", row).join(known.select(row.alias("_row")), "_row", "left_anti").drop("_row")
        warehouse.append(quarantine, rejected, result.rejected)
    except Exception as error:
        result.status, result.reason = "error", str(error)
        result.errors += 1
    return result


def load_with_outcomes(batch: DataFrame, spec: TableSpec, warehouse: Warehouse) -> DataFrame:
    """Load a batch and tell what became of each of its rows: the primary key, ``outcome`` and ``reasons``.

    A rejected row has the reasons of the first kind that applies: unreadable
    keys, broken rules, or keys without a parent.
    """
    shared_dir(warehouse.spark)
    checks = _key_checks(spec, batch, ParentView(warehouse), False)
    tagged = _tag_against(warehouse, batch, spec, checks).where(~F.col("_blank"))
    unreadable = F.filter("_violations", lambda v: v.startswith("unreadable:"))
    reasons = F.when(F.size(unreadable) > 0, unreadable).when(F.size("_rule_tags") > 0, F.col("_rule_tags")).otherwise(F.col("_fk_tags"))
    # Stored before the load, as afterwards the new keys would count as known.
    outcomes = tagged.select(*spec.primary_key, F.col("_outcome").alias("outcome"), reasons.alias("reasons")).checkpoint()
    result = load_table(batch, spec, warehouse)
    if result.status == "error":
        raise RuntimeError(f"{spec.name} was not loaded: {result.reason}")
    return outcomes


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """Load results as a DataFrame, one row per table."""
    return spark.createDataFrame([r.row() for r in results], RESULT_SCHEMA)


def load_waves(order: tuple[TableSpec, ...]) -> list[list[TableSpec]]:
    """Tables grouped by depth in the foreign-key graph: every parent sits in an earlier wave."""
    names = {t.name for t in order}
    depth: dict[str, int] = {}
    for spec in order:  # the order lists parents first
        parents = [fk.parent for fk in spec.foreign_keys if fk.parent in names]
        depth[spec.name] = 1 + max((depth[p] for p in parents), default=-1)
    waves: dict[int, list[TableSpec]] = {}
    for spec in order:
        waves.setdefault(depth[spec.name], []).append(spec)
    return [waves[d] for d in sorted(waves)]


def load_all(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    warehouse: Warehouse,
    preview: bool = False,
    order: tuple[TableSpec, ...] = LOAD_ORDER,
    parallel: int = 4,
) -> list[LoadResult]:
    """Load every registered table present in ``inputs``, parents first, continuing after errors.

    Tables of one wave (no foreign key between them) are submitted as
    concurrent Spark jobs; a wave starts when the previous one has finished.
    Results come back in load order.
    """
    parents = ParentView(warehouse)
    if not preview:
        warehouse.ensure()

    def one(spec: TableSpec) -> LoadResult:
        try:
            return load_table(inputs[spec.name], spec, warehouse, parents, preview=preview)
        except Exception as error:
            return LoadResult(spec.name, status="error", errors=1, reason=str(error))

    done: dict[str, LoadResult] = {}
    present = tuple(s for s in order if s.name in inputs)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for wave in load_waves(present):
            for spec, result in zip(wave, pool.map(one, wave)):
                done[spec.name] = result
    return [done[s.name] for s in present]


def load_summary(spark: SparkSession, results: list[LoadResult], warehouse: Warehouse | None = None, run_id: str | None = None) -> DataFrame:
    """Inserted, skipped and error totals per table plus an ``ALL`` row; stored as an audit record when a warehouse is given."""
    rows = [(r.table_name, r.inserted, r.skipped, r.errors, "warning" if r.errors else "ok") for r in results]
    total_errors = sum(r.errors for r in results)
    rows.append(
        (
            "ALL",
            sum(r.inserted for r in results),
            sum(r.skipped for r in results),
            total_errors,
            "warning" if total_errors else "ok",
        )
    )
    df = spark.createDataFrame(rows, "table_name string, inserted bigint, skipped bigint, errors bigint, status string")
    if warehouse is not None:
        audit = df.withColumn("run_id", F.lit(run_id or uuid.uuid4().hex)).withColumn("recorded_at", F.current_timestamp())
        warehouse.append("load_audit", audit)
    return df


def new_warehouse(spark: SparkSession, prefix: str = "warehouse") -> Warehouse:
    """An empty warehouse database whose files live in a fresh folder under the shared folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, name, f"{shared_dir(spark)}/{name}.db")


__all__ = ["LoadResult", "Warehouse", "load_table", "load_all", "load_summary", "results_frame", "new_warehouse", "SPECS"]
