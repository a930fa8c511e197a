"""Data-quality rules applied while loading: clamping, row rules and quarantine tags.

Rules attach to column names, not tables: a rule whose columns a table lacks
is skipped.  Every rule is a Column predicate wrapped so that a null
comparison never flags a row, and all rules of a table evaluate in one
projection inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasight.functions import is_money_column, money

REVENUE_COLUMNS = ("gross_room_revenue", "listed_room_revenue", "net_room_revenue")
MAX_SELLABLE_ROOMS = 212


def money_columns(df: DataFrame) -> list[str]:
    """Numeric columns whose name marks them as money (ids such as ``cost_category_id`` included)."""
    return [f.name for f in df.schema.fields if is_money_column(f.name, f.dataType)]


def clamp_negative_money(df: DataFrame, columns: list[str] | None = None, as_decimal: bool = True) -> DataFrame:
    """Set negative values to 0 in money columns, keeping every row; nulls stay null.

    Fractional columns become DECIMAL(15,2) when ``as_decimal``; integer columns keep their type.
    Clamping uses ``when`` rather than ``greatest``, which would turn null into 0.
    """
    cols = money_columns(df) if columns is None else columns
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        fractional = isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType))
        v = money(c) if as_decimal and fractional else F.col(c)
        target = "decimal(15,2)" if as_decimal and fractional else dtype
        out[c] = F.when(v < 0, F.lit(0)).otherwise(v).cast(target)
    return df.withColumns(out) if out else df


@dataclass(frozen=True)
class Rule:
    """A named row rule: ``predicate`` flags offending rows; ``column`` names the column it judges."""

    name: str
    column: str | None
    needs: tuple[str, ...]
    predicate: Column

    def tag(self) -> str:
        return f"{self.name}:{self.column}" if self.column else self.name


def row_rules(columns, max_rooms: int = MAX_SELLABLE_ROOMS) -> list[Rule]:
    """The row rules that apply to a table with these columns, in reporting order."""
    have = set(columns)
    rules = []
    for c in REVENUE_COLUMNS:
        if {"rooms_sold", c} <= have:
            rules.append(
                Rule("revenue_without_sales", c, ("rooms_sold", c), (F.col("rooms_sold") == 0) & (F.col(c) > 0))
            )
    if "sellable_rooms" in have:
        rules.append(Rule("over_capacity", None, ("sellable_rooms",), F.col("sellable_rooms") > max_rooms))
    if {"rooms_sold", "total_rooms_available"} <= have:
        rules.append(
            Rule(
                "overbooked",
                None,
                ("rooms_sold", "total_rooms_available"),
                F.col("rooms_sold") > F.col("total_rooms_available"),
            )
        )
    return rules


def flagged(rule: Rule) -> Column:
    """True only when the rule's comparison is true; nulls never flag."""
    return F.coalesce(rule.predicate, F.lit(False))


def violation_tags(rules: list[Rule]) -> Column:
    """ARRAY of the tags of every rule the row breaks, in rule order; empty when clean."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(flagged(r), F.lit(r.tag())) for r in rules]))


def rule_revenue_without_sales(revenue: DataFrame) -> DataFrame:
    """One finding per posting and revenue column claiming revenue on zero rooms sold."""
    rules = [r for r in row_rules(revenue.columns) if r.name == "revenue_without_sales"]
    findings = F.array_compact(
        F.array(
            *[
                F.when(flagged(r), F.struct(F.lit(r.column).alias("column_name"), money(r.column).alias("value")))
                for r in rules
            ]
        )
    )
    return revenue.select("room_revenue_id", F.explode(findings).alias("f")).select(
        "room_revenue_id", "f.column_name", "f.value"
    )


def rule_over_capacity(inventory: DataFrame, max_rooms: int = MAX_SELLABLE_ROOMS) -> DataFrame:
    """Inventory rows whose sellable rooms exceed ``max_rooms``."""
    rule = row_rules(["sellable_rooms"], max_rooms)[0]
    return inventory.where(flagged(rule)).select("date_key", "room_type_id", "sellable_rooms")


def rule_overbooked(rows: DataFrame) -> DataFrame:
    """Rows holding both rooms sold and rooms available where more rooms were sold than available."""
    rule = [r for r in row_rules(rows.columns) if r.name == "overbooked"][0]
    return rows.where(flagged(rule))


def quarantine_split(df: DataFrame, key: str = "room_revenue_id", max_rooms: int = MAX_SELLABLE_ROOMS) -> DataFrame:
    """Clamp, then tag each row once: ``rejected`` with its violation tags, or ``clean``."""
    clamped = clamp_negative_money(df)
    tags = violation_tags(row_rules(clamped.columns, max_rooms))
    return clamped.select(
        key,
        F.when(F.size(tags) > 0, "rejected").otherwise("clean").alias("outcome"),
        tags.alias("violations"),
    )


def finding_checks(columns_types, max_rooms: int = MAX_SELLABLE_ROOMS) -> list[tuple[str, str | None, Column]]:
    """(rule, column, offending-row predicate) for every quality finding a table can have."""
    fields = list(columns_types)
    money_cols = [n for n, t in fields if is_money_column(n, t)]
    checks: list[tuple[str, str | None, Column]] = [
        ("negative_money", c, F.coalesce(F.col(c) < 0, F.lit(False))) for c in money_cols
    ]
    checks += [(r.name, r.column, flagged(r)) for r in row_rules([n for n, _ in fields], max_rooms)]
    return checks


def finding_counts(df: DataFrame, checks) -> list[Column]:
    """One ``count_if`` per finding; all evaluate in a single aggregation."""
    return [F.count_if(p).alias(f"c{i}") for i, (_, _, p) in enumerate(checks)]


def findings_from_counts(counts: DataFrame, table_name: str, checks) -> DataFrame:
    """Turn the one-row count table into one row per rule and column."""
    rows = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(col).cast("string").alias("column_name"),
                F.col(f"c{i}").alias("offending_rows"),
            )
            for i, (rule, col, _) in enumerate(checks)
        ]
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(rows))


def with_table_status(findings: DataFrame) -> DataFrame:
    # A table contributes a handful of rule rows, so this window is small.
    errors = F.count_if(F.col("offending_rows") > 0).over(Window.partitionBy("table_name"))
    out = findings.withColumn("error_count", errors)
    return out.withColumn("table_status", F.when(F.col("error_count") > 0, "warning").otherwise("ok"))


def not_blank(columns) -> Column:
    """True for rows with at least one non-null field."""
    return ~reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])


def quality_findings(df: DataFrame, table_name: str, max_rooms: int = MAX_SELLABLE_ROOMS) -> DataFrame:
    """Offending-row counts per rule and column of one table, computed in a single aggregation.

    Negative money is judged on the values as given (before any clamping).
    """
    df = df.where(not_blank(df.columns))
    checks = finding_checks([(f.name, f.dataType) for f in df.schema.fields], max_rooms)
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, rule string, column_name string, offending_rows bigint"
        )
    return findings_from_counts(df.agg(*finding_counts(df, checks)), table_name, checks)


def quality_report(tables: dict[str, DataFrame], max_rooms: int = MAX_SELLABLE_ROOMS) -> DataFrame:
    """Per table, rule and column: offending rows, the table's number of findings and its status."""
    parts = [quality_findings(df, name, max_rooms) for name, df in tables.items()]
    return with_table_status(reduce(DataFrame.unionByName, parts))
