"""Typing of landed tables: blank rows, flags and the warehouse types of snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasight.functions import money, parse_flag, trim_ws
from seasight.tables import SNAPSHOT_COLUMNS

FLAG_COLUMNS = ("is_sold_out", "breakfast_included")


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose fields are all null; every other row stays as it is."""
    return df.na.drop(how="all")


def normalize_flags(df: DataFrame, columns=FLAG_COLUMNS) -> DataFrame:
    """Give the flag columns that are present one BOOLEAN type.

    ``true``/``1`` become true and ``false``/``0`` false (trimmed, any case);
    null, empty and any other text become null.  No row is removed.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: _as_flag(df, c) for c in present}) if present else df


def _as_flag(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, T.BooleanType):
        return F.col(c)
    return parse_flag(F.col(c).cast("string"))


def _text(df: DataFrame, c: str) -> Column:
    return F.col(c).cast("string")


def _is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def _typed(df: DataFrame, c: str, target: str) -> tuple[Column, Column]:
    """(converted value, failed?) for one column cast by name."""
    src = df.schema[c].dataType
    if target == "money":
        if isinstance(src, T.StringType):
            value = F.col(c).try_cast("decimal(15,2)")
            return value, ~_is_blank(F.col(c)) & value.isNull()
        value = money(c)
        return value, F.col(c).isNotNull() & value.isNull()
    if target == "rating":
        text = F.regexp_replace(_text(df, c), ",", ".")
        value = text.try_cast("decimal(3,1)")
        return value, ~_is_blank(F.col(c).cast("string")) & value.isNull()
    if target == "flag":
        if isinstance(src, T.BooleanType):
            return F.col(c), F.lit(False)
        value = parse_flag(_text(df, c))
        return value, ~_is_blank(_text(df, c)) & value.isNull()
    if target == "int":
        if isinstance(src, (T.IntegerType, T.ShortType, T.ByteType)):
            return F.col(c).cast("int"), F.lit(False)
        value = F.col(c).try_cast("int")
        return value, F.col(c).isNotNull() & ~_is_blank(_text(df, c)) & value.isNull()
    return F.col(c), F.lit(False)


SNAPSHOT_TARGETS = {
    "listed_price_vnd": "money",
    "discounted_price_vnd": "money",
    "rating_score": "rating",
    "is_sold_out": "flag",
    "checkin_date_key": "int",
    "search_los": "int",
    "hotel_id": "int",
}


def conform_snapshots(df: DataFrame, with_failures: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give landed snapshots their warehouse types, matching columns by name.

    Prices become DECIMAL(15,2); the rating reads ``,`` as ``.`` and becomes
    DECIMAL(3,1) (half away from zero, so ``9.25`` is 9.3); the sold-out flag
    becomes BOOLEAN; keys and stay length become INT.  Text is left as it is.
    A non-empty value that does not convert becomes null and its column name
    is listed, ascending, in ``cast_failures``.
    """
    values, failures = {}, []
    for c in SNAPSHOT_COLUMNS:
        target = SNAPSHOT_TARGETS.get(c)
        if target is None:
            values[c] = F.col(c)
            continue
        value, failed = _typed(df, c, target)
        values[c] = value
        failures.append(F.when(failed, F.lit(c)))
    cols = [values[c].alias(c) for c in SNAPSHOT_COLUMNS] + [F.col(c) for c in keep]
    if with_failures:
        # Names go in ascending order, so the sorted array needs no runtime sort.
        ordered = [f for _, f in sorted(zip([c for c in SNAPSHOT_COLUMNS if c in SNAPSHOT_TARGETS], failures))]
        cols.append(F.array_compact(F.array(*ordered)).alias("cast_failures"))
    return df.select(*cols)
