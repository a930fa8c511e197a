"""Places of regular expressions in texts, with DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<no:int,kind:string,start:int,end:int,hit:string,before:string>"
BLOCK = 256


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step(before, item)`` of every item, where ``before`` is the result of the item before it, or ``first``.

    Appending copies an array, so results are gathered in blocks: 50,000 items
    cost little more time each than 50.
    """

    def of(items: Column) -> Column:
        def block(so_far: Column, number: Column) -> Column:
            begin = F.array(F.element_at(F.element_at(so_far, -1), -1))
            part = F.slice(items, number * BLOCK + 1, F.lit(BLOCK))
            return F.array_append(so_far, F.aggregate(part, begin, lambda done, item: F.array_append(done, step(F.element_at(done, -1), item))))

        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))
        return F.flatten(F.transform(F.aggregate(numbers, F.array(F.array(first)), block), lambda b: F.slice(b, 2, BLOCK)))

    # As the only element of an array, ``items`` is computed once and not for every block.
    return F.transform(F.array(items), of)[0]


def spans(text: Column, pattern: str, no: int, kind: str, keep: Callable[[Column], Column] | None = None, only_if: Column | None = None, before: int = 0) -> Column:
    """Leftmost non-overlapping matches of a Java pattern that pass ``keep``, as an array of spans.

    Places count code points; the end is exclusive.  ``no`` is the kind's place
    in the order of kinds.  ``only_if`` is a cheap condition without which the
    text has no match.  Each span brings along up to ``before`` characters of
    the text before it.  The pattern must not match an empty string.
    """
    has = text.rlike(pattern) if only_if is None else only_if & text.rlike(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def span(start: Column, end: Column, hit: Column, ahead: Column) -> Column:
        return F.struct(F.lit(no).alias("no"), F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), hit.alias("hit"), ahead.alias("before")).cast(SPAN)

    def following(last: Column, part: Column) -> Column:
        start = last["end"] + F.length(part["gap"])
        ahead = F.concat(last["before"], last["hit"], part["gap"]).substr(F.lit(-before), F.lit(before)) if before else F.lit("")
        return span(start, start + F.length(part["hit"]), part["hit"], ahead)

    matches = running(parts, span(F.lit(0), F.lit(0), F.lit(""), F.lit("")), following)
    wanted = F.filter(matches, lambda s: s["hit"].isNotNull() & (F.lit(True) if keep is None else keep(s["hit"])))
    return F.when(has, wanted).otherwise(no_spans())


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def by_start(spans: Column) -> Column:
    """Spans by start, then by the order of kinds."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["no"].alias("no"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])
