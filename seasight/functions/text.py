"""Text expressions for names, flags, prices, ratings, links and room classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters removed at either end (Spark's plain trim only removes spaces):
# ASCII whitespace, next line, no-break spaces, the Unicode spaces U+2000..U+200A,
# line and paragraph separators, narrow and medium math spaces, ideographic space.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Room classes: the first keyword found in the lower-cased room text wins.
ROOM_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("penthouse", "RT09"),
    ("suite", "RT08"),
    ("villa", "RT07"),
    ("family", "RT06"),
    ("connecting", "RT05"),
    ("deluxe", "RT04"),
    ("superior", "RT03"),
    ("oasis", "RT02"),
    ("standard", "RT01"),
)
DEFAULT_ROOM_CLASS = "RT01"

MONEY_NAME_PARTS = ("revenue", "cost", "price", "amount", "profit")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Text without leading and trailing whitespace of any kind."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def norm_name(c) -> Column:
    """Trimmed, lower-cased text; accents and Unicode composition are left alone."""
    return F.lower(trim_ws(c))


def digits(c) -> Column:
    """All ASCII digits of the text concatenated; NULL when there are none."""
    d = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(d != "", d)


def parse_flag(c) -> Column:
    """'true'/'1' to true and 'false'/'0' to false (trimmed, any case); else NULL."""
    v = F.lower(trim_ws(_col(c)))
    return F.when(v.isin("true", "1"), F.lit(True)).when(v.isin("false", "0"), F.lit(False))


def parse_rating(c) -> Column:
    """First ``digits[.,]digits`` run as DECIMAL(3,1), rounded half away from zero."""
    m = F.regexp_extract(_col(c), r"([0-9]+[.,][0-9]+)", 1)
    return F.when(m != "", F.regexp_replace(m, ",", ".")).try_cast("decimal(3,1)")


def strip_query(c) -> Column:
    """Everything before the first '?'."""
    return F.substring_index(_col(c), "?", 1)


def classify_room(c, keywords=ROOM_KEYWORDS, default: str = DEFAULT_ROOM_CLASS) -> Column:
    """Room class from an ordered keyword list; NULL or empty text gives NULL."""
    text = _col(c)
    low = F.lower(text)
    expr = None
    for word, code in keywords:
        cond = low.contains(word)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    expr = expr.otherwise(F.lit(default))
    return F.when(text.isNotNull() & (text != ""), expr)


def is_money_column(name: str, dtype) -> bool:
    """Numeric columns whose lower-cased name holds a money word (ids included)."""
    from pyspark.sql import types as T

    numeric = isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))
    return numeric and any(p in name.lower() for p in MONEY_NAME_PARTS)
