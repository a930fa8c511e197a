from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasight.functions import classify_room, ratio
from seasight.functions.text import ROOM_KEYWORDS


def _ratio_python(num: Decimal, den: int, scale: int, factor: int) -> float:
    if den <= 0:
        return 0.0
    q = (num * factor / Decimal(den)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(-5, 10**6)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([0, 1, 2]),
    st.sampled_from([1, 100]),
)
def test_ratio_rounds_half_away_from_zero(spark, rows, scale, factor):
    data = [(Decimal(n).scaleb(-2), d) for n, d in rows]
    df = spark.createDataFrame(data, "num decimal(15,2), den int")
    got = [r[0] for r in df.select(ratio("num", "den", scale, factor)).collect()]
    want = [_ratio_python(n, d, scale, factor) for n, d in data]
    assert got == want


def _room_python(text):
    if text is None or text == "":
        return None
    low = text.lower()
    for word, code in ROOM_KEYWORDS:
        if word in low:
            return code
    return "RT01"


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(alphabet=st.sampled_from(list("SuiteDlxFamyPnhoVLC vịệ\t")), max_size=20),
            st.sampled_from(["Sky Penthouse", "junior SUITE", "Pool Villa", "  ", "", "Deluxe Family Room"]),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_room_classes_follow_keyword_order(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "room string")
    got = [r[0] for r in df.select(classify_room(F.col("room"))).collect()]
    assert got == [_room_python(t) for t in texts]
