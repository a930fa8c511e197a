from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasight.plans import load
from seasight.tables import SPECS

ROW = st.tuples(
    st.sampled_from([20250601, 20250602, 20250230, 20990101, None]),
    st.sampled_from([1, 2, 12, None]),
    st.sampled_from([40, 500, None]),
    st.sampled_from([0, 3, None]),
    st.sampled_from([-1, 5, 212, 213, None]),
)
SCHEMA = "date_key int, room_type_id int, total_rooms_available int, out_of_order_rooms int, sellable_rooms int"


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(ROW, st.just((None, None, None, None, None))), min_size=0, max_size=25))
def test_load_counts_add_up_and_reload_inserts_nothing(spark, rows):
    batch = spark.createDataFrame(rows, SCHEMA)
    wh = load.new_warehouse(spark, "prop")
    rooms = spark.createDataFrame([(1, 40), (2, 46)], "room_type_id int, total_rooms int")
    load.load_table(rooms, SPECS["dim_room_type"], wh)
    spec = SPECS["room_inventory_daily"]
    first = load.load_table(batch, spec, wh)
    assert first.rows_read == len(rows)
    assert first.rows_read == first.blank_rows + first.inserted + first.skipped + first.rejected
    assert first.blank_rows == sum(1 for r in rows if all(v is None for v in r))
    stored = wh.read(spec.name)
    if stored is not None:
        assert stored.count() == first.inserted
        assert stored.where(F.col("sellable_rooms") > 212).count() == 0
        assert stored.where(F.col("room_type_id") == 12).count() == 0
    second = load.load_table(batch, spec, wh)
    assert second.inserted == 0
    assert second.skipped == first.inserted + first.skipped


def test_quarantine_needs_no_stored_rows(spark, monkeypatch):
    wh = load.new_warehouse(spark, "rejects")
    load.load_table(spark.createDataFrame([(1, 40)], "room_type_id int, total_rooms int"), SPECS["dim_room_type"], wh)
    spec = SPECS["room_inventory_daily"]
    load.load_table(spark.createDataFrame([(20250601, 1, 40, 0, 5)], SCHEMA), spec, wh)
    read, append = {}, wh.append

    def noted(table, df, *args, **kwargs):
        read[table] = [f for f in df.inputFiles() if f"/{spec.name}/" in f]
        append(table, df, *args, **kwargs)

    monkeypatch.setattr(wh, "append", noted)
    result = load.load_table(spark.createDataFrame([(20250601, 1, 40, 0, 5), (20250602, 12, 40, 0, 5)], SCHEMA), spec, wh)
    assert (result.skipped, result.rejected) == (1, 1)
    assert read[spec.name] and not read[f"{spec.name}_quarantine"]
    assert [r.room_type_id for r in wh.read(f"{spec.name}_quarantine").collect()] == [12]
