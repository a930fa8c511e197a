import os
import tempfile

from pyspark.sql import functions as F

from seasight.sources import landing
from seasight.tables import SNAPSHOT_COLUMNS


def test_csv_scan_types_and_text(spark):
    folder = tempfile.mkdtemp(prefix="landing-csv-")
    # Made-up landing files for the test: a BOM, quoted commas and quotes, blanks, a literal None.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8-sig", newline="") as f:
        f.write('id,name,big,flag\n1,"Hotel, Beach",2147483647," None"\n2,"Say ""hi""",,0\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("id,name,big,flag\n3,  Ocean  ,2147483648,\n")
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("id,name,big,flag\n")
    df = landing.csv_scan(spark, folder)
    types = dict(df.dtypes)
    assert types == {"id": "int", "name": "string", "big": "string", "flag": "string"}
    rows = {r.id: r for r in df.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].name == "Hotel, Beach" and rows[1].flag == " None"
    assert rows[2].name == 'Say "hi"' and rows[2].big is None and rows[2].flag == "0"
    assert rows[3].name == "  Ocean  " and rows[3].big == "2147483648" and rows[3].flag is None


def test_landing_profile_counts_lines(spark):
    folder = tempfile.mkdtemp(prefix="landing-profile-")
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write("a,b\n1,2\n3,4")  # the last line has no line break
    open(os.path.join(folder, "empty.csv"), "w").close()
    with open(os.path.join(folder, "h.csv"), "w") as f:
        f.write("a,b\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("x\n")
    got = [(r.file_name, r.size_bytes, r.rows) for r in landing.landing_profile(spark, folder).collect()]
    assert got == [("empty.csv", 0, 0), ("h.csv", 4, 0), ("t.csv", 11, 2)]


def test_columns_are_matched_by_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="landing csv ")
    # Made-up landing files with the same columns in another order, and one column missing.
    texts = {"a": "\ufeffroom_type_id,room_type_name\n1,Sea\n", "b 1%": "room_type_name,room_type_id\nHill,2.0\n", "c": "room_type_id\n3.5\n", "d": "", "e": "room_type_id,room_type_name\n4,Bay\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    rows = landing.read_landing_csv(spark, folder, "dim_room_type").select("room_type_id", "room_type_name").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "Sea"), (2, "Hill"), (4, "Bay"), (None, None)]
    assert sorted(r.room_type_name or "" for r in landing.csv_scan(spark, folder).collect()) == ["", "Bay", "Hill", "Sea"]


def test_unreadable_keys_are_rejected_with_their_text(spark, tmp_path):
    from seasight.plans import load
    from seasight.tables import SCHEMAS

    header = [f.name for f in SCHEMAS["room_revenue_daily"].fields]
    # Made-up postings: a text key, whole numbers with decimals, a key without parent, revenue on no rooms, an empty key.
    rows = {
        "a": ("20260301", "n/a", "x", "1", "0", "1", "5"), "b": ("20260301", "1.0", "3.0", "1", "0", "1", "5"),
        "c": ("20260301", "99", "1", "1", "0", "1", "5"), "d": ("20260301", "99", "1", "1", "0", "0", "5"),
        "e": ("", "", "1", "1", "0", "1", "5"), "f": ("2026-03-01", "", "", "", "", "0", "5"),
    }
    (tmp_path / "room_revenue_daily.csv").write_text("\n".join([",".join(header), *(",".join([k, *v, "", ""][: len(header)]) for k, v in rows.items())]) + "\n")
    wh = load.new_warehouse(spark, "keys")
    for name, n in (("room_type_id", 9), ("channel_id", 9), ("promotion_id", 9)):
        wh.append(f"dim_{name[:-3]}", spark.range(n).select(F.col("id").cast("int").alias(name)))
    got = {r.room_revenue_id: (r.outcome, r.reasons) for r in landing.landing_load_outcomes(spark, str(tmp_path), "room_revenue_daily", wh).collect()}
    assert got == {
        "a": ("rejected", ["unreadable:room_type_id", "unreadable:channel_id"]), "b": ("inserted", []), "c": ("rejected", ["orphan:room_type_id"]),
        "d": ("rejected", ["revenue_without_sales:gross_room_revenue"]), "e": ("inserted", []), "f": ("rejected", ["unreadable:date_key"]),
    }
    stored = {r.room_revenue_id: r.channel_id for r in wh.read("room_revenue_daily").collect()}
    assert stored == {"b": 3, "e": 1}
    kept = {r.room_revenue_id: r.landed_text for r in wh.read("room_revenue_daily_quarantine").collect()}
    assert kept.keys() == set("acdf") and '"room_type_id":"n/a"' in kept["a"]


def test_snapshot_files_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 10)
    folder = tempfile.mkdtemp(prefix="snapshots-csv-")
    rows = spark.range(25).coalesce(1).select(*[F.col("id").cast("string").alias(c) if c == "snapshot_id" else F.lit(None).cast("string").alias(c) for c in SNAPSHOT_COLUMNS])
    landing.write_snapshots_csv(rows, folder)
    assert len([name for name in os.listdir(folder) if name.endswith(".csv")]) == 3
    assert {int(r[0]) for r in landing.read_snapshots_csv(spark, folder).select("snapshot_id").collect()} == set(range(25))


def test_only_files_with_records_over_lines_are_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="landing-lines-")
    # Made-up landing files for the test.
    for name, text, whole in (("one", 'a,b\n1,"x, ""y"""\n\n2,z\n', False), ("two", 'a,b\n1,"x\ny"\n', True), ("three", "a\n1\n \n", True)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
        assert landing._needs_whole_files(spark, os.path.join(folder, name)) == whole
