import pathlib

LIB = pathlib.Path(__file__).resolve().parent.parent / "seasight"


def _sources():
    return [(p, p.read_text(encoding="utf-8")) for p in LIB.rglob("*.py")]


def test_library_names_no_data_folder():
    for path, text in _sources():
        assert "/root/" not in text and "testdata" not in text, path


def test_no_lineage_shortcuts():
    for path, text in _sources():
        assert "localCheckpoint" not in text, path
        assert "crossJoin" not in text, path
