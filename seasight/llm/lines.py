"""Removal of runs of lines that also stand earlier in the corpus, by winnowed line hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from seasight.llm.passages import Units, covered, with_repeats
from seasight.llm.sizes import in_slices


def _lines(text: str | None, run_lines: int, run_words: int) -> list[bytes]:
    """Lines with text, without the white space around them.

    One of ``run_words`` or more words is followed by marked copies, which end
    in line breaks, so that it fills a window of ``run_lines`` units by itself.
    """
    units = []
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        if line := line.strip():
            units.append(line)
            if len(line) >= 2 * run_words - 1 and len(line.split(None, run_words - 1)) == run_words:
                units += [line + b"\n" * k for k in range(1, run_lines)]
    return units


def remove_repeated_lines(docs: DataFrame, run_lines: int = 2, run_words: int = 50) -> DataFrame:
    """``docs`` with later copies of runs of lines taken out of ``text``, and the count ``lines_removed`` (replaced if present).

    A run has ``run_lines`` or more lines, or a line of ``run_words`` or more
    words (what ASCII white space separates).  A run is later if it also starts in a document with a smaller ``doc_id`` or
    earlier in its own.  Lines are compared without the white space around
    them; blank lines don't count and go with the line above them.  A text that
    loses nothing stays exactly as it is; null stays null.  ``n_chars``, if
    there is such a column, follows the text.  Single repeated lines of fewer words stay.
    """
    units = Units(partial(_lines, run_lines=run_lines, run_words=run_words), run_lines, 1, few=True)
    kept_fields = [f for f in docs.schema.fields if f.name.lower() != "lines_removed"]
    names = [f.name for f in kept_fields]
    rows = with_repeats(docs.select(*names), units)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts, removed = [], []
            columns = dict(zip(names, batch.column("row").flatten()))
            for text, repeats in zip(columns["text"].to_pylist(), batch.column("repeats")):
                gone = []
                if repeats.is_valid:
                    gone = [g for unit, g in zip(units.cut(text), covered(text, units, repeats.as_py()).tolist()) if not unit.endswith(b"\n")]
                removed.append(sum(gone))
                if any(gone):
                    flags, kept, drop = iter(gone), [], False
                    for line in text.split("\n"):
                        if line.encode("utf-8", "replace").strip():
                            drop = next(flags)
                        if not drop:
                            kept.append(line)
                    text = "\n".join(kept)
                texts.append(text)
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                sizes = [old if not n else len(t) for old, n, t in zip(columns["n_chars"].to_pylist(), removed, texts)]
                columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
            columns["lines_removed"] = pa.array(removed, pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(run, StructType([*kept_fields, StructField("lines_removed", LongType())]))
