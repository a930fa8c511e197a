"""Removal of passages that also start earlier in the corpus, word by word.

Documents are parsed into factors against every 20-word block of the corpus:
a factor is a longest run of words all covered by blocks that also start
earlier.  Blocks overlap, so a passage that lies across the boundary of two
references is found like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasight.llm.passages import Units, covered, with_repeats
from seasight.llm.sizes import in_slices


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def word_blocks(size: int = 20) -> Units:
    """Words between ASCII white space; the places of blocks are picked by runs of about a third of a block."""
    return Units(_words, size, max(1, size * 3 // 10))


def remove_repeated_passages(docs: DataFrame, block: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``factors``, ``n_removed``, ``kept_text`` for every row of ``docs``.

    A word goes if a run of ``block`` words around it also starts in a document
    with a smaller ``doc_id`` or earlier in its own; runs are judged on the
    input, not on what is left.  ``factors`` lists the removed runs as (start,
    end) in words, and ``kept_text`` has the other words, one space between
    them.  Null and short texts lose nothing; a row without a ``doc_id`` is a
    document before all others; rows that repeat an id count as one document.
    """
    units = word_blocks(block)
    rows = with_repeats(docs.select("doc_id", "text"), units)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            n_words, factors, removed, kept = [], [], [], []
            ids, texts = batch.column("row").flatten()
            for text, repeats in zip(texts, batch.column("repeats")):
                words = _words(text.as_py())
                gone = covered(text.as_py(), units, repeats.as_py())
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                n_words.append(len(words))
                factors.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if edges else words).decode())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n_words, pa.int64()), pa.array(factors, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "factors", "n_removed", "kept_text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, factors array<struct<start:int,end:int>>, n_removed long, kept_text string")
