"""Language of a text by cross-parsing: how few phrases of a language's reference text does it take to write it?

A suffix automaton of each language's reference follows the text as long as
what it has read stands somewhere in the reference; then a new phrase begins.
Phrases times the logarithm of the reference's length, per character, estimate
the text's entropy under that language; the smallest wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIGNS, LETTERS = 62, 240
PIECE = 256
ROWS_AT_ONCE = 2000


def reference_texts(labelled: DataFrame, most_chars: int = 40_000, most_docs: int = 100) -> dict[str, str]:
    """Texts of each ``lang``, joined up to ``most_chars`` characters, from documents that a hash of the id picks.

    Longer texts come last, with their first ``most_chars`` characters, so that
    a language with nothing else has a reference too.  Only ids are ranked, and
    the rank limit holds before the shuffle; texts are kept for the chosen
    documents alone.
    """
    known = labelled.where("lang is not null and doc_id is not null and length(text) > 0")
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id", (F.length("text") > most_chars).alias("long")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_docs)
    texts = known.join(F.broadcast(chosen), ["lang", "doc_id"]).withColumn("text", F.substring("text", 1, most_chars))
    references: dict[str, str] = {}
    for row in texts.select("lang", "rank", "text").distinct().orderBy("lang", "rank", "text").toLocalIterator():
        so_far = references.get(row["lang"], "")
        if len(so_far) + len(row["text"]) <= most_chars:
            references[row["lang"]] = f"{so_far}\n{row['text']}"
    return references


def _suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``codes`` from state 0."""
    step, link, longest, last = [{}], [-1], [0], 0
    for c in codes:
        now, p = len(step), last
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while p >= 0 and c not in step[p]:
            step[p][c] = now
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if longest[q] == longest[p] + 1:
                link[now] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                link[q] = link[now] = copy
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
        last = now
    return step


class CrossParser:
    """Tables that follow many pieces of text at once, one per language.

    Only letters and the gaps between words tell languages apart: sign 0 is a
    gap of any length, 1 a rare letter, the last one padding, which changes
    nothing.  An entry is the next row's offset, doubled, plus one if a phrase
    begins.  Each language's most frequent letters have signs of their own, up
    to ``SIGNS`` for one language and ``LETTERS`` for all.
    """

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        common, each = set(), min(SIGNS, max(1, LETTERS // max(1, len(references))))
        for text in references.values():
            letters = Counter(c for c in text.lower() if c.isalpha())
            common.update(sorted(letters, key=lambda c: (-letters[c], c))[:each])
        common = sorted(common)[:LETTERS]
        self.sign_of = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
        self.sign_of[[ord(c) for c in common]] = np.arange(2, len(common) + 2)
        self.padding, self.width = len(common) + 2, len(common) + 3
        self.tables, self.bits = [], []
        for language in self.languages:
            codes = self.signs(references[language])
            step = _suffix_automaton(codes.tolist())
            state, sign, to = (np.array(x, np.int64) for x in zip(*((s, c, t) for s, row in enumerate(step) for c, t in row.items())))
            table = np.full((len(step), self.width), -1, np.int32)
            table[state, sign] = to * self.width * 2
            afresh = np.maximum(table[0], 0) + 1
            table = np.where(table < 0, afresh, table)
            table[:, self.padding] = np.arange(len(step)) * self.width * 2
            self.tables.append(table.astype(np.int32).ravel())
            self.bits.append(np.log2(len(codes) + 1))

    def signs(self, text: str) -> np.ndarray:
        signs = self.sign_of[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        return signs[(signs > 0) | (np.diff(signs, prepend=1) != 0)]

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text (row) under each language (column).  Texts are parsed in pieces of equal length."""
        signs = [self.signs(t) for t in texts]
        pieces = [-(-len(s) // PIECE) for s in signs]
        grid = np.full(sum(pieces) * PIECE, self.padding, np.uint8)
        at = 0
        for s, n in zip(signs, pieces):
            grid[at : at + len(s)] = s
            at += n * PIECE
        columns = np.ascontiguousarray(grid.reshape(-1, PIECE).T)
        owner = np.repeat(np.arange(len(texts)), pieces)
        out = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            row, phrases = np.zeros(columns.shape[1], np.int32), np.ones(columns.shape[1], np.int32)
            for column in columns:
                entry = table.take(row + column)
                phrases += entry & 1
                row = entry >> 1
            out[:, k] = np.bincount(owner, phrases, len(texts)) * self.bits[k]
        return out / np.maximum([len(s) for s in signs], 1)[:, None]


def identify_languages(docs: DataFrame, references: dict[str, str]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` for every row of ``docs``, from its whole text alone.

    ``score`` is how much the best language saves against the next best (1 if
    it is the only one).  A null text, one without any letter, and every text
    if there are no references are ``und`` with score 0.
    """
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(references)) if references else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = batch.column("text").to_pylist()
                names, scores = ["und"] * len(texts), np.zeros(len(texts))
                lettered = np.flatnonzero(batch.column("lettered").to_numpy(zero_copy_only=False))
                if parser is not None and len(lettered):
                    bits = parser.value.entropies([texts[i] for i in lettered])
                    order = np.sort(bits, axis=1)
                    scores[lettered] = 1 - order[:, 0] / order[:, 1] if bits.shape[1] > 1 else 1
                    for i, best in zip(lettered.tolist(), bits.argmin(axis=1).tolist()):
                        names[i] = parser.value.languages[best]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
