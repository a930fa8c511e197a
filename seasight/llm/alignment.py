"""Alignment of two tokenizers: which tokens of one cover the same characters as which tokens of the other.

Both cut a text into tokens that end at certain bytes.  Where both end, the
tokens since the last such place form a group, and every token of one side in
it is linked with every token of the other.  How many documents hold a linked
pair tells how firmly the two ids belong together, for instance to carry
embeddings or token probabilities over from one vocabulary to the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasight.llm.bpe import PIECES, WORD_BREAK, token_bytes
from seasight.llm.sizes import MOST_ROWS, in_slices
from seasight.session import fresh_dir

CACHED, LONGEST_CACHED = 300_000, 64
SPACE = "▁"  # how the piece vocabulary writes a space


def common_ends(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the values that two ascending arrays share.

    Every value of ``short`` is looked for in ``long`` from index ``start`` on
    (where nothing before can equal it), in steps that double until they pass
    it, and then by binary search between the last two steps.  All values take
    their steps at once, and each only as many as it needs.
    """
    low, high, last = start.copy(), start.copy(), len(long) - 1
    live, step = np.flatnonzero(long[np.minimum(high, last)] < short), 1
    while len(live):
        low[live] = high[live] + 1
        high[live] = np.minimum(high[live] + step, last)
        live, step = live[(long[high[live]] < short[live]) & (high[live] < last)], step * 2
    live = np.flatnonzero(low < high)
    while len(live):
        middle = (low[live] + high[live]) // 2
        below = long[middle] < short[live]
        low[live] = np.where(below, middle + 1, low[live])
        high[live] = np.where(below, high[live], middle)
        live = live[low[live] < high[live]]
    found = np.flatnonzero(long[np.minimum(low, last)] == short)
    return found, low[found]


def _overlaps(of_a: np.ndarray, of_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """``a << 32 | b`` for every token of A and every token of B in the same group; the groups have ``n_a`` and ``n_b`` of them."""
    partners = np.repeat(n_b, n_a)
    first = np.repeat(np.cumsum(n_b) - n_b, n_a)
    within = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    return np.repeat(of_a, partners) << 32 | of_b[np.repeat(first, partners) + within]


class Aligner:
    """Tokens of two vocabularies over the same text, aligned word by word.

    ``byte_vocabulary`` is the JSON of a byte-level vocabulary and
    ``piece_model`` the bytes of a piece model with a space before each word.
    Neither joins a letter or sign to the space after it, so both begin a token
    at every single space and a word's alignment is the same in every text.
    """

    def __init__(self, byte_vocabulary: dict, piece_model: bytes):
        texts = token_bytes(byte_vocabulary)
        ranks = {texts[i]: i for i in byte_vocabulary["model"]["vocab"].values()}
        self.a = tiktoken.Encoding("a", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the piece vocabulary has pieces that go on over a space into the next word")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([len(t) for t in x]) for x in (texts, self.b_bytes))
        # Every id as text, followed by what comes after it: the same side, the other side, the next group, the next word.
        self.names = np.array([[f"{i}{mark}" for i in range(max(len(texts), len(pieces)))] for mark in ",|;\n"], object)
        self.known: dict[str, tuple | None] = {}

    def align_words(self, words: list[str]) -> None:
        """Add each word's alignment to ``known``: counts, groups as text, linked id pairs; None where the bytes differ."""
        tokens, texts = self.b.encode(words, num_threads=1), [f" {w}".encode() for w in words]
        spelled = [b"".join([self.b_bytes[i] for i in t]) == x for t, x in zip(tokens, texts)]
        self.known.update((w, None) for w, same in zip(words, spelled) if not same)
        rows = [k for k, same in enumerate(spelled) if same]
        # White space at the ends of a word would run together with its neighbour's, so such words are encoded one by one.
        rows.sort(key=lambda k: words[k] == words[k].strip())
        apart = sum(words[k] != words[k].strip() for k in rows)
        if not rows:
            return
        of_a = [i for k in rows[:apart] for i in self.a.encode_ordinary(f" {words[k]}")]
        of_a = np.array(of_a + self.a.encode_ordinary("".join([f" {words[k]}" for k in rows[apart:]])), np.int64)
        of_b = np.array([i for k in rows for i in tokens[k]], np.int64)
        ends_a, ends_b = np.cumsum(self.a_size[of_a]), np.cumsum(self.b_size[of_b])
        word_ends = np.cumsum([len(texts[k]) for k in rows])

        short, long = (ends_a, ends_b) if len(ends_a) <= len(ends_b) else (ends_b, ends_a)
        starts = np.concatenate([[0], np.searchsorted(long, word_ends)[:-1] + 1])
        i, j = common_ends(short, long, starts[np.searchsorted(word_ends, short)])
        last_a, last_b = (i, j) if short is ends_a else (j, i)
        # Between two common ends, the difference of the ranks in either list says how many tokens overlap.
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        pairs = _overlaps(of_a, of_b, n_a, n_b)

        closes = np.isin(ends_b[last_b], word_ends)
        marks_a, marks_b = np.zeros(len(of_a), np.int64), np.zeros(len(of_b), np.int64)
        marks_a[last_a], marks_b[last_b] = 1, 2 + closes
        signs = np.empty(len(of_a) + len(of_b), object)
        signs[np.arange(len(of_a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)] = self.names[marks_a, of_a]
        signs[np.arange(len(of_b)) + np.repeat(np.cumsum(n_a), n_b)] = self.names[marks_b, of_b]
        groups = "".join(signs.tolist()).split("\n")

        first = np.concatenate([[0], np.flatnonzero(closes)[:-1] + 1])
        counts = np.stack([np.add.reduceat(x, first) for x in (n_a, n_b, np.ones_like(n_a))], axis=1).tobytes()
        cuts = np.concatenate([[0], np.cumsum(np.add.reduceat(n_a * n_b, first))]).tolist()
        for n, k in enumerate(rows):
            self.known[words[k]] = (counts[24 * n : 24 * n + 24], groups[n], pairs[cuts[n] : cuts[n + 1]].tobytes())

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, str, np.ndarray]]:
        """For each text: token counts of both sides and of groups, the groups as ``a1,a2|b1;a3|b2,b3``, the linked pairs (a << 32 | b)."""
        cut = [WORD_BREAK.split(text) if text else [] for text in texts]
        if len(self.known) > CACHED:
            self.known.clear()
        fresh = list(set().union(*cut) - self.known.keys())
        if fresh:
            self.align_words(fresh)
        out = []
        for words in cut:
            found = [self.known[w] for w in words]
            if not found or None in found:
                out.append((np.zeros(3, np.int64), "", np.zeros(0, np.int64)))
                continue
            counts, groups, pairs = zip(*found)
            out.append((np.frombuffer(b"".join(counts), np.int64).reshape(-1, 3).sum(axis=0), ";".join(groups), np.frombuffer(b"".join(pairs), np.int64)))
        for word in fresh:
            if len(word) > LONGEST_CACHED:
                del self.known[word]
        return out


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs``, ``times`` for every row of ``docs``.

    ``byte_vocabulary`` (A) is the text of a byte-level vocabulary file,
    ``piece_model`` (B) the content of a piece model.  Each whole text is
    encoded after one space, special tokens as plain text.  ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` lists the different linked id pairs
    (a * 2**32 + b), and ``times`` how often each is linked.  A text that is
    null or empty, or that the tokens of either side don't spell exactly, has
    no tokens, no groups and no pairs.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(json.loads(files.value[0]), files.value[1])
        for batch in in_slices(batches, 200):
            counts, groups, pairs, times = [], [], [], []
            for n, spelled, linked in aligner.align(batch.column("text").to_pylist()):
                different, often = np.unique(linked, return_counts=True)
                counts.append([*n.tolist(), len(linked)])
                groups.append(spelled)
                pairs.append(different)
                times.append(often.astype(np.int32))
            numbers = np.array(counts, np.int64).reshape(-1, 4).T
            columns = [*map(pa.array, np.ascontiguousarray(numbers)), pa.array(groups, pa.string()), pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``documents`` (how many rows hold it linked) and ``is_best``: no pair of the same A id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    a = F.shiftright("pair", 32)
    # One row per id of vocabulary A, so small enough for a broadcast.
    highest = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(highest), a == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def with_pair_counts(aligned: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``aligned`` without ``pairs`` and ``times``, but with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over all links of a document, how many documents
    hold the link's id pair; ``n_best`` counts the links whose pair is in as
    many documents as any pair of its A id.  Up to ``most_rows`` pairs, those
    in most documents, are broadcast; only links of rarer pairs are shuffled,
    and none of those is in so many documents that it weighs on one task.
    """
    spark, path = aligned.sparkSession, fresh_dir(aligned.sparkSession, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    table = pair_counts(stored).withColumn("level", F.floor(F.log2("documents"))).checkpoint()
    held, frequent_from = 0, 64
    for level, rows in sorted(table.groupBy("level").count().collect(), reverse=True):
        if (held := held + rows) > most_rows:
            break
        frequent_from = level
    frequent, rare = F.broadcast(table.where(F.col("level") >= frequent_from)), table.where(F.col("level") < frequent_from)
    links = stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counted = links.join(frequent, "pair")
    if held > most_rows:
        counted = counted.unionByName(links.join(frequent, "pair", "left_anti").join(rare, "pair"))
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    return stored.join(sums, "row", "left").drop("row", "pairs", "times").fillna(0, ["n_best", "count_sum"])
