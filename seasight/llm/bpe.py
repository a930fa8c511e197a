"""Byte-level BPE encoding and decoding, equal to the vocabulary's own tokenizer.

Words are first cut greedily into the longest tokens.  Such a cut is the true
encoding exactly when every pair of neighbouring tokens, taken alone, would
also be encoded as that pair; all pairs are checked at once with numpy.  Only
words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from seasight.llm.sizes import in_slices

# The split pattern of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two visible characters always starts a new piece.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
CACHED_WORDS, LONGEST_CACHED = 800_000, 64
SHORT = 40


def _byte_signs() -> dict[str, int]:
    """The printable stand-in for every byte in the vocabulary file: itself if visible, else the next sign from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(vocabulary: dict) -> np.ndarray:
    """What each id stands for, as an array of ``bytes`` objects that many ids can be looked up in at once."""
    signs = _byte_signs()
    text_of = {i: bytes(signs[c] for c in token) for token, i in vocabulary["model"]["vocab"].items()}
    text_of |= {t["id"]: t["content"].encode() for t in vocabulary["added_tokens"]}
    return np.array([text_of.get(i, b"") for i in range(max(text_of) + 1)], object)


class ByteBpe:
    """A vocabulary file of the ``tokenizers`` format, with byte-level splitting and no normaliser."""

    def __init__(self, spec: str):
        vocabulary = json.loads(spec)
        model, signs = vocabulary["model"], _byte_signs()
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.bytes_of = token_bytes(vocabulary)
        self.special_cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.byte_ids = [0] * 256
        for token, i in model["vocab"].items():
            if len(token) == 1:
                self.byte_ids[signs[token]] = i

        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left = np.array([model["vocab"][a] for a, _ in pairs], np.int64)
        right = np.array([model["vocab"][b] for _, b in pairs], np.int64)
        made = np.array([model["vocab"][a + b] for a, b in pairs], np.int64)
        ranks = np.arange(len(pairs))
        # For two tokens: the rank of their merge in the upper bits, the token made in the lower 32.
        self.merges = dict(zip(zip(left.tolist(), right.tolist(), strict=True), (ranks << 32 | made).tolist(), strict=True))
        order = np.argsort(left << 32 | right)
        self.pair_keys, self.pair_ranks = (left << 32 | right)[order], ranks[order]
        # What each token was merged from, and when; single bytes have rank -1.
        size = len(self.bytes_of)
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank[made], self.left[made], self.right[made] = ranks, left, right

        whole = np.ones(size, bool)
        whole[made] = self.compatible(left, right, ranks)
        # Every beginning of a token, with the token's id where it is one itself (-1: only a beginning).
        self.begins: dict[bytes, int] = {}
        for i in sorted(model["vocab"].values()):
            if whole[i]:
                token = self.bytes_of[i]
                for end in range(1, len(token)):
                    self.begins.setdefault(token[:end], -1)
                self.begins[token] = i
        self.first: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins the end of token ``a`` to the start of token ``b`` (before merge ``before``, if given).

        Walks back in time from the finished tokens: the later-made of the two
        pieces that touch is split, and the pair that then touches must not
        have a merge that comes before the split one.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), len(self.pair_keys)) if before is None else before.astype(np.int64)
        ok, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y, until = a[live], b[live], limit[live]
            key = x << 32 | y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            clash = (self.pair_keys[at] == key) & (self.pair_ranks[at] < until)
            ok[live[clash]] = False
            later = np.maximum(self.rank[x], self.rank[y])
            go = ~clash & (later >= 0)
            live, x, y, later = live[go], x[go], y[go], later[go]
            # Of two equal merges the left one comes first, so the right token is split first,
            # and a pair equal to the right token's own merge would come before it.
            split_right = self.rank[y] >= self.rank[x]
            a[live] = np.where(split_right, x, self.right[x])
            b[live] = np.where(split_right, self.left[y], y)
            limit[live] = later + split_right
        return ok

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: the earliest merge first, the leftmost of equal ones."""
        ids, merges = [self.byte_ids[b] for b in word], self.merges
        if len(ids) <= SHORT:
            none = len(self.pair_keys) << 32
            while len(ids) > 1:
                found = [merges.get(pair, none) for pair in zip(ids, ids[1:])]
                first = min(found)
                if first == none:
                    break
                i = found.index(first)
                ids[i : i + 2] = [first & 0xFFFFFFFF]
            return ids
        # Long words keep their possible merges in a heap, so that their cost stays near linear.
        after, prior = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(m, i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if (m := merges.get(pair)) is not None]
        queue = [(m >> 32, i, m & 0xFFFFFFFF, x, y) for m, i, x, y in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, x, y = heapq.heappop(queue)
            j = after[i]
            if ids[i] != x or j >= len(ids) or ids[j] != y:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] < len(ids):
                prior[after[j]] = i
            for p, q in ((prior[i], i), (i, after[i])):
                if p >= 0 and q < len(ids) and (m := merges.get((ids[p], ids[q]))) is not None:
                    heapq.heappush(queue, (m >> 32, p, m & 0xFFFFFFFF, ids[p], ids[q]))
        return [i for i in ids if i >= 0]

    def longest(self, word: bytes) -> list[int]:
        """The longest token at each position, from the left."""
        out, start, size, begins = [], 0, len(word), self.begins
        while start < size:
            found, end, stop = -1, start + 1, start + 1
            while end <= size and (i := begins.get(word[start:end])) is not None:
                if i >= 0:
                    found, stop = i, end
                end += 1
            out.append(found)
            start = stop
        return out

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Packed ids of each piece."""
        if not pieces:
            return {}
        words = [p.encode() for p in pieces]
        tokens = [self.longest(w) for w in words]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter((i for t in tokens for i in t), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(tokens)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        fine = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        failing = np.unique(owner[inside[~fine[which]]])
        packed = flat.astype("<u4").tobytes()
        ends = (np.cumsum(sizes) * 4).tolist()
        out = {p: packed[a:b] for p, a, b in zip(pieces, [0, *ends], ends)}
        for i in failing.tolist():
            out[pieces[i]] = np.array(self.merge(words[i]), "<u4").tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as packed little-endian unsigned 32-bit integers."""
        if len(self.first) + len(self.spaced) > CACHED_WORDS:
            self.first.clear()
            self.spaced.clear()
        cut = [[WORD_BREAK.split(part) if part not in self.special else part for part in (self.special_cut.split(t) if self.special_cut else [t])] for t in texts]
        heads = {words[0] for text in cut for words in text if type(words) is list} - self.first.keys()
        tails = set()
        for text in cut:
            for words in text:
                if type(words) is list:
                    tails.update(words[1:])
        tails -= self.spaced.keys()
        split = {w: PIECES.findall(w) for w in [*heads, *(f" {w}" for w in tails)]}
        ids = self.encode_pieces(list({p for pieces in split.values() for p in pieces}))
        self.first.update((w, b"".join([ids[p] for p in split[w]])) for w in heads)
        self.spaced.update((w, b"".join([ids[p] for p in split[f" {w}"]])) for w in tails)
        out = []
        for text in cut:
            parts = []
            for words in text:
                if type(words) is list:
                    parts.append(self.first[words[0]])
                    parts.extend(map(self.spaced.__getitem__, words[1:]))
                else:
                    parts.append(self.special[words].to_bytes(4, "little"))
            out.append(b"".join(parts))
        for known, fresh in ((self.first, heads), (self.spaced, tails)):
            for w in fresh:
                if len(w) > LONGEST_CACHED:
                    del known[w]
        return out


def text_of(packed: bytes, tokens: np.ndarray) -> str:
    """The text of packed ids; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(tokens[np.frombuffer(packed, "<u4")].tolist()).decode("utf-8", "replace")


def _mapped(df: DataFrame, source: str, targets: dict[str, DataType], prepare: Callable[[], Callable[[list], list[list]]]) -> DataFrame:
    """``df`` with the columns ``targets``, made of the values of ``source`` by the function that ``prepare`` gives each task."""
    replaced = {name.lower() for name in targets}
    kept = [f for f in df.schema.fields if f.name.lower() not in replaced]
    schema = StructType([*kept, *(StructField(name, kind) for name, kind in targets.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        kinds = [pa.string() if isinstance(kind, StringType) else pa.binary() for kind in targets.values()]
        for batch in in_slices(batches):
            made = [pa.array(values, kind) for values, kind in zip(work(batch.column(source).to_pylist()), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *made], schema.names)

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``df`` with the ids of every whole text: little-endian unsigned 32-bit integers in one binary value.

    ``vocabulary`` is the text of a vocabulary file.  A null text counts as
    empty and gives no ids.  A column named ``ids_col`` is replaced.
    """
    spec = df.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[list], list[list]]:
        tokenizer = ByteBpe(spec.value)
        return lambda texts: [tokenizer.encode([x or "" for x in texts])]

    return _mapped(df, text_col, {ids_col: BinaryType()}, prepare)


def decode(df: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of every packed id sequence; null ids give an empty text."""
    spec = df.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[list], list[list]]:
        tokens = token_bytes(json.loads(spec.value))
        return lambda ids: [[text_of(x or b"", tokens) for x in ids]]

    return _mapped(df, ids_col, {text_col: StringType()}, prepare)


def encode_and_decode(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """``decode`` of ``encode`` in one pass, so that a task needs one Python worker and one vocabulary, not two."""
    spec = df.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[list], list[list]]:
        tokenizer = ByteBpe(spec.value)

        def work(texts: list) -> list[list]:
            ids = tokenizer.encode([x or "" for x in texts])
            return [ids, [text_of(x, tokenizer.bytes_of) for x in ids]]

        return work

    return _mapped(df, text_col, {ids_col: BinaryType(), decoded_col: StringType()}, prepare)
