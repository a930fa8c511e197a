"""Quality, tokenizer alignment and resampling on small made-up rows, against plain Python versions and held-out labels."""

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasight.llm import alignment, jobs, quality, resampling

WORDS = "ant bee cat dog eel fox gnu hen ibis jay".split()
ODD = [None, "", " \n\t ", "x" * 20_000, "Ünï 😀 don't " * 2000, "one two", "one two", "a  b c　d ", "▁ x a▁ b", " lead <|endoftext|> <s>\x00", "é ́ 's"]


def _docs(spark, texts):
    """Rows with repeated and missing ids, and columns whose names clash with names used inside."""
    ids = [None, 3, 3, *range(4, len(texts) + 1)][: len(texts)]
    return spark.createDataFrame([(i, t, 1, 2, 3) for i, t in zip(ids, texts)], "doc_id long, text string, row int, place int, weight int")


def _plain_alignment(text, a_tokens, b_tokens, b_bytes, a_size):
    if not text:
        return [], []
    a, b = a_tokens.encode(f" {text}", add_special_tokens=False).ids, b_tokens.encode(text)
    if b"".join(b_bytes[i] for i in b) != f" {text}".encode():
        return [], []
    ends_a, ends_b = np.cumsum(a_size[a]).tolist(), np.cumsum([len(b_bytes[i]) for i in b]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append((a[i : ends_a.index(end) + 1], b[j : ends_b.index(end) + 1]))
        i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
    return a, groups


@pytest.mark.parametrize("most_rows", [1_000_000, 20, 0])
def test_alignment_equals_whole_texts_of_both_tokenizers(spark, most_rows):
    pick = np.random.default_rng(5)
    mixed = ["".join(pick.choice(list("abcthe  \n\té😀's1.á<\x1c\x85 "), 50)) for _ in range(150)]
    texts = [*ODD[:3], *ODD[4:], *mixed, "thntreing of the oninble " * 5, "the " * 300]
    aligned = alignment.align_tokens(_docs(spark, texts), jobs.default_vocabulary(), jobs.default_piece_model())
    rows = aligned.collect()
    folder = os.environ["TOKENIZER_DIR"]
    a_tokens = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    pieces = [b_tokens.id_to_piece(i) for i in range(b_tokens.vocab_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    a_size = alignment.Aligner(json.loads(jobs.default_vocabulary()), jobs.default_piece_model()).a_size

    links, held = [], Counter()
    for row, text in zip(rows, texts, strict=True):
        a, groups = _plain_alignment(text, a_tokens, b_tokens, b_bytes, a_size)
        assert row.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        links.append([(x, y) for of_a, of_b in groups for x in of_a for y in of_b])
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), sum(len(y) for _, y in groups), len(groups), len(links[-1]))
        held.update(set(links[-1]))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = sorted((sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs), len(pairs)) for pairs in links)
    got = alignment.with_pair_counts(aligned, most_rows=most_rows).select("n_best", "count_sum", "n_links").collect()
    assert sorted(map(tuple, got)) == want


def test_common_ends_of_lists_of_any_shape():
    pick = np.random.default_rng(1)
    for _ in range(200):
        long, short = (np.unique(pick.integers(1, 400, pick.integers(1, 300))) for _ in range(2))
        i, j = alignment.common_ends(short, long, np.zeros(len(short), np.int64))
        assert short[i].tolist() == long[j].tolist() == sorted(set(short.tolist()) & set(long.tolist()))


def _plain_runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_equals_a_plain_version(spark):
    pick = np.random.default_rng(2)
    texts = ODD + [" ".join(pick.choice(WORDS[: 3 + k % 8], 15 + k % 10)) for k in range(200)]
    target = spark.createDataFrame([("Ant bee-cat " * 9,), (None,), ("",)], "text string")
    got = resampling.importance_resample(_docs(spark, texts), target, percent=7).collect()
    ids = [None, 3, 3, *range(4, len(texts) + 1)]
    runs, wanted = [_plain_runs(t) for t in texts], Counter(_plain_runs("Ant bee-cat " * 9)[1])
    held = Counter(f for _, found in runs for f in found)
    here, there = sum(held.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for i, (n, found) in zip(ids, runs):
        weight = sum(math.floor(1000 * math.log((wanted[f] + 1) * here / ((held[f] + 1) * there))) for f in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    longer = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] or -1))
    drawn = {r[0]: k for k, r in enumerate(longer[: 7 * len(longer) // 100], 1)}
    assert drawn and sorted(map(tuple, got), key=str) == sorted(((*r, drawn.get(r[0]) if r[1] >= 20 else None) for r in rows), key=str)


def test_quality_of_held_out_documents(spark, sf_small):
    found = jobs.document_quality(spark, sf_small)
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert found.count() == found.where("score between 0 and 1").count()


def test_quality_of_odd_rows_and_without_labels(spark):
    docs = _docs(spark, ODD)
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None), (None, 1)], "doc_id long, quality int")
    for graded, want in ((labels, None), (labels.where("quality = 1"), 1.0), (labels.limit(0), 0.5)):
        model = quality.learn_quality(docs, docs, graded)
        scored = quality.score_quality(docs.withColumn("Quality_Score", F.lit("old")), model)
        assert scored.columns == [*docs.columns, "quality_score"]
        scores = [r.quality_score for r in scored.collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores) and (want is None or {round(s, 9) for s in scores} == {want})


def test_word_vectors_count_every_neighbour_once(monkeypatch):
    pick = np.random.default_rng(3)
    ids = np.concatenate([[quality.ROWS] * 2, pick.integers(0, 50, 100)]).astype(np.int32)
    places, signs = pick.integers(0, quality.SIZE, (quality.ROWS + 1, quality.ONES)), np.ones((quality.ROWS + 1, quality.ONES))
    signs[quality.ROWS] = 0
    tables = []
    for at_once in (7, 1000):
        monkeypatch.setattr(quality, "WORDS_AT_ONCE", at_once)
        tables.append(np.zeros((quality.ROWS + 1) * quality.SIZE))
        quality._add_neighbours(tables[-1], ids, places, signs)
    pairs = [(ids[i], ids[j]) for i in range(2, 102) for j in range(2, 102) if 0 < abs(i - j) <= quality.REACH]
    plain = np.zeros((quality.ROWS + 1, quality.SIZE))
    for word, neighbour in pairs:
        np.add.at(plain[word], places[neighbour], 1)
    assert (tables[0] == tables[1]).all() and (tables[1].reshape(plain.shape)[: quality.ROWS] == plain[: quality.ROWS]).all()


def test_empty_tables(spark):
    none = _docs(spark, ["a"]).limit(0)
    aligned = alignment.align_tokens(none, jobs.default_vocabulary(), jobs.default_piece_model())
    assert alignment.with_pair_counts(aligned).count() == 0
    assert resampling.importance_resample(none, none).count() == 0
    assert quality.score_quality(none, quality.learn_quality(none, none, none.select("doc_id", F.lit(1).alias("quality")))).count() == 0
