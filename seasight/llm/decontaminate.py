"""Benchmark items inside documents: MinHash containment search, then exact shingle containment.

Everything is DataFrame functions.  An item is found in a document that holds
at least ``threshold`` of its distinct word shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasight.llm.sizes import broadcast_if_small

NOT_A_WORD = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), NOT_A_WORD), "")


def _shingles(words: Column, size: int | Column, make) -> Column:
    """``make`` of each run of ``size`` words; none if there are fewer."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.when(F.size(words) >= size, F.transform(starts, lambda i: make(F.slice(words, i, size)))).otherwise(F.array())


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``item_id``, ``containment`` and ``text_hash`` for every benchmark item that a document holds.

    Items are indexed by their size: a document may miss only so many of an
    item's n shingles, so that many of the item's smallest shingle hashes and
    one more (its MinHash sketch) always include one that the document has.
    Documents with too few shingles for an item's size are passed over.  The
    pairs found are then verified on the shingles themselves.

    An item of fewer words than a shingle is one shingle of its own length, so
    it is found wherever its words stand in a row.  Null and empty texts and
    items hold nothing.  Repeated rows give one result; documents that share an
    id but not their text are told apart by ``text_hash``.
    """
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    own_length = F.least(F.size("words"), F.lit(shingle))
    worded = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).withColumn("length", own_length)

    sized = worded.select("item_id", "length", F.array_sort(F.array_distinct(_shingles(F.col("words"), F.col("length"), F.xxhash64))).alias("hashes")).withColumn(
        "needed", F.ceil(F.size("hashes") * F.lit(threshold) - 1e-9).cast("int")
    )
    sketches = sized.select(
        "item_id", "length", "needed", F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - F.col("needed") + 1)).alias("hash")
    )
    # At most ``shingle`` different lengths; a benchmark without short items has one.
    lengths = sorted(r[0] for r in worded.select("length").distinct().collect()) or [shingle]
    hashes = [_shingles(F.col("words"), n, F.xxhash64) for n in lengths]
    candidates = (
        tokens.select("doc_id", "text_hash", F.size("words").alias("size"), F.explode(F.concat(*hashes)).alias("hash"))
        .join(broadcast_if_small(sketches), "hash")
        .where(F.col("size") - F.col("length") + 1 >= F.col("needed"))
        .select("doc_id", "text_hash", "item_id")
        .distinct()
    )

    def text_of(length: Column) -> Column:
        return _shingles(F.col("words"), length, lambda run: F.concat_ws(" ", run))

    pairs = broadcast_if_small(candidates).alias("pair")
    item_texts = worded.select("item_id", "length", F.array_distinct(text_of(F.col("length"))).alias("item_shingles"))
    held = F.size(F.array_intersect("item_shingles", text_of(F.col("length")))) / F.size("item_shingles")
    return (
        tokens.alias("doc")
        .join(pairs, F.col("doc.doc_id").eqNullSafe(F.col("pair.doc_id")) & (F.col("doc.text_hash") == F.col("pair.text_hash")))
        .select("doc.doc_id", "doc.text_hash", "pair.item_id", "words")
        .join(item_texts.alias("item"), F.col("pair.item_id").eqNullSafe(F.col("item.item_id")))
        .select("doc_id", "pair.item_id", held.alias("containment"), "text_hash")
        .where(F.col("containment") >= threshold - 1e-9)
        .groupBy("doc_id", "item_id", "text_hash")
        .agg(F.max("containment").alias("containment"))
        .select("doc_id", "item_id", "containment", "text_hash")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; see :func:`find_items`."""
    found = broadcast_if_small(find_items(docs, items, threshold, shingle).select("doc_id", "text_hash").distinct()).alias("found")
    same = docs["doc_id"].eqNullSafe(F.col("found.doc_id")) & (F.xxhash64(docs["text"]) == F.col("found.text_hash"))
    return docs.join(found, same, "left_anti")
