"""Secrets in texts: a trigram index picks the documents on which a rule's pattern has to run.

Every rule's pattern is turned into a Boolean query over three-letter strings
that each of its matches must contain.  The postings of those trigrams are
intersected per document; only documents that answer a rule's query are matched
against its pattern.  A rule without mandatory trigrams runs on every document.
Everything on the data is DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasight.llm import spans as sp
from seasight.llm.sizes import broadcast_if_small

VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; those that ``check`` matches are secrets.  Both are Java and Python patterns."""

    kind: str
    pattern: str
    check: str | None = None
    base: bool = False


RULES = (
    Rule("assign", f"{ASSIGNED}({VALUE}+)", f"^{ASSIGNED}{VALUE}{{12,}}$", True),
    # The longest run counts, so a least length in the pattern finds what a later check would leave.
    Rule("access", "AKIA[A-Z0-9]{14,}", None, True),
    Rule("hex", "[0-9a-f]{16,}", None, True),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; each match of the pattern has all trigrams of one set at least.

    An empty set, or an empty list, says that nothing is mandatory.
    """
    parser = re._parser

    def both(a: list[frozenset[str]], b: list[frozenset[str]]) -> list[frozenset[str]]:
        return list({x | y for x, y in product(a, b)})

    def of(tree) -> list[frozenset[str]]:
        found, run = [frozenset()], ""
        for kind, value in [*tree, (None, None)]:
            if str(kind) == "LITERAL":
                run += chr(value).lower()
                continue
            found = both(found, [frozenset(run[i : i + 3] for i in range(len(run) - 2))])
            run = ""
            if str(kind) == "SUBPATTERN":
                found = both(found, of(value[-1]))
            elif str(kind) == "BRANCH":
                found = both(found, [s for branch in value[1] for s in of(branch)])
            elif str(kind) == "MAX_REPEAT" and value[0]:
                found = both(found, of(value[2]))
        return found

    sets = of(parser.parse(pattern))
    return [] if frozenset() in sets else sets


def _answers(grams: Column, query: list[frozenset[str]]) -> Column:
    has_all = [reduce(Column.__and__, (F.array_contains(grams, g) for g in sorted(s))) for s in query]
    return reduce(Column.__or__, has_all)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``found`` for every row: an array of spans by start, then by the order of ``rules``.

    A span has its kind, start, end (exclusive, in code points) and text.  Null
    texts count as empty.  Rows that repeat a ``doc_id`` are all searched.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted({g for q in queries.values() for s in q for g in s})
    low = F.lower(F.col("text"))
    postings = docs.select("doc_id", F.explode(F.array_compact(F.array(*(F.when(low.contains(g), F.lit(g)) for g in grams)))).alias("gram"))
    marks = {kind: f"has_{kind}" for kind in queries}
    candidates = (
        postings.groupBy("doc_id")
        .agg(F.collect_set("gram").alias("grams"))
        .select(F.col("doc_id").alias("of_doc"), *(_answers(F.col("grams"), q).alias(marks[k]) for k, q in queries.items()))
        .where(reduce(Column.__or__, (F.col(m) for m in marks.values())))
    )
    picked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        broadcast_if_small(candidates), F.col("doc_id").eqNullSafe(F.col("of_doc")), "left"
    )
    found = [
        sp.spans(
            F.col("text"), r.pattern, no, r.kind,
            None if r.check is None else (lambda hit, check=r.check: hit.rlike(check)),
            F.coalesce(F.col(marks[r.kind]), F.lit(False)) if r.kind in marks else None,
        )
        for no, r in enumerate(rules)
    ]
    return picked.select("doc_id", sp.by_start(F.concat(*found)).alias("found"))


def base_spans(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    kinds = [r.kind for r in rules if r.base]
    return F.filter(found, lambda s: s["kind"].isin(kinds))
