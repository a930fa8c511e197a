"""Personal data in texts by weak supervision.

Patterns propose spans.  Three labelers vote on each: its strict form, a
gazetteer, and the words before it.  Expectation-maximisation over the counts
of vote combinations estimates how reliable each labeler is, and with that how
likely each combination means personal data.  A logistic classifier learns
these likelihoods from the span's features and decides.  Everything on the data
is DataFrame functions; only the table of combinations, whose size does not
depend on the data, comes to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasight.llm import spans as sp
from seasight.session import shared_dir

LOCAL = "[A-Za-z0-9._%+-]"
BEFORE = 40
FIRST_NAMES = ("Anna", "Carlos", "David", "Emma", "Hans", "James", "Jean", "John", "Juan", "Laura", "Linda", "Maria", "Marie", "Mary", "Michael", "Paul", "Peter", "Robert", "Sarah", "Thomas")
POINTS_TO = r"(?i)\b(e-?mail|mail|contact|call|phone|tel|mobile|fax|card|visa|ssn|name|mr|mrs|ms|dr|address|ip|login|from|by)\b\W*$"
POINTS_AWAY = r"(?i)\b(version|order|invoice|item|isbn|part|page|build|release|section|no|nr)\b\W*$"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _card(hit: Column) -> Column:
    return F.length(_digits(hit)).between(13, 19) & F.call_function("luhn_check", _digits(hit))


@dataclass(frozen=True)
class Kind:
    """What ``pattern`` matches and ``keep`` passes is proposed; ``base`` spans are reported whatever the votes.

    ``strict`` and ``known`` are the patterns of the first two labelers.  Every
    text with a span to propose contains ``sign`` and a match of ``digits``.
    Quantifiers that never have to give back are possessive, so that long runs
    of digits or letters cost linear time and no stack.
    """

    name: str
    pattern: str
    strict: str
    known: str
    keep: Callable[[Column], Column] | None = None
    sign: str | None = None
    base: bool = False
    digits: str | None = None

    def may_be_in(self, text: Column) -> Column | None:
        """A cheap condition that every text with a span of this kind meets."""
        if self.sign:
            return text.contains(self.sign)
        return text.rlike(self.digits) if self.digits else None


KINDS = (
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,}$", r"\.(com|org|net|edu|de|fr|es|uk|io)$", None, "@", True),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"^(?!0)[0-9.]+$", r"^(10|127|172|192)\.", lambda h: h.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), ".", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"^([0-9]{13,19}|[0-9]{4}([ -][0-9]{4}){3})$", "^[3-6]", _card, None, True, r"[0-9](?:[\x20-]?[0-9]){12}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"^\+[0-9]{1,3}[ (.-]", r"^\+(1|33|34|39|44|49|84)\b", lambda h: F.length(_digits(h)).between(9, 15), "+", True),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", r"^\([0-9]{3}\) ", "555", digits="[0-9]{3}"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "^(?!000|666|9)", "^$", digits="[0-9]{3}"),
    Kind("person", rf"\b(?:{'|'.join(FIRST_NAMES)})\x20[A-Z][a-z]+", r" [A-Z][a-z]{2,}$", f"^({'|'.join(FIRST_NAMES)}) "),
)
VOTES = ("form", "gazetteer", "context")


def propose(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id``, ``found``: proposed spans with their votes (1 for, -1 against, 0 none), by kind, then start."""
    text = F.coalesce("text", F.lit(""))
    spans = [sp.spans(F.col("text"), k.pattern, no, k.name, k.keep, k.may_be_in(F.col("text")), BEFORE) for no, k in enumerate(kinds)]

    def vote(span: Column, patterns: list[str]) -> Column:
        return reduce(lambda other, k: F.when(span["no"] == k[0], span["hit"].rlike(k[1])).otherwise(other), enumerate(patterns), F.lit(False))

    def with_votes(span: Column) -> Column:
        return F.struct(
            *(span[c].alias(c) for c in ("no", "kind", "start", "end")),
            F.when(vote(span, [k.strict for k in kinds]), 1).otherwise(-1).alias("form"),
            F.when(vote(span, [k.known for k in kinds]), 1).otherwise(0).alias("gazetteer"),
            F.when(span["before"].rlike(POINTS_TO), 1).when(span["before"].rlike(POINTS_AWAY), -1).otherwise(0).alias("context"),
        )

    found = docs.select("doc_id", text.alias("text")).select("doc_id", "text", F.concat(*spans).alias("found"))
    return found.select("doc_id", F.when(F.size("found") > 0, F.transform("found", with_votes)).otherwise(F.array()).alias("found"))


def likelihoods(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each vote combination (row) means personal data, by expectation-maximisation.

    Labelers count as independent given the truth; the first guess is the sum of votes.
    """
    likely = 1 / (1 + np.exp(-votes.sum(1)))
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for truth, weight in enumerate((counts * (1 - likely), counts * likely)):
            score[truth] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for column in votes.T:
                seen = np.array([weight[column == v].sum() + 1 for v in (-1, 0, 1)])
                score[truth] += np.log(seen / seen.sum())[column + 1]
        likely = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return likely


def train(features: np.ndarray, likely: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic classifier (the first is the constant), fitted to soft labels."""
    x = np.column_stack([np.ones(len(features)), features]).astype(float)
    share, w = counts / max(counts.sum(), 1), np.zeros(x.shape[1])
    for _ in range(steps):
        w -= x.T @ (share * (1 / (1 + np.exp(-x @ w)) - likely)) + 1e-4 * w
    return w


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id``, ``found`` for every row: spans of personal data by kind in the order of ``kinds``, then start.

    Places count code points, the end is exclusive.  Spans of base kinds always
    stay; others stay if the classifier finds them more likely than not and
    they don't overlap a base span.  Null texts count as empty.
    """
    shared_dir(docs.sparkSession)
    proposed = propose(docs, kinds).checkpoint()
    combinations = proposed.select(F.explode("found").alias("s")).groupBy("s.no", *(f"s.{v}" for v in VOTES)).count().collect()
    table = np.array([tuple(r) for r in combinations], np.int64).reshape(-1, len(VOTES) + 2)
    votes, counts = table[:, 1:-1], table[:, -1]
    features = np.column_stack([table[:, :1] == np.arange(len(kinds)), votes])
    constant, *weights = train(features, likelihoods(votes, counts), counts).tolist()

    base = [no for no, k in enumerate(kinds) if k.base]
    of_kind = F.array(*map(F.lit, weights[: len(kinds)]))

    def score(span: Column) -> Column:
        return F.lit(constant) + F.get(of_kind, span["no"]) + reduce(Column.__add__, (span[v] * w for v, w in zip(VOTES, weights[len(kinds) :])))

    likely = F.filter("found", lambda s: s["no"].isin(base) | (score(s) > 0))
    return proposed.select("doc_id", without_overlaps(likely, base).alias("found"))


def without_overlaps(found: Column, base: list[int]) -> Column:
    """``found`` in its order, without spans of other kinds that overlap one of a ``base`` kind."""

    def event(at: Column, is_base: Column, reach: Column, free: Column, span: Column) -> Column:
        return F.struct(at.alias("at"), is_base.alias("is_base"), reach.alias("reach"), free.alias("free"), span.alias("span"))

    def begin(span: Column) -> Column:
        # A base span counts from its start on, another one is judged by those that start before its end.
        is_base = span["no"].isin(base)
        return event(F.when(is_base, span["start"]).otherwise(span["end"]), is_base, F.lit(0), F.lit(True), span)

    def sweep(last: Column, now: Column) -> Column:
        reach = F.when(now["is_base"], F.greatest(last["reach"], now["span"]["end"])).otherwise(last["reach"])
        return event(now["at"], now["is_base"], reach, now["is_base"] | (last["reach"] <= now["span"]["start"]), now["span"])

    events = F.array_sort(F.transform(found, begin))
    swept = sp.running(events, begin(F.get(found, F.lit(0))), sweep)
    kept = F.transform(F.filter(swept, lambda e: e["free"]), lambda e: F.struct(e["span"]["no"].alias("no"), e["span"]["start"].alias("start"), e["span"].alias("span")))
    mixed = F.exists(found, lambda s: ~s["no"].isin(base)) & F.exists(found, lambda s: s["no"].isin(base))
    return F.when(mixed, F.transform(F.array_sort(kept), lambda k: k["span"])).otherwise(found)


def base_spans(found: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    return F.filter(found, lambda s: s["kind"].isin([k.name for k in kinds if k.base]))
