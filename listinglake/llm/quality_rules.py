"""Quality rules for documents: fixed limits, then a decision list learned from labels.

A rule is a conjunction of thresholds on text statistics. Sequential covering
grows one rule at a time on part of the labelled documents, prunes it on the
rest, and goes on with the documents that no rule covers yet. The list
becomes one ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.operators.joins import materialize

BLANKS = r"[ \t\n\x0B\f\r]+"
# Ratios of a text's counts that rules may test.
FEATURES = {
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "distinct_word_share": "try_divide(n_distinct_words, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "capital_share": "try_divide(n_capitals, word_chars)",
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, line and symbol counts of every whole text; all are 0 for null.

    ``n_repeat_words`` counts the words inside windows of three words that
    occur at least twice in the text, the first time included.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    base = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text")).select(
        "doc_id", "text_hash", F.array_remove(F.split("text", BLANKS), "").alias("words"), lines.alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    window = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = base.withColumn("windows", window).withColumn("again", F.size(F.array_distinct("windows")) < F.size("windows"))
    ordered = F.when(F.col("again"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    hashed = hashed.withColumn("ordered", ordered)

    def beside(i: Column) -> Column:
        return F.get("ordered", i)["h"]

    starts = F.sort_array(F.transform(F.filter("ordered", lambda w, i: w["h"].eqNullSafe(F.when(i > 0, beside(i - 1)))
                                               | w["h"].eqNullSafe(beside(i + 1))), lambda w: w["i"]))
    # Each window adds the words that the one before it does not reach.
    covered = F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda s, i: F.struct(
        i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(3))).alias("n")))["n"]
    return hashed.select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_capitals")


@dataclass(frozen=True)
class Condition:
    """One threshold on a feature."""

    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        feature = F.col(self.feature)
        return F.coalesce(feature > self.limit if self.above else feature <= self.limit, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = list[Condition]


def covers(rule: Rule) -> Column:
    return reduce(Column.__and__, (c.column() for c in rule))


def _limits(labelled: DataFrame, steps: int) -> dict[str, list[float]]:
    """Thresholds to try: midpoints between quantiles of good and of bad documents."""
    at = [k / steps for k in range(steps + 1)]
    rows = labelled.groupBy("bad").agg(*(F.percentile_approx(f, at, 10_000).alias(f) for f in FEATURES)).collect()
    points = {f: sorted({v for r in rows for v in r[f] or []}) for f in FEATURES}
    return {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in points.items()}


def _counts(rows: DataFrame, limits: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """Bad and good documents that each possible condition covers."""
    def below(feature: str) -> Column:
        passed = F.filter(F.lit(limits[feature]).cast("array<double>"), lambda limit: F.col(feature) > limit)
        return F.struct(F.lit(feature).alias("feature"), F.size(passed).alias("bin"))

    used = [f for f, values in limits.items() if values]
    if not used:
        return {}
    bins = F.explode(F.array(*map(below, used)))
    found = rows.select("bad", bins.alias("b")).groupBy("b.feature", "b.bin").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    counts = {}
    for feature, values in limits.items():
        of = [r for r in found if r["feature"] == feature]
        for k, limit in enumerate(values):
            for above in (True, False):
                side = [r for r in of if (r["bin"] > k) == above]
                counts[Condition(feature, above, limit)] = sum(r["bad"] for r in side), sum(r["good"] for r in side)
    return counts


def learn_rules(labelled: DataFrame, least_precision: float = 0.99, least_share: float = 0.01, most_rules: int = 8,
                most_conditions: int = 3, steps: int = 24) -> list[Rule]:
    """Learn which documents to reject from rows with the features and ``bad`` (1 or 0).

    Two thirds of the documents, by a hash of their id, grow the rules and
    the others prune them. A rule is taken while its precision on the latter
    is at least ``least_precision`` and it covers ``least_share`` of their bad
    documents. All labelled rows are aggregated where they lie; only counts
    per threshold reach the driver.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3))
    left = materialize(labelled.select("bad", *FEATURES, (part > 0).alias("grow")))
    limits, rules = _limits(left, steps), []
    n_bad = left.where("not grow").agg(F.coalesce(F.sum("bad"), F.lit(0))).first()[0]
    while len(rules) < most_rules and n_bad:
        rule: Rule = []
        rows = left.where("grow")
        bad, good = rows.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum(1 - F.col("bad")), F.lit(0))).first()
        while bad and good and len(rule) < most_conditions:
            share = log2(bad / (bad + good))
            counts = _counts(rows, limits)
            gains = {c: b * (log2(b / (b + g)) - share) for c, (b, g) in counts.items() if b}
            best = max(gains, key=lambda c: (gains[c], str(c)), default=None)
            if best is None or gains[best] <= 0:
                break
            rule.append(best)
            rows, (bad, good) = rows.where(best.column()), counts[best]
        if not rule:
            break
        heads = [rule[:k + 1] for k in range(len(rule))]
        sums = left.where("not grow").agg(*(F.coalesce(F.sum(F.when(covers(h), value)), F.lit(0))
                                            for h in heads for value in (F.col("bad"), 1 - F.col("bad")))).first()
        scores = [(b - g) / (b + g) if b + g else -1.0 for b, g in zip(sums[::2], sums[1::2])]
        best = scores.index(max(scores))
        b, g = sums[2 * best:2 * best + 2]
        if not b or b < least_share * n_bad or b < least_precision * (b + g):
            break
        rules.append(heads[best])
        left = left.where(~covers(heads[best]))
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The first rule that covers a document, as text, or null."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        chosen = F.when(covers(rule), " and ".join(map(str, rule))).otherwise(chosen)
    return chosen


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document and whether it is kept.

    Texts of fewer than 50 words, or with more than half of their words in
    repeated windows, always fail. Of the others, those that a learned rule
    covers are rejected; ``rejected_by`` names it. ``labels`` gives
    ``quality`` 0 or 1 for some ids; without labels no rule is learned.
    """
    statistics = materialize(text_statistics(documents))
    features = statistics.withColumns({f: F.expr(ratio) for f, ratio in FEATURES.items()}).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    known = labels.where("quality in (0, 1)").select("doc_id", (1 - F.col("quality")).cast("long").alias("bad"))
    rules = learn_rules(features.where("not base_failed").join(known, "doc_id"))
    judged = features.withColumn("rejected_by", rejecting_rule(rules))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by",
        F.xxhash64("doc_id", "text_hash").alias("key"))
