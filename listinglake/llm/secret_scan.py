"""Secrets in texts, found through a trigram inverted index.

Every rule is a regular expression. The letters that any of its matches must
contain give a Boolean query over trigrams; intersecting and uniting posting
lists yields the documents that can match, and only those are searched with
the expression. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.row_keys import row_key
from listinglake.operators.joins import join_small

BLOCK_DOCUMENTS = 4096
SPANS = "array<struct<start:bigint,rank:int,end:bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """``kind`` of secret, its expression, and the group that must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 12),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", "[0-9a-f]{16,}"),
]
# A private key reaches from its first line to its END line. Without one, it goes on through its attributes and
# all lines or long words of base64. Line breaks may be written as \n. Possessive repeats keep long keys off the stack.
_GAP = r"""(?:[\s>#"',]|\\[nr])*+"""
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----|(?:"
    + _GAP + r"(?:Proc-Type|DEK-Info):[^\r\n\\]*+|"
    + _GAP + "[A-Za-z0-9+/]{32,}+={0,2}|"
    + r"""["',]*+(?:[\r\n]|\\[nr])""" + _GAP + r"""[A-Za-z0-9+/]++={0,2}(?=[ \t]*+(?:[\r\n"',]|\\[nr]|$)))*+)""")
# Formats in which well-known services issue keys.
SERVICE_RULES = [
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host_token", "gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("cloud_api_key", "AIza[0-9A-Za-z_-]{35}"),
    SecretRule("chat_token", "xox[abps]-[0-9A-Za-z-]{10,}"),
]
RULES = BASE_RULES + SERVICE_RULES


def _strings(tree, most: int = 8) -> list[set[tuple[str | None, ...]]]:
    """Per element of an expression the strings it can stand for, with None for anything unknown."""
    found = []
    for op, value in tree:
        if op is ops.LITERAL:
            found.append({(chr(value),)})
        elif op is ops.IN and len(value) <= most and all(kind is ops.LITERAL for kind, _ in value):
            found.append({(chr(code),) for _, code in value})
        elif op is ops.SUBPATTERN:
            found.append(_sequences(value[3]))
        elif op is ops.BRANCH:
            found.append(set().union(*map(_sequences, value[1])))
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            found.append(_sequences(value[2]) | {()})
        else:
            found.append({(None,)})
    return found


def _sequences(tree, most: int = 64) -> set[tuple[str | None, ...]]:
    whole = {()}
    for part in _strings(tree):
        if len(whole) * len(part) > most:
            part = {(None,)}
        whole = {a + b for a, b in itertools.product(whole, part)}
    return whole


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match of a pattern contains whole.

    An empty list means that some match needs no trigram, so all texts must
    be searched.
    """
    queries = set()
    for letters in _sequences(parser.parse(pattern)):
        runs = "".join("\0" if c is None else c for c in letters).lower().split("\0")
        queries.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in queries:
        return []
    return sorted((q for q in queries if not any(other < q for other in queries)), key=sorted)


def trigram_postings(documents: DataFrame, trigrams: list[str], block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """For blocks of documents, the keys of those that contain each trigram."""
    blocks = F.lit(1 + documents.count() // block_documents)
    # The outer function makes each text lower case once, not once per trigram.
    held = F.get(F.transform(F.array(F.lower("text")), lambda lower: F.filter(
        F.array(*map(F.lit, trigrams)), lambda t: F.contains(lower, t))), F.lit(0))
    return (documents.select("key", F.explode(held).alias("trigram"))
            .groupBy(F.pmod("key", blocks).alias("block"), "trigram").agg(F.collect_set("key").alias("keys")))


def candidates(documents: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Keys of documents that can match an indexed rule, with the rules' kinds."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    postings = trigram_postings(documents, sorted(set().union(*itertools.chain(*queries.values()))))
    lists = postings.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("index"))

    def having(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("index", F.lit(trigram)), F.array().cast("array<bigint>"))

    found = [F.struct(F.lit(kind).alias("kind"), reduce(F.array_union, (
        reduce(F.array_intersect, map(having, sorted(every))) for every in query)).alias("keys"))
        for kind, query in queries.items()]
    return (lists.select(F.explode(F.array(*found)).alias("f")).select("f.kind", F.explode("f.keys").alias("key"))
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Where a rule matches: code points before each match's start and end."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        good = part["found"].isNotNull() & (F.length(part["value"]) >= rule.least)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"])
                        .cast(SPANS).alias("spans"))

    none = F.array().cast(SPANS)
    walked = F.aggregate(parts, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), step)
    return F.when(text.rlike(rule.pattern), walked["spans"]).otherwise(none)


def find_secrets(documents: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, the spans of all rules' matches in order of start and rule.

    Each rule's matches are its leftmost ones without overlap; those whose
    value is too short are dropped. A null text has none. Rows of the same
    id and text share their index entry and each keep their result.
    """
    keyed = documents.drop("secrets").select(F.struct("*").alias("row"), "text", row_key().alias("key"))
    marked = join_small(keyed, candidates(keyed.select("key", "text"), rules), "key", "left")
    text = F.coalesce("text", F.lit(""))
    spans = [_spans(text, rule, rank) if not trigram_query(rule.pattern) else
             F.when(F.array_contains("kinds", rule.kind), _spans(text, rule, rank)).otherwise(F.array().cast(SPANS))
             for rank, rule in enumerate(rules)]
    return marked.withColumn("secrets", F.sort_array(F.concat(*spans))).select("row.*", "secrets")


def secret_report(documents: DataFrame) -> DataFrame:
    """Number and places of secrets in each document, as ``kind:start:end`` in code points."""
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{BASE_RULES[rank].kind}")

    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return find_secrets(documents.select("doc_id", "text")).select(
        "doc_id", *map(number, range(len(BASE_RULES))), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def redact_secrets(documents: DataFrame, replacement: str = "[secret]") -> DataFrame:
    """Put ``replacement`` where a text has secrets; overlapping ones are replaced together."""
    found = find_secrets(documents)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring("text", (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(replacement))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate("secrets", start, step, lambda s: F.concat(
        s["out"], F.substring("text", (s["at"] + 1).cast("int"), F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")
