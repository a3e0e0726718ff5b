"""URL filter: explicit rules first, then the reputation of the host.

A host's reputation is the share of good pages among its labelled ones,
shrunk towards its registered domain, which is shrunk towards its suffix and
that towards all pages. How strongly follows from the labels themselves: the
less units of one level differ beyond chance, the more they borrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.operators.joins import join_small, materialize

# Verdicts by host and path; the longest rule that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Second-level names under which countries register domains.
SHARED_SECOND_LEVELS = ["ac", "co", "com", "edu", "gov", "net", "org"]
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LEAST_GOOD = 0.5
BOUND_DEVIATIONS = 1.645


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both are empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, URL, 1), upper, upper.lower()), F.regexp_extract(url, URL, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the url's, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def domain_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host, by its last labels."""
    labels = F.split(host, r"\.")
    shared = (F.length(F.element_at(labels, -1)) == 2) & (F.size(labels) > 2) & \
        F.coalesce(F.try_element_at(labels, F.lit(-2)), F.lit("")).isin(SHARED_SECOND_LEVELS)
    last = [F.substring_index(host, ".", -n) for n in (1, 2, 3)]
    return F.when(shared, last[2]).otherwise(last[1]), F.when(shared, last[1]).otherwise(last[0])


def passage_key(passages: Column) -> Column:
    """A hash of the letters and digits of the longest of some passages."""
    longest = F.array_max(F.transform(passages, lambda p: F.struct(F.length(p), p.alias("text"))))["text"]
    return F.xxhash64(F.regexp_replace(longest, r"&#?\w+;|[^\p{L}\p{N}]+", ""))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages whose longest passage stands in labelled documents: ``host``, and ``good`` as 1 or 0.

    A page is good if most of those documents have quality 1 and are not toxic.
    """
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    judged = (documents.where("text is not null").select("doc_id", passage_key(F.split("text", "\n")).alias("passage"))
              .join(labels.select("doc_id", good.cast("double").alias("good")), "doc_id")
              .groupBy("passage").agg((F.avg("good") > 0.5).cast("long").alias("good")))
    shown = pages.where("html is not null").select("host", passage_key(F.split("html", "<[^>]*>")).alias("passage"))
    return shown.join(judged, "passage").select("host", "good")


def _shrink(units: DataFrame, above: DataFrame, parent: str) -> DataFrame:
    """Posterior of each unit's share of good pages, with its parent's mean as prior mean.

    The prior's weight comes from how far the units' counts scatter around
    their parents' means, compared with chance.
    """
    joined = materialize(join_small(units, above.select(parent, F.col("mean").alias("prior")), parent))
    spread = F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) / (F.col("prior") * (1 - F.col("prior")))
    excess, pairs = joined.agg(F.sum(spread - F.col("n")), F.sum(F.col("n") * (F.col("n") - 1))).first()
    correlation = min(max((excess or 0) / (pairs or 1), 0.001), 0.9)
    weight = 1 / correlation - 1
    a, b = F.col("good") + weight * F.col("prior"), F.col("n") - F.col("good") + weight * (1 - F.col("prior"))
    return joined.withColumn("mean", a / (a + b)).withColumn(
        "deviation", F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1))))


def host_reputations(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mean and standard deviation of each host's share of good pages.

    ``hosts`` lists all hosts; those without labelled pages take over their
    domain's or suffix's reputation.
    """
    domain, suffix = domain_levels(F.col("host"))
    counts = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    units = materialize(hosts.join(counts, "host", "left").na.fill(0, ["n", "good"])
                        .withColumns({"domain": domain, "suffix": suffix}))
    n, good = units.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    sums = F.sum("n").alias("n"), F.sum("good").alias("good")
    level = units.select(F.lit("all").alias("all"), F.lit((good + 1) / (n + 2)).alias("mean")).limit(1)
    level = _shrink(units.groupBy("suffix").agg(*sums).withColumn("all", F.lit("all")), level, "all")
    level = _shrink(units.groupBy("domain", "suffix").agg(*sums), level, "suffix")
    return _shrink(units.select("host", "domain", "n", "good"), level, "domain").select("host", "mean", "deviation")


def judge_urls(pages: DataFrame, documents: DataFrame, labels: DataFrame, rules: dict[str, str] = URL_RULES,
               least_good: float = LEAST_GOOD, deviations: float = BOUND_DEVIATIONS) -> DataFrame:
    """Allow or block every page by its url.

    Where no rule fits, a page is blocked if even the upper bound of its
    host's posterior, ``deviations`` above the mean, is below ``least_good``.
    Urls without a host form one host of their own.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    reputations = host_reputations(pages.select("host").distinct(), page_outcomes(pages, documents, labels))
    judged = join_small(pages.drop("html"), reputations, "host", "left")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.try_element_at(F.create_map(*(F.lit(x) for item in rules.items() for x in item)), "rule") if rules else F.lit(None)
    by_host = F.when(F.col("mean") + deviations * F.col("deviation") < least_good, "block").otherwise("allow")
    return judged.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"),
        F.col("mean").alias("good_share"), "deviation")
