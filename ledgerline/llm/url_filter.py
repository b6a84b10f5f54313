"""URL filter: rules for known hosts and paths, and a host's reputation for all other pages.

Some pages have a known outcome (good or bad). A host with few of them says little by
itself, so its rate of bad pages is shrunk towards its registered domain's, that one towards
its public suffix's, and that towards the rate of all pages. Each step is a beta-binomial
model: the level above gives the prior's mean, and how much the rates of siblings differ
beyond chance gives its weight (empirical Bayes, by moments). A page is blocked when its
host's rate of bad pages exceeds ``limit`` with a posterior probability of ``surety`` or
more. A host without known outcomes has the posterior of the level above.

The work is done in built-in column functions. Outcomes are counted per host before they
meet anything else, so a host with most of the pages costs each task one row; pages then meet
one row per host.

Null URLs and those without ``://`` have an empty host and path; as a host, the empty one
has a reputation like any other. Repeated rows count and are judged each. Without known
outcomes only rules block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.lineage import frees_shuffles
from ledgerline.sources.tables import checkpoint_dir, read_table


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host, its subdomains included, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

#: Second-level labels under which countries register domains, as in ``co.uk``.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")
#: Weights of a prior, in pages: it neither vanishes nor overrules any number of outcomes.
WEIGHTS = (0.5, 1_000.0)


def host_of(url: str = "url") -> Column:
    """The text between ``://`` and the path, query or fragment, with A-Z in lower case."""
    found = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: str = "host") -> list[Column]:
    """Public suffix and registered domain of a host; a host of digits and dots is its own."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.split(name, r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SHARED_LABELS)
    size = F.when(name.rlike("^[0-9.]+$"), F.size(labels)).when(country, 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    return [last(size).alias("suffix"), last(size + 1).alias("domain")]


def _matching(rules: tuple[Rule, ...], value) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        chosen = F.when(fits & F.col("path").startswith(rule.path), F.lit(value(rule))).otherwise(chosen)
    return chosen


def _prior_weight(groups: DataFrame, above: str) -> Column:
    """How many pages a level's prior weighs: from the spread of the rates of groups around those of the level above.

    ``groups`` has the counts ``n`` and ``bad`` of each group, and ``above`` names its parent. By chance alone, the
    squared deviations weighted by n would sum to p (1 - p) per free group; what is beyond shows how groups differ.
    """
    mean = F.sum("bad") / F.sum("n")
    siblings = groups.groupBy(above).agg(
        (F.sum(F.col("bad") * F.col("bad") / F.col("n")) - F.sum("bad") * mean).alias("spread"),
        (mean * (1 - mean)).alias("chance"), (F.count("*") - 1).alias("free"),
        (F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("reach"),
    )
    beyond = F.sum(F.col("spread") - F.col("free") * F.col("chance"))
    share = F.try_divide(beyond, F.sum((F.col("reach") - F.col("free")) * F.col("chance")))
    weight = F.when(share > 0, 1 / share - 1).otherwise(WEIGHTS[1])
    return siblings.agg(F.greatest(F.lit(WEIGHTS[0]), F.least(F.lit(WEIGHTS[1]), weight)).alias("weight")).scalar()


def chance_above(limit: float, a: Column, b: Column, steps: int = 200) -> Column:
    """Probability that a Beta(a, b) variable exceeds ``limit``.

    Both sides of the limit are integrated over the log odds, where the density is smooth, has one peak and falls off
    like exp(-a |x|) to the left and exp(-b x) to the right.
    """
    peak, width = F.log(a / b), F.sqrt(1 / a + 1 / b)
    cut = F.log(F.lit(limit / (1 - limit)))
    # Below the peak by 9 widths, or by 30 decay lengths for flat sides, nothing is left to count.
    left, right = peak - 9 * width - 30 / a, peak + 9 * width + 30 / b

    def log_density(x: Column) -> Column:
        return -a * F.log1p(F.exp(-x)) - b * F.log1p(F.exp(x))

    top = log_density(peak)

    def mass(start: Column, end: Column) -> Column:
        step = F.greatest(F.lit(0.0), end - start) / steps
        # Midpoints of equal steps.
        return step * F.aggregate(
            F.sequence(F.lit(0), F.lit(steps - 1)), F.lit(0.0), lambda total, i: total + F.exp(log_density(start + (i + 0.5) * step) - top)
        )

    above = mass(F.greatest(left, cut), right)
    return above / (above + mass(left, F.least(right, cut)))


@frees_shuffles
def host_reputations(outcomes: DataFrame, hosts: DataFrame, limit: float = 0.5) -> DataFrame:
    """Per host of ``hosts`` (distinct) or ``outcomes``: known pages ``n``, the shrunk rate ``bad_rate``, and ``surety``.

    ``outcomes`` has a row per page with a known outcome: ``host`` and ``bad`` (boolean). ``surety`` is the posterior
    probability that the host's rate of bad pages is above ``limit``; null if there are no outcomes at all.
    """
    checkpoint_dir(hosts.sparkSession)
    counted = outcomes.where("bad IS NOT NULL").groupBy("host").agg(
        F.count("*").cast("double").alias("n"), F.count_if("bad").cast("double").alias("bad")
    )
    known = hosts.join(counted, "host", "full").select("host", *_levels(), "n", "bad").fillna(0.0, ["n", "bad"]).checkpoint()
    above = known.agg((F.sum("bad") / F.nullif(F.sum("n"), F.lit(0))).alias("rate")).scalar()
    rates = known.select(F.lit("").alias("all")).distinct().withColumn("rate", above)
    parent = "all"
    for level in LEVELS:
        names = {level: F.max(parent).alias(parent)} if parent != "all" else {level: F.lit("").alias("all")}
        groups = known.groupBy(level).agg(names[level], F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        weight = _prior_weight(groups.where("n > 0"), parent)
        rates = groups.join(rates.withColumnRenamed("rate", "prior"), parent).withColumn("weight", weight).select(
            level, "n", (F.col("bad") + F.col("weight") * F.col("prior")).alias("a"),
            (F.col("n") - F.col("bad") + F.col("weight") * (1 - F.col("prior"))).alias("b"),
        ).withColumn("rate", F.col("a") / (F.col("a") + F.col("b")))
        if level != "host":
            rates, parent = rates.select(level, "rate"), level
    least = F.lit(1e-3)
    return rates.select(
        "host", F.col("n").cast("long").alias("n"), F.col("rate").alias("bad_rate"),
        chance_above(limit, F.greatest("a", least), F.greatest("b", least)).alias("surety"),
    )


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, limit: float = 0.5, surety: float = 0.95) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate``, ``surety``.

    ``outcomes`` has ``url`` and ``bad`` (boolean) of pages known to be good or bad. ``rule`` is host and path of the
    longest rule that fits, and decides; without one, the host's reputation does.
    """
    judged = pages.select("page_id", host_of().alias("host"), path_of().alias("path")).withColumns(
        {"rule": _matching(rules, lambda r: r.host + r.path), "ruled": _matching(rules, lambda r: r.verdict)}
    )
    reputations = host_reputations(outcomes.select(host_of().alias("host"), "bad"), judged.select("host").distinct(), limit)
    verdict = F.coalesce("ruled", F.when(F.col("surety") >= surety, "block").otherwise("allow"))
    return judged.join(reputations, "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_rate", "surety"
    )


def outcomes_of_documents(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Known outcomes of pages whose extracted document has a quality label (0: bad).

    A page's path ends in the id of the document that was extracted from it.
    """
    doc_id = F.nullif(F.regexp_extract(path_of(), r"/([0-9]{1,18})(?:/|\.html)?$", 1), F.lit("")).cast("long")
    found = pages.select("url", doc_id.alias("doc_id")).where("doc_id IS NOT NULL")
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return found.join(quality, "doc_id").select("url", (F.col("quality") == 0).alias("bad"))


def run_filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every URL of ``pages``, learned from the quality labels of the documents behind them."""
    pages, labels = (read_table(spark, data_dir, t) for t in ("pages", "labels"))
    return filter_urls(pages, outcomes_of_documents(pages, labels))
