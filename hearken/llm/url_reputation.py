"""URL filtering by rules and by the reputation of hosts.

Labelled page outcomes are shrunk through beta-binomial priors: a suffix such as ``com``
towards the overall rate of bad pages, a registered domain towards its suffix, a host
towards its domain.  How strongly each level pulls is fitted to the spread of the rates
below it.  A host is blocked when even the lower bound of its posterior rate is too high,
so hosts with few or no outcomes are judged by their surroundings and mostly allowed.
Everything is built-in functions, joins and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearken.llm.shared_lines import LOWER, UPPER

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au",
                      "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "net.au", "org.au", "org.uk")
#: A host is blocked when its rate of bad pages lies above this with the certainty of Z deviations.
BAD_RATE, Z = 0.5, 1.64


@dataclass(frozen=True)
class Rule:
    """Verdict for a domain with its subdomains, for paths that start with ``path``."""
    domain: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.domain + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"),
         Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, null if none does; for short lists of rules."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.domain)):
        fits = ((host == rule.domain) | host.endswith("." + rule.domain)) & path.startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _strength(rates: DataFrame, prior: str) -> float:
    """Pseudo-outcomes a prior is worth, from how far rates spread around it beyond chance."""
    n, p, m = F.col("n"), F.col("bad") / F.col("n"), F.col(prior)
    row = rates.where("n > 0").agg(
        F.sum(n * (p - m) ** 2).alias("spread"), F.sum(m * (1 - m)).alias("chance"),
        F.sum((n - 1) * m * (1 - m)).alias("room")).first()
    if not row["room"]:
        return 1.0
    share = (row["spread"] - row["chance"]) / row["room"]  # correlation of outcomes in one group
    return min(1e4, max(1.0, 1 / share - 1)) if share > 0 else 1e4


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior mean ``rate`` and lower bound ``least_rate`` of bad pages for each distinct host.

    ``hosts`` has ``host``; ``outcomes`` has ``host`` and ``bad`` (0 or 1; nulls are ignored).
    Without outcomes all rates come from a flat prior.
    """
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    size = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    counts = outcomes.where("bad is not null").groupBy("host").agg(
        F.count("bad").alias("n"), F.sum("bad").cast("long").alias("bad"))
    by_host = (hosts.select("host").distinct().join(counts, "host", "full").na.fill(0, ["n", "bad"])
               .withColumns({"suffix": tail(size), "domain": tail(size + 1)}))
    totals = by_host.agg(F.sum("n"), F.sum("bad")).first()
    level = F.lit((0.5 + (totals[1] or 0)) / (1 + (totals[0] or 0)))

    table = by_host.withColumn("prior", level)
    for group in ("suffix", "domain"):
        sums = table.groupBy(group).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                                        F.first("prior").alias("prior"))
        pull = F.lit(_strength(sums, "prior"))
        posterior = sums.select(group, ((F.col("bad") + pull * F.col("prior")) / (F.col("n") + pull)).alias("prior"))
        table = table.drop("prior").join(posterior, group)
    pull = F.lit(_strength(table, "prior"))
    a, b = F.col("bad") + pull * F.col("prior"), F.col("n") - F.col("bad") + pull * (1 - F.col("prior"))
    deviation = F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    return table.select("host", "n", (a / (a + b)).alias("rate"),
                        F.greatest(F.lit(0.0), a / (a + b) - Z * deviation).alias("least_rate"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES,
               bad_rate: float = BAD_RATE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every page.

    ``pages`` has ``page_id`` and ``url``, ``outcomes`` has ``url`` and ``bad``; other columns
    are ignored.  The longest fitting rule decides; without one, the host's reputation does.
    A null URL or one without ``://`` has an empty host, which is a host like any other.
    Every row is judged, repeated ones too.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    seen = outcomes.select(host_of(F.col("url")).alias("host"), "bad")
    known = host_reputation(split, seen)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("least_rate") > bad_rate, "block").otherwise("allow")
    return split.join(known, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"),
        "rate", "least_rate")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on all ``pages``; outcomes are the labels of the documents their URLs number.

    A page counts as bad if its document is labelled toxic or of low quality.
    """
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select(
        "doc_id", F.greatest(1 - F.col("quality"), F.col("toxic")).cast("int").alias("bad"))
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    outcomes = pages.withColumn("doc_id", number.try_cast("long"))
    return judge_urls(pages, outcomes.join(labels, "doc_id"))
