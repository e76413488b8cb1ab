"""URL filter: fixed host and path rules first, then the host's reputation.

Labelled pages vote on hosts.  A host with few of them borrows from its registered domain,
and that from its suffix: each level's good share is a beta-binomial estimate around the
level above, whose strength is fitted to how much the shares really vary.  A host is blocked
when even the upper bound of its good share is low, so a few bad pages do not block a host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: (verdict, host and path); the longest that fits decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
#: Public suffixes of two labels; all others count as one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "co.jp", "com.au", "com.br", "co.in", "co.nz", "co.za")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.substring(rest, F.length(host) + 1, 1 << 30)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that covers the host (or a parent domain) and starts the path, else null."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        covered = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(covered & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _domains(host: Column) -> tuple[Column, Column]:
    two = F.substring_index(host, ".", -2)
    suffix = F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))
    labels = F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)
    return labels, suffix


def _shrunk(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Posterior ``mean`` and ``strength`` of each child, with its parent's mean as prior.

    The prior's strength comes from the spread of the children's good shares around their
    parents (method of moments, between 2 and 1000 pages), but a prior weighs no more than the pages that
    the parent itself rests on.
    """
    joined = children.join(parents.select(on, F.col("mean").alias("prior"), F.col("strength").alias("most")), on)
    p, n = F.col("prior"), F.col("n")
    binomial = p * (1 - p)
    spread = F.sum(n * (F.col("good") / n - p) ** 2 - binomial) / F.sum((n - 1) * binomial)
    rho = joined.agg(F.greatest(F.lit(0.001), F.least(F.lit(0.33), F.coalesce(spread, F.lit(0.1))))).scalar()
    return joined.withColumn("k", F.least(1 / rho - 1, "most")) \
        .withColumn("mean", (F.col("good") + F.col("k") * p) / (n + F.col("k"))) \
        .withColumn("strength", n + F.col("k")).drop("prior", "most", "k")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``mean`` good share, its ``strength`` in pages and an ``upper`` bound.

    ``outcomes`` has one row per labelled page: ``host`` and ``good`` (1 or 0).  The bound lies
    two posterior standard deviations above the mean.
    """
    counted = outcomes.groupBy("host").agg(F.sum("good").alias("good"), F.count("good").alias("n")).where("n > 0")
    domain, suffix = _domains(F.col("host"))
    hosts = counted.withColumns({"domain": domain, "suffix": suffix})
    total = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    domains, suffixes = hosts.groupBy("domain", "suffix").agg(*total), hosts.groupBy("suffix").agg(*total)
    everything = suffixes.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("mean"), (F.sum("n") + 2).alias("strength"),
                              F.lit("").alias("top"))
    by_suffix = _shrunk(suffixes.withColumn("top", F.lit("")), everything, "top")
    by_domain = _shrunk(domains, by_suffix, "suffix")
    return _shrunk(hosts.drop("suffix"), by_domain, "domain").select(
        "host", "mean", "strength",
        (F.col("mean") + 2 * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               least_good: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``good_share`` of every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Where no rule fits, a
    host is blocked if the upper bound of its good share is below ``least_good``; hosts without
    labelled pages, and URLs without a host, are allowed.  Repeated rows are judged each.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")) \
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for v, r in rules)) if rules else F.lit(None)
    return parts.join(host_reputation(outcomes), "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(ruled, F.when(F.col("upper") < least_good, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("good_share"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL.  A page shows the document whose number ends its path's first
    two parts; that document's labels (good quality and not toxic) are the page's outcome."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    host, path = url_parts(F.col("url"))
    shown = pages.select(host.alias("host"), F.regexp_extract(path, r"^/[^/]+/([0-9]{1,18})", 1).alias("doc")) \
        .where("doc <> ''").select("host", F.col("doc").cast("long").alias("doc_id"))
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good")
    labelled = read_table(spark, root, "labels").select("doc_id", good).where("good is not null")
    return judge_urls(pages, shown.join(labelled, "doc_id").select("host", "good"))
