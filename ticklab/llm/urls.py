"""URL filters: hand-kept rules, and the reputation of hosts learnt from labelled pages."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.llm.tables import written

#: Rules (verdict, host, path) of the page filter.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Common public suffixes of more than one label; names one label below them are registered domains.
SUFFIXES = """
    ac.jp ac.nz ac.uk co.id co.il co.in co.jp co.ke co.kr co.nz co.th co.uk co.za com.ar com.au com.bd com.br com.cn
    com.co com.eg com.hk com.mx com.my com.ng com.pe com.ph com.pk com.sa com.sg com.tr com.tw com.ua com.vn edu.au
    edu.cn go.jp gov.au gov.br gov.cn gov.in gov.uk ne.jp net.au net.br net.cn or.jp or.kr org.au org.br org.cn org.nz
    org.uk org.za
""".split()

#: Hosts are blocked if even the upper bound of their share of good pages lies below MIN_GOOD.
#: The bound is BOUND_SDS standard deviations of the posterior above its mean.
MIN_GOOD, BOUND_SDS = 0.5, 1.645

#: Share of hosts that are expected to have nothing in common with their domain.
OUTLIERS = 0.01


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both are empty without `://` or for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def _registered_domain(host: Column, suffixes: Sequence[str]) -> Column:
    """The label before the longest public suffix, and the suffix; a host of one label, or an address, is its own."""
    name = F.regexp_replace(F.regexp_extract(host, r"([^@]*)$", 1), r":\d*$", "")
    labels = F.split(name, r"\.")

    def last(n: int) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    domain = last(2)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        domain = F.when(last(n).isin([s for s in suffixes if s.count(".") + 1 == n]), last(n + 1)).otherwise(domain)
    return F.when(name.rlike(r"^[\d.]+$|^\["), name).otherwise(domain)


def _suffix(domain: Column) -> Column:
    return F.when(domain.rlike(r"^[\d.]+$|^\["), F.lit("")).otherwise(F.regexp_replace(domain, r"^[^.]*\.?", ""))


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function of a positive number, by Stirling's series at x + 8."""
    z = x + 8
    series = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    product = x
    for i in range(1, 8):
        product = product * (x + i)
    return series - F.ln(product)


def _log_beta(a: Column, b: Column) -> Column:
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)


def _prior_weight(groups: DataFrame, parent: str) -> float:
    """How many pages the parent's share counts for when a group's share is estimated.

    The more the groups' shares scatter beyond what their sizes explain, the fewer (method of
    moments for the beta-binomial distribution).
    """
    p = F.col(parent)
    noise = p * (1 - p)
    beyond, room = (
        groups.where("n > 0")
        .agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - p) ** 2 - noise), F.sum(noise * (F.col("n") - 1)))
        .first()
    )
    return 1 / min(0.5, max(1e-6, (beyond or 0) / room if room else 0.5)) - 1


def _drawn(groups: DataFrame, parent: str, name: str) -> DataFrame:
    """Posterior mean of each group's share of good pages, with its parent's as the prior's."""
    weight = _prior_weight(groups, parent)
    return groups.withColumn(name, (F.col("good") + weight * F.col(parent)) / (F.col("n") + weight))


def _shrunk(groups: DataFrame, parent: str, name: str) -> DataFrame:
    """Mean and standard deviation of the posterior of each group's share of good pages.

    groups has n labelled pages, of which `good` were good. The prior mixes two beta
    distributions: most groups resemble their parent, but a few, OUTLIERS of them, may have any
    share. So a group with many pages unlike its parent's is judged by its own pages, however
    much alike the others are.
    """
    p, weight = F.col(parent), F.lit(_prior_weight(groups, parent))
    groups = groups.withColumns({"_a": weight * p, "_b": weight * (1 - p), "_bad": (F.col("n") - F.col("good")).cast("double")})
    a, b, good, bad = F.col("_a"), F.col("_b"), F.col("good").cast("double"), F.col("_bad")
    alike = math.log(1 - OUTLIERS) + _log_beta(a + good, b + bad) - _log_beta(a, b)
    apart = math.log(OUTLIERS) + _log_beta(1 + good, 1 + bad)
    groups = groups.withColumn("_odd", 1 / (1 + F.exp(alike - apart)))

    def moments(a: Column, b: Column) -> tuple[Column, Column]:
        mean = a / (a + b)
        return mean, mean * mean + mean * (1 - mean) / (a + b + 1)

    odd = F.col("_odd")
    mean, square = ((1 - odd) * x + odd * y for x, y in zip(moments(a + good, b + bad), moments(1 + good, 1 + bad)))
    deviation = F.sqrt(F.greatest(F.lit(0.0), square - mean * mean))
    return groups.withColumns({name: mean, f"{name}_deviation": deviation}).drop("_a", "_b", "_bad", "_odd")


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Posterior share of good pages for every host.

    pages has host and good (1, 0, or null for pages without a label). Each host is drawn
    to its registered domain, that to its public suffix, and that to the share among all
    pages; a host without labelled pages takes about its domain's share. Returns host, n, good, reputation and its upper bound.
    """
    hosts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    domain = _registered_domain(F.col("host"), suffixes)
    hosts = written(hosts.withColumn("domain", domain).withColumn("suffix", _suffix(F.col("domain"))), "hosts")
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = written(hosts.groupBy("domain", "suffix").agg(*sums), "domains")
    endings = written(domains.groupBy("suffix").agg(*sums), "suffixes")
    n, good = endings.agg(F.sum("n"), F.sum("good")).first()
    everywhere = F.lit(((good or 0) + 1) / ((n or 0) + 2))

    endings = _drawn(endings.withColumn("everywhere", everywhere), "everywhere", "of_suffix").select("suffix", "of_suffix")
    domains = _drawn(domains.join(endings, "suffix"), "of_suffix", "of_domain").select("domain", "of_domain")
    hosts = _shrunk(written(hosts.join(domains, "domain"), "host-priors"), "of_domain", "reputation")
    bound = F.least(F.lit(1.0), F.col("reputation") + BOUND_SDS * F.col("reputation_deviation"))
    return hosts.select("host", "n", "good", "reputation", bound.alias("upper_bound"))


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: list[tuple[str, str, str]] = RULES,
    min_good: float = MIN_GOOD,
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """Allow or block every page by its url.

    pages has page_id, url and key, labels has key and good (1 or 0). A rule (verdict, host,
    path) fits pages of its host and the hosts below it whose path begins with its path; the
    longest rule decides. Where none fits, a page is blocked if the upper bound of its host's
    reputation is below `min_good`. Returns page_id, host, path, rule (host and path, or
    null), verdict, reputation and upper_bound, for every row of pages. Pages without a host
    count as one host. A key that is labelled more than once is good if all its labels are.
    `suffixes` are the public suffixes of more than one label, such as those of shared blog hosts.
    """
    host, path = _host_and_path(F.col("url"))
    known = labels.where("key is not null").groupBy("key").agg(F.min("good").alias("good"))
    parts = pages.select("page_id", "key", host.alias("host"), path.alias("path"))
    hosts = written(host_reputation(parts.join(known, "key", "left"), suffixes), "host-reputation")

    rule = verdict = F.lit(None).cast("string")
    for decision, of_host, of_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == of_host) | F.col("host").endswith(f".{of_host}")) & F.col("path").startswith(of_path)
        rule = F.when(fits, F.lit(of_host + of_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    by_host = F.when(F.col("upper_bound") < min_good, "block").otherwise("allow")
    return parts.join(hosts, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "reputation", "upper_bound"
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page.

    The first number in a page's path is the document that the page shows; that document's
    labels say whether the page was good, which is of good quality and not toxic.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    key = F.expr("try_cast(nullif(regexp_extract(url, '://[^/?#]*[^?#]*?/([0-9]+)', 1), '') as bigint)")
    good = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality").cast("int"))
    return judge_urls(pages.select("page_id", "url", key.alias("key")), labels.select(F.col("doc_id").alias("key"), good.alias("good")))
