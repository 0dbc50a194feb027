"""Filtering web pages by the reputation of their hosts.

Rules decide the pages they fit. Those decisions are the labelled outcomes from
which every other page is judged: the share of allowed pages of a host is drawn
towards that of its registered domain, a domain's towards that of its suffix, and
a suffix's towards that of all pages. How strongly is measured, level by level,
from how much the groups of one parent differ. A page is blocked where even the
upper posterior bound of its host's share is low. Only DataFrame functions run.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.llm.storage import stored

ALLOW, BLOCK = "allow", "block"

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Suffixes of several labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")

#: Least and greatest correlation within a group; they keep priors finite.
LEAST_RHO, MOST_RHO = 0.001, 0.5


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with small
    letters for A to Z; empty for null and for texts without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the end of the host to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_suffix(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The public part of a host name (``com``, ``co.uk``). User and port don't count."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    two = F.substring_index(name, ".", -2)
    return F.when(two.isin(*long_suffixes), two).otherwise(F.substring_index(name, ".", -1))


def registered_domain(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The suffix and the label before it."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    two = F.substring_index(name, ".", -2)
    return F.when(two.isin(*long_suffixes), F.substring_index(name, ".", -3)).otherwise(two)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null.

    ``rules`` are pairs of a verdict and a host with a path (``example.org/es/``).
    A rule fits its host and all subdomains where the path begins with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        name, at, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(at + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(groups: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """``groups`` (``labelled, good`` and the column ``parent``) with the parent's
    ``share`` as ``_prior`` and the ``_strength`` of that prior in pages.

    The strength comes from the moments of the beta-binomial distribution: the more
    the groups of one parent differ beyond chance, the less the parent counts.
    """
    priors = parents.select(F.col(parent).alias("_parent"), F.col("share").alias("_prior"))
    both = stored(groups.join(priors, F.col(parent) == F.col("_parent")).drop("_parent"), f"shares-by-{parent.strip('_')}")
    chance = F.col("_prior") * (1 - F.col("_prior"))
    beyond = F.pow(F.col("good") - F.col("labelled") * F.col("_prior"), 2) - F.col("labelled") * chance
    pairs = F.col("labelled") * (F.col("labelled") - 1.0) * chance
    rho = F.coalesce(F.try_divide(F.sum(beyond), F.sum(pairs)), F.lit(LEAST_RHO))
    strength = both.agg(F.greatest(F.lit(LEAST_RHO), F.least(F.lit(MOST_RHO), rho)).alias("_rho"))
    return both.crossJoin(F.broadcast(strength)).withColumn("_strength", 1 / F.col("_rho") - 1).drop("_rho")  # one row


def _share() -> Column:
    return (F.col("good") + F.col("_strength") * F.col("_prior")) / (F.col("labelled") + F.col("_strength"))


def host_reputation(hosts: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, labelled, good, share, upper`` from rows of ``host, labelled, good``.

    ``labelled`` pages of a host have an outcome and ``good`` of them a good one;
    hosts without any take the share of their domain, suffix or all pages.
    ``upper`` bounds the share from above, ``z`` standard deviations off its mean.
    """
    sums = [F.sum(c).alias(c) for c in ("labelled", "good")]
    hosts = stored(hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}), "host-outcomes")
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums).withColumn("_all", F.lit(0))
    everything = suffixes.groupBy("_all").agg(*sums).withColumn("share", (F.col("good") + 1) / (F.col("labelled") + 2))
    suffixes = _shrunk(suffixes, everything, "_all").withColumn("share", _share()).select("suffix", "share")
    domains = _shrunk(domains, suffixes, "suffix").withColumn("share", _share()).select("domain", "share")
    judged = _shrunk(hosts, domains, "domain").withColumn("share", _share())
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + F.col("_strength") + 1))
    return judged.select("host", "labelled", "good", "share", F.least(F.lit(1.0), F.col("share") + z * deviation).alias("upper"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], least_share: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, share, upper`` for each row of ``pages``
    (``page_id, url``).

    ``verdict`` is the fitting rule's, else ``block`` where ``upper``, the bound of
    the host's share of good pages, is below ``least_share``, and ``allow`` elsewhere.
    Null and broken urls have an empty host, which is judged like a host without
    outcomes. Repeated rows count each. With no rule or no fitting page, nothing
    is blocked.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    outcome = F.col("_rule.verdict")
    hosts = parsed.groupBy("host").agg(F.count(outcome).alias("labelled"), F.count_if(outcome == ALLOW).alias("good"))
    known = host_reputation(hosts).select(F.col("host").alias("_host"), "share", "upper")
    method = F.when(F.col("upper") < least_share, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return parsed.join(known, F.col("host") == F.col("_host"), "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce(outcome, method).alias("verdict"), "share", "upper"
    )
