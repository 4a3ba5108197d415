"""Which urls to keep: listed rules first, then the reputation of their host.

A host's reputation is the share of its pages that turned out well.  Few pages say little,
so a host leans on its registered domain, that on its suffix, and that on all pages.  How
much a level leans on the one above it (the strength of its beta prior) follows from how
far its groups differ beyond chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewell.llm.staging import Staging

#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.mx", "gov.uk", "org.uk")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Least and greatest correlation of two outcomes of one group: priors weigh 1 to 10,000 pages.
CORRELATION = (1e-4, 0.5)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), LETTERS, LETTERS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def has_running_text(html: Column, least_words: int = 50) -> Column:
    """Whether a page shows ``least_words`` words or more outside its markup, scripts and styles."""
    shown = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return F.size(F.array_remove(F.split(shown, r"\s+"), "")) >= least_words


def last_labels(name: Column, n: Column) -> Column:
    """The last ``n`` labels of a host name."""
    return F.call_function("substring_index", name, F.lit("."), -n)


def parents(host: Column) -> Column:
    """A host and all names above it: ``a.b.c`` has ``c``, ``b.c`` and ``a.b.c``."""
    labels = F.length(host) - F.length(F.translate(host, ".", "")) + 1
    return F.transform(F.sequence(F.lit(1), labels), lambda n: last_labels(host, n))


def prior_strength(groups: DataFrame) -> float:
    """How many pages the prior of these groups is worth.

    ``groups`` has the pages ``n`` and good pages ``good`` of each group and the share ``prior``
    that is expected of it.  If the groups' counts vary no more than draws would, it is great.
    """
    chance = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    excess = F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - chance)
    found = groups.agg(excess.alias("excess"), F.sum((F.col("n") - 1) * chance).alias("most")).first()
    least, most = CORRELATION
    return 1 / min(max(found.excess / found.most if found.most else least, least), most) - 1


def reputations(hosts: DataFrame, width: float = 2.0) -> DataFrame:
    """The share of good pages expected of each host: ``expected``, and ``at_most``, its upper bound.

    ``hosts`` has one row per ``host`` with its ``n`` judged pages and ``good`` ones.  The bound
    lies ``width`` standard deviations of the posterior above its mean.
    """
    hosts = hosts.withColumn("name", F.regexp_replace("host", r"^.*@|:\d*$", ""))
    labels = F.when(F.substring_index("name", ".", -2).isin(*LONG_SUFFIXES), 2).otherwise(1)
    hosts = hosts.withColumns({"suffix": last_labels(F.col("name"), labels), "domain": last_labels(F.col("name"), labels + 1)})
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = F.lit(good / n if n else 0.5)

    def totals(level: str, *names: str) -> DataFrame:
        return hosts.groupBy(level, *names).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    def expected(groups: DataFrame) -> tuple[Column, Column]:
        strength = prior_strength(groups)
        weight = F.col("n") + strength
        return (F.col("good") + strength * F.col("prior")) / weight, weight

    suffixes = totals("suffix").withColumn("prior", overall)
    suffixes = suffixes.select("suffix", expected(suffixes)[0].alias("prior"))
    domains = totals("domain", "suffix").join(suffixes, "suffix")
    domains = domains.select("domain", expected(domains)[0].alias("prior"))
    judged = hosts.join(domains, "domain")
    mean, weight = expected(judged)
    spread = F.sqrt(F.col("expected") * (1 - F.col("expected")) / (F.col("weight") + 1))
    return judged.select("host", mean.alias("expected"), weight.alias("weight")).select("host", "expected", (F.col("expected") + width * spread).alias("at_most"))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the listed rules of its name and of all names above it."""
    rule = F.struct(
        F.length(F.concat("on", "path")).alias("length"), F.length("on").alias("depth"), "path",
        F.concat("on", "path").alias("rule"), "verdict",
    )
    listed = rules.select(F.col("host").alias("on"), "path", "verdict")
    names = hosts.select("host", F.explode(parents(F.col("host"))).alias("on"))
    return names.join(listed, "on").groupBy("host").agg(F.collect_set(rule).alias("rules"))


def judge_urls(pages: DataFrame, good: Column, rules: DataFrame, least_good: float = 0.5) -> DataFrame:
    """Allow or block the ``url`` of every page.

    ``rules`` has ``verdict``, ``host`` and ``path``: a rule fits its host and all subdomains if
    the url's path starts with the rule's.  The longest rule decides.  Where none fits, a url
    is blocked if even the upper bound of its host's share of good pages is under ``least_good``.
    ``good`` tells which pages turned out well; null leaves a page out of its host's record.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row per input row;
    other columns are ignored.  Urls that are null or without ``://`` have an empty host and
    path, and such pages share one record.  Hosts without judged pages lean on the others.
    """
    staging = Staging(pages.sparkSession, "urls")
    host = host_of(F.col("url"))
    hosts = staging.write(pages.select(host.alias("host"), good.alias("good")).groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good")))
    blocked = reputations(hosts).select("host", (F.col("at_most") < least_good).alias("blocked"))
    # Written first, so that the join below shuffles both sides and a host with very many pages can be split.
    known = staging.write(blocked.join(rules_by_host(hosts, rules), "host", "left"))
    urls = pages.select("page_id", host.alias("host"), path_of(F.col("url")).alias("path"))
    best = F.array_max(F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"])))
    return urls.join(known, "host").select("page_id", "host", "path", "blocked", best.alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
    )
