"""Judge page addresses by rules and by what labelled pages say about their hosts.

Each host's rate of bad pages is a beta-binomial estimate whose prior is its
registered domain, whose prior is its suffix, whose prior is the whole web. How
strongly a level leans on the one above is estimated from how much the rates of
its members differ (method of moments), so a host with few labels follows its
domain and a host with many speaks for itself. A host is blocked when even the
lower bound of its rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.tables import read_table

# (verdict, rule): a host with all its subdomains, then the start of a path.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))

# Country suffixes under which names are registered one level deeper.
TWO_PART_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
                     "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://`` or url."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or url."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffix(host: Column) -> Column:
    """The public suffix of a host: its last label, or two for the listed country suffixes."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it."""
    return F.when(F.substring_index(host, ".", -2).isin(*TWO_PART_SUFFIXES),
                  F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def longest_rule(host: Column, path: Column, rules=URL_RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does."""
    fitting, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return fitting, verdict


def prior_strength(rates: DataFrame, key: str) -> DataFrame:
    """One row, ``strength``: how many pages the prior of a level is worth.

    From the spread of the rates of the level's members around the overall
    rate beyond what chance gives; between 1 and 10,000 pages.
    """
    members = rates.groupBy(key).agg(F.sum("bad").alias("bad"), F.sum("judged").alias("judged"))
    total = members.agg(F.sum("bad").alias("all_bad"), F.sum("judged").alias("all_judged"))
    rate = F.col("all_bad") / F.col("all_judged")
    spread = (members.crossJoin(total)
              .select(F.pow(F.col("bad") - F.col("judged") * rate, 2).alias("square"), "judged", (rate * (1 - rate)).alias("chance"))
              .agg(F.sum("square").alias("square"), F.sum("judged").alias("n"), F.first("chance").alias("chance"),
                   F.sum(F.col("judged") * (F.col("judged") - 1)).alias("pairs")))
    alike = F.try_divide(F.try_divide("square", "chance") - F.col("n"), F.col("pairs"))
    return spread.select(F.greatest(F.lit(1.0), F.least(F.lit(1e4), F.coalesce(
        F.when(alike > 0, 1 / alike - 1), F.lit(1e4)))).alias("strength"))


def host_reputation(outcomes: DataFrame, hosts: DataFrame, deviations: float = 1.645) -> DataFrame:
    """The shrunk rate of bad pages of every host in ``hosts`` (column ``host``), labelled or not.

    ``outcomes`` holds labelled pages: ``host`` and ``bad`` (0 or 1; rows with
    null are ignored). Returns ``host, judged, bad_rate, bad_rate_low``, the
    posterior mean and its bound ``deviations`` standard deviations below.
    Without any outcome the rate is 0.
    """
    rates = outcomes.where("bad is not null").groupBy("host").agg(F.sum("bad").alias("bad"), F.count("*").alias("judged"))
    rates = rates.select("*", registered_domain(F.col("host")).alias("domain"), host_suffix(F.col("host")).alias("suffix"))
    overall = rates.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("judged")), F.lit(0.0)).alias("web_rate"))
    found = (hosts.select("host").distinct()
             .select("host", registered_domain(F.col("host")).alias("domain"), host_suffix(F.col("host")).alias("suffix"))
             .crossJoin(overall).withColumnRenamed("web_rate", "rate"))
    # Each level's strength and the overall rate are single rows.
    for level in ("suffix", "domain", "host"):
        counts = rates.groupBy(level).agg(F.sum("bad").alias("level_bad"), F.sum("judged").alias("level_judged"))
        bad, judged = F.coalesce("level_bad", F.lit(0)), F.coalesce("level_judged", F.lit(0))
        found = (found.join(counts, level, "left").crossJoin(prior_strength(rates, level))
                 .select("host", "domain", "suffix", judged.alias("judged"), (judged + F.col("strength")).alias("weight"),
                         ((bad + F.col("strength") * F.col("rate")) / (judged + F.col("strength"))).alias("rate")))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return found.select("host", "judged", F.col("rate").alias("bad_rate"),
                        F.greatest(F.lit(0.0), F.col("rate") - deviations * deviation).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, max_bad_rate: float = 0.3, rules=URL_RULES) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, bad_rate, bad_rate_low`` (columns of those names are replaced).

    The longest fitting rule decides; without one, a page is blocked if its
    host's lower bound exceeds ``max_bad_rate``. ``outcomes`` holds ``url`` and
    ``bad``. Addresses that are null or lack ``://`` share the empty host.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")]
    located = pages.select(*own, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = outcomes.select(url_host(F.col("url")).alias("host"), F.col("bad"))
    known = host_reputation(judged, located).select(F.col("host").alias("known__host"), "bad_rate", "bad_rate_low")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    return (located.join(known, F.col("host") == F.col("known__host"), "left")
            .select(*own, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "bad_rate", "bad_rate_low"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pages as ``url, bad``: the last number in a page's path names its document, which is bad if toxic or of low quality."""
    doc_id = F.try_to_number(F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1), F.lit("9" * 18)).cast("long")
    bad = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)).alias("bad"))
    return pages.select("url", doc_id.alias("doc_id")).join(bad, F.col("doc_id") == F.col("labelled")).select("url", "bad")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, page_outcomes(pages, read_table(spark, sf_dir, "labels")))
