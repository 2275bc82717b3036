"""URL filtering: fixed rules first, then the reputation of the page's host.

A host is judged by the pages of it whose outcome is known. Few outcomes say
little, so the host's rate of bad pages is shrunk towards its registered
domain's, that towards its suffix's and that towards the overall rate. How hard
each level pulls is estimated from the outcomes themselves (empirical Bayes). A
page is blocked if the lower bound of its host's rate exceeds a limit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.common import lower_ascii
from cellscope.sources.tables import read_table

# (verdict, host, start of the path). The longest rule that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """Host of a URL with A to Z lower-cased; empty for NULL or without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, from the host's end to ``?``, ``#`` or the end; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits as text (``example.org/es/``) and its verdict, else NULLs.

    A rule fits its host and all subdomains, when the path starts with the rule's.
    """
    text = verdict = F.lit(None).cast("string")
    for outcome, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        text = F.when(fits, F.lit(rule_host + start)).otherwise(text)
        verdict = F.when(fits, F.lit(outcome)).otherwise(verdict)
    return text, verdict


def _pull(level: DataFrame, most: float) -> DataFrame:
    """One row: how many outcomes the parent's rate counts for at this level.

    ``level`` has ``n`` outcomes, ``bad`` ones and the parent's ``prior`` rate.
    The spread of the rates beyond what chance gives is the level's correlation r;
    a beta prior with that spread weighs 1 / r - 1 outcomes.
    """
    spread = F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / F.col("n")
    chance = F.col("prior") * (1 - F.col("prior"))
    sums = level.where("n > 0").agg(
        F.sum(spread).alias("spread"), F.sum(chance).alias("chance"),
        F.sum(chance * (F.col("n") - 1)).alias("room"))
    r = (F.col("spread") - F.col("chance")) / F.when(F.col("room") > 0, F.col("room"))
    weight = F.when(r > 1 / (most + 1), 1 / r - 1).otherwise(most)
    return sums.select(F.greatest(F.lit(1.0), F.coalesce(weight, F.lit(most))).alias("weight"))


def host_reputation(pages: DataFrame, most_weight: float = 1000.0, z: float = 1.645) -> DataFrame:
    """Bad-page rate of every host: ``host, n, bad, rate, rate_low``.

    ``pages`` has ``host`` and ``bad`` (1, 0, or NULL if the outcome is unknown).
    Hosts without outcomes get their domain's rate; with no outcomes at all the
    rate is one half everywhere. The registered domain is taken as the last two
    labels of the host, its suffix as the last one.
    """
    hosts = pages.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumns({
        "domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1)
                            / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("prior"))

    def shrink(level, parent, key):
        level = level.join(parent, key) if key else level.join(parent)
        return level.join(_pull(level, most_weight))  # a single row joins every row

    mean = (F.col("bad") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight"))
    suffix_rate = shrink(suffixes, overall, None).select("suffix", mean.alias("prior"))
    domain_rate = shrink(domains, suffix_rate, "suffix").select("domain", mean.alias("prior"))
    rated = shrink(hosts, domain_rate, "domain").select(
        "host", "n", "bad", mean.alias("rate"), (F.col("n") + F.col("weight")).alias("total"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("total") + 1))
    return rated.select("host", "n", "bad", "rate", (F.col("rate") - z * deviation).alias("rate_low"))


def filter_urls(pages: DataFrame, rules=RULES, limit: float = 0.5) -> DataFrame:
    """Judge every page: ``page_id, host, path, rule, verdict, rate``, one row per input row.

    Pages that a rule decides are the known outcomes from which the other pages'
    hosts are judged. NULL and malformed URLs share the empty host. Repeated rows
    stay, other columns are ignored, and an empty table gives an empty result.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "verdict": verdict})
    reputation = host_reputation(parts.select("host", (F.col("verdict") == "block").cast("long").alias("bad")))
    judged = F.when(F.col("rate_low") > limit, "block").otherwise("allow")
    return parts.join(reputation.select("host", "rate", "rate_low"), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "rate")


def run_filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule or host-reputation verdict for every page of the ``pages`` table."""
    return filter_urls(read_table(spark, data_dir, "pages"))
