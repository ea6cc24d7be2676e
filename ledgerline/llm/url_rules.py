"""URL filters: given rules first, then association rules mined from labelled URLs.

URLs that a given rule covers are labelled with its verdict. FP-growth finds the
combinations of URL tokens that go with a label; those of enough support and
confidence become rules. Each rule is filed under its rarest token, so that a URL
meets only the rules of its own tokens, and common tokens bring few.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORT = 0.002
CONFIDENCE = 0.8


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and the paths that begin with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"),
                 UrlRule("block", "example.org", "/en/1"), UrlRule("allow", "com", "/fr/"),
                 UrlRule("block", "com", "/de/"))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.select("page_id", "url",
                        F.translate(F.regexp_extract(url, pattern, 1), capitals, capitals.lower()).alias("host"),
                        F.regexp_extract(url, pattern, 2).alias("path"))


def fitting_rule(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``, or null."""
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the last one asked first
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))
        out = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens() -> Column:
    """Tokens of a URL: its host and the domains above it, path segments and query names, without their numbers."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.concat(F.lit("host:"), F.array_join(F.slice(labels, -n, n), ".")))
    shape = F.regexp_replace("path", "[0-9]+", "0")
    segments = F.transform(F.filter(F.split(shape, "/"), lambda s: s != ""), lambda s: F.concat(F.lit("path:"), s))
    names = F.transform(F.regexp_extract_all("url", F.lit("[?&]([^=&#]+)"), F.lit(1)),
                        lambda s: F.concat(F.lit("query:"), s))
    return F.array_distinct(F.concat(domains, segments, F.coalesce(names, F.array().cast("array<string>"))))


def with_common_tokens(urls: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Keep in ``tokens`` what enough labelled URLs have, and let one token stand for all that occur together.

    ``urls`` has ``page_id``, ``tokens`` and ``given``, null where there is no label.
    URLs of one template share many tokens, of which every combination would be as
    frequent as the next. Tokens of exactly the same labelled URLs tell the same, so
    they become one: a URL has it if it has any of them.
    """
    least = support * urls.where("given is not null").count()
    each = urls.select("page_id", F.col("given").isNotNull().alias("labelled"), F.explode("tokens").alias("token"))
    common = (each.where("labelled").groupBy("token")
              .agg(F.count("page_id").alias("n"), F.bit_xor(F.xxhash64("page_id")).alias("pages")).where(F.col("n") >= least))
    together = common.join(common.groupBy("n", "pages").agg(F.min("token").alias("kind")), ["n", "pages"])
    kinds = (each.join(together.select("token", "kind"), "token").groupBy("page_id")
             .agg(F.sort_array(F.collect_set("kind")).alias("tokens")))
    return (urls.drop("tokens").join(kinds, "page_id", "left")
            .withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>"))))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Mine rules from URLs with ``tokens`` and a ``verdict``.

    Returns ``antecedent`` (tokens), ``verdict``, ``confidence`` and ``support``.
    """
    rows = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(rows).associationRules
    verdict = F.element_at("consequent", 1)
    return (rules.where(verdict.startswith("verdict:"))
            .select("antecedent", F.substring(verdict, 9, 10).alias("verdict"), "confidence", "support"))


def file_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Add ``filed``: of a rule's tokens, the one that the fewest ``urls`` have."""
    counts = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    return (rules.withColumn("token", F.explode("antecedent")).join(counts, "token").groupBy(rules.columns)
            .agg(F.min_by("token", F.struct("count", "token")).alias("filed")))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` has ``page_id`` (unique) and ``url``; other columns are ignored. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (the longest given rule that fits, else
    null) and ``verdict``: that rule's, else that of the most confident mined rule,
    else ``default``. A null URL has an empty host and path and gets the default.
    """
    parsed = with_common_tokens(
        with_host_and_path(pages).withColumn("given", fitting_rule(rules).cast("struct<rule:string,verdict:string>"))
        .withColumn("tokens", url_tokens()))
    mined = mine_rules(parsed.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict")))
    mined = file_rules(mined, parsed)
    strength = F.struct("confidence", "support", F.size("antecedent"), "verdict")
    judged = (parsed.where("given is null").select("page_id", "tokens", F.explode("tokens").alias("filed"))
              .join(mined, "filed").where(F.size(F.array_except("antecedent", "tokens")) == 0)
              .groupBy("page_id").agg(F.max(strength).getField("verdict").alias("mined")))
    return (parsed.join(judged, "page_id", "left")
            .select("page_id", "host", "path", F.col("given.rule").alias("rule"),
                    F.coalesce("given.verdict", "mined", F.lit(default)).alias("verdict")))
