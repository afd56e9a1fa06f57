"""Filtering web addresses by association rules over their tokens.

FP-growth finds the token combinations that occur often among labelled
addresses.  Those whose addresses are mostly unwanted become rules.  An
address is matched through an index that lists every rule under its rarest
token, so it meets only rules that it is likely to fit.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.session import cut_lineage

_UNWANTED = "!unwanted"


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to a slash, question mark or hash, with A to Z lower-cased; else empty."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def tokens_of(url: Column) -> Column:
    """The distinct words of host, path and query, marked by where they stand.

    Words are runs of letters and digits; numbers alone are left out, as they
    mostly count pages.
    """
    after = F.coalesce(F.get(F.split(F.lower(url), "[?#]", 2), F.lit(1)), F.lit(""))
    parts = {"host": host_of(url), "path": F.lower(path_of(url)), "query": after}
    found = [
        F.transform(F.regexp_extract_all(part, F.lit(r"([\p{L}\p{N}]*\p{L}[\p{L}\p{N}]*)"), 1), _marked(place))
        for place, part in parts.items()
    ]
    return F.array_distinct(F.concat(*found))


def _marked(place: str):
    return lambda word: F.concat(F.lit(f"{place}:"), word)


def mine_rules(
    labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8, min_pages: int = 10
) -> DataFrame:
    """Rules from labelled addresses (url, unwanted: boolean).

    Tokens that stand in the same labelled addresses are one item, written `host:a|path:b`:
    any of them counts for all.  So words that always come together don't multiply the combinations.
    A rule's tokens occur together in unwanted addresses as often as `min_support` (a
    share of all labelled ones) and `min_pages` ask, and `min_confidence` of the
    addresses that have them are unwanted.  For a single word of a host `min_pages`
    is enough, so that small hosts count in large tables too.  Returns tokens, confidence and
    `listed_under`, the rarest of the tokens.  Null addresses and labels don't
    count; without labelled addresses there are no rules.
    """
    known = labelled.where("url is not null and unwanted is not null").select("url", "unwanted")
    n = known.count()
    if not n or n < min_pages:
        return known.sparkSession.createDataFrame([], "tokens array<string>, confidence double, listed_under string")
    support = max(min_support, min_pages / n)
    items = cut_lineage(_items(known, support * n * (1 - 1e-9)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_UNWANTED))).select(
        F.array_sort("antecedent").alias("tokens"), "confidence"
    )
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    listed = rules.withColumn("token", F.explode("tokens")).join(counts, "token").groupBy("tokens", "confidence").agg(
        F.min_by("token", F.struct("freq", "token")).alias("listed_under")
    )
    single = (F.size("tokens") == 1) & F.col("tokens")[0].rlike(r"^host:[^|]*$")
    return listed.where(~single).unionByName(_host_words(known, min_confidence, min_pages))


def _items(known: DataFrame, least: float) -> DataFrame:
    """The items of every labelled address that stand in at least `least` of them; one more marks the unwanted ones."""
    words = known.select("url", F.explode(tokens_of(F.col("url"))).alias("token"))
    # Tokens with equal sums of address hashes stand in the same addresses.
    places = words.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.xxhash64("url").cast("decimal(20,0)")).alias("where"))
    together = places.where(F.col("n") >= least).groupBy("n", "where").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    # An address has an item if it has the first of its tokens.
    item = together.select(F.col("tokens")[0].alias("token"), F.array_join("tokens", "|").alias("item"))
    found = words.join(item, "token").groupBy("url").agg(F.collect_set("item").alias("items"))
    mark = F.when(F.col("unwanted"), F.array(F.lit(_UNWANTED)))
    none = F.array().cast("array<string>")
    return known.join(found, "url", "left").select(F.concat(F.coalesce("items", none), F.coalesce(mark, none)).alias("items"))


def _host_words(known: DataFrame, min_confidence: float, min_pages: int) -> DataFrame:
    """Rules of one host word each, counted without a share of all addresses to reach."""
    words = known.select(F.explode(tokens_of(F.col("url"))).alias("token"), "unwanted").where(F.col("token").startswith("host:"))
    counts = words.groupBy("token").agg(F.count_if("unwanted").alias("n"), F.avg(F.col("unwanted").cast("int")).alias("confidence"))
    return counts.where((F.col("n") >= min_pages) & (F.col("confidence") >= min_confidence)).select(
        F.array("token").alias("tokens"), "confidence", F.col("token").alias("listed_under")
    )


def unwanted_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct `url`s that fit a rule, with the highest confidence of those that they fit."""
    words = urls.select("url", tokens_of(F.col("url")).alias("own")).withColumn("token", F.explode("own"))
    listed = rules.withColumn("token", F.explode(F.split("listed_under", r"\|")))
    fits = words.join(listed, "token").where(F.forall("tokens", lambda t: F.arrays_overlap(F.split(t, r"\|"), "own")))
    return fits.groupBy("url").agg(F.max("confidence").alias("confidence"))


def stated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the stated rules that fits, as a struct of its `rule` and `verdict`; null if none does.

    rules: verdicts by rule, such as `example.org/en/`.  A rule fits its host and all
    subdomains, if the path starts with the rule's.
    """
    fitting = []
    for rule, verdict in rules.items():
        own_host, slash, rest = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def judge(pages: DataFrame, rules: DataFrame, stated: dict[str, str]) -> DataFrame:
    """Every page's page_id, url, host, path, rule, verdict and confidence.

    A stated rule decides where one fits.  Other pages are blocked if a mined rule fits
    and allowed if none does; so are pages without an address.  Repeated
    rows get equal verdicts, and other columns are not read.
    """
    own = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = stated_rule(F.coalesce("host", F.lit("")), F.coalesce("path", F.lit("")), stated)
    blocked = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return own.withColumn("stated", found).join(unwanted_urls(pages, rules), "url", "left").select(
        "page_id", "url", "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce(F.col("stated.verdict"), blocked).alias("verdict"), "confidence",
    )
