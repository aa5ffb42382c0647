"""Allows or blocks URLs by fixed rules for hosts and paths, and beyond them by rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that are frequent among labelled URLs, and PrefixSpan those of long URLs. A combination with one label in
nearly all its URLs becomes a rule. Rules are matched by an inverted index: each is filed under its rarest token, so a
URL looks only at rules of tokens that it has.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import combinations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.llm.common import OTHERS, fold, stored, table

#: Verdict and host with path; a rule holds for subdomains and for longer paths.
FIXED = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9
#: Most tokens of one mined rule.
WIDTH = 3
#: Most tokens of one URL that FP-growth combines; URLs with more are mined by PrefixSpan.
BREADTH = 12
#: Words in host names of gambling, advertising, spam, pill and adult sites.
UNWANTED = "adult ads bet bets betting casino gambling pills poker porn sex slots spam viagra xxx".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1), F.lit(""))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fixed_rule(host: Column, path: Column, rules: list[tuple[str, str]] = FIXED) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens(host: Column, path: Column) -> Column:
    """Each domain suffix of the host, each word of its hyphenated names, and each step of the path with letters in it."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, -i, i), ".")))
    words = F.transform(F.flatten(F.transform(F.filter(labels, lambda x: x.contains("-")), lambda x: F.split(x, "-+"))), lambda w: F.concat(F.lit("word:"), w))
    steps = F.transform(F.filter(F.split(path, "/"), lambda s: s.rlike("[A-Za-z]")), lambda s: F.concat(F.lit("path:"), s))
    return F.array_distinct(F.concat(F.when(host == "", F.array().cast("array<string>")).otherwise(F.concat(suffixes, words)), steps))


def _combinations(baskets: DataFrame, min_support: float, breadth: int) -> DataFrame:
    """Combinations of 2 to ``WIDTH`` items that may be frequent in ``baskets`` (items): tokens.

    FP-growth combines any number of items, exponentially many in a long basket, so baskets of more than ``breadth`` items
    go to PrefixSpan, which stops at ``WIDTH``. What is frequent among all baskets is frequent in one of these two parts.
    """
    short = F.size("items") <= breadth
    found = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets.filter(short)).freqItemsets.select(F.col("items").alias("tokens"))
    long = baskets.filter(~short).select(F.transform("items", lambda t: F.array(t)).alias("sequence"))
    if long.limit(1).count():
        grown = PrefixSpan(minSupport=min_support, maxPatternLength=WIDTH).findFrequentSequentialPatterns(long)
        found = found.union(grown.select(F.flatten("sequence")))
    return found.filter(F.size("tokens").between(2, WIDTH))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               breadth: int = BREADTH) -> list[tuple[tuple[str, ...], str, float]]:
    """Rules from ``labelled`` (tokens, verdict): token combinations, their verdict and its confidence.

    Single tokens are counted first. One that always has the same verdict needs no company, so only the others are
    combined, all of them, in each URL. Every combination found is then counted over all URLs. A combination is dropped
    if a part of it already is a rule for the same verdict with the same confidence or more. At most ``1 / min_support``
    single tokens are frequent for each token place, which bounds the rules.
    """
    least = min_support * labelled.count()
    singles = (
        labelled.select(F.explode("tokens").alias("token"), "verdict").groupBy("token", "verdict").count()
        .groupBy("token").agg(F.sum("count").alias("all"), F.max(F.struct("count", "verdict")).alias("top"))
        .filter(F.col("all") >= max(1.0, least)).select("token", "all", "top.count", "top.verdict").collect())
    sure = [((r.token,), r.verdict, r["count"] / r.all) for r in singles if r["count"] >= max(least, min_confidence * r.all)]
    mixed = [r.token for r in sorted(singles, key=lambda r: (r.all, r.token)) if r["count"] < r.all]
    if len(mixed) > 1:
        in_order = lambda tokens: F.array_intersect(F.from_json(F.lit(json.dumps(mixed)), "array<string>"), F.col(tokens))
        baskets = stored(labelled.select(in_order("tokens").alias("items"), "verdict"), "baskets")
        whole = _combinations(baskets, min_support, breadth).select(in_order("tokens").alias("tokens")).distinct()
        # Equal baskets are looked at once. A combination is filed under its rarest token, which comes first.
        found = (baskets.groupBy("items", "verdict").agg(F.count("*").alias("urls")).select("items", "verdict", "urls", F.explode("items").alias("token"))
                 .join(whole.withColumn("token", F.col("tokens")[0]), "token").filter(F.size(F.array_except("tokens", "items")) == 0)
                 .groupBy("tokens", "verdict").agg(F.sum("urls").alias("count")))
        rules = (found.groupBy("tokens").agg(F.sum("count").alias("all"), F.collect_list(F.struct("verdict", "count")).alias("sides"))
                 .select("tokens", "all", F.inline("sides")).withColumn("confidence", F.col("count") / F.col("all"))
                 .filter((F.col("count") >= least) & (F.col("confidence") >= min_confidence)))
        sure += [(tuple(sorted(r.tokens)), r.verdict, r.confidence) for r in rules.collect()]
    kept: dict[tuple[str, ...], tuple[str, float]] = {}
    for tokens, verdict, confidence in sorted(sure, key=lambda r: (len(r[0]), r[0])):
        parts = (p for n in range(1, len(tokens)) for p in combinations(tokens, n))
        if not any(kept[p][0] == verdict and kept[p][1] >= confidence for p in parts if p in kept):
            kept[tokens] = (verdict, confidence)
    return [(t, v, c) for t, (v, c) in kept.items()]


def labels_of_rules(judged: DataFrame) -> DataFrame:
    """Labels from URLs that fixed rules settle (host, path, _fixed): tokens, verdict.

    A rule for a part of a site says nothing about the rest of it, so such a label leaves out all tokens of the host and
    the rule's own path.
    """
    tokens = url_tokens(F.col("host"), F.col("path"))
    part = F.regexp_extract("_fixed.rule", "/(.*)", 1)
    own = F.transform(F.split(part, "/"), lambda s: F.concat(F.lit("path:"), s))
    elsewhere = F.array_except(F.filter(tokens, lambda t: t.startswith("path:")), own)
    return judged.filter("_fixed is not null").select(F.when(part == "", tokens).otherwise(elsewhere).alias("tokens"), F.col("_fixed.verdict").alias("verdict"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = FIXED, otherwise: str = "allow", labelled: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule (the fixed rule that fits, or null) and verdict to ``pages`` (url).

    Further rules are mined from ``labelled`` (url, verdict), or without it from the URLs that fixed rules settle. A URL that no fixed rule fits gets
    the verdict of its surest mined rule (of equals, the longer one, then allow), or ``otherwise`` without any.
    Repeated rows are judged alike; null and malformed URLs have no tokens. Columns of ``pages`` with the names of new ones
    are replaced; all others stay, whatever their names.
    """
    host, path = host_and_path(F.col("url"))
    known = fold(pages, "url").withColumns({"host": host, "path": path})
    known = known.withColumn("_fixed", fixed_rule(F.col("host"), F.col("path"), rules))
    labels = labels_of_rules(known) if labelled is None else labelled.filter("verdict is not null").select(url_tokens(host, path).alias("tokens"), "verdict")
    mined = mine_rules(stored(labels, "labelled_urls"))
    common = defaultdict(int)
    for tokens, _, _ in mined:
        for t in tokens:
            common[t] += 1
    index = defaultdict(list)
    for tokens, verdict, confidence in mined:
        index[min(tokens, key=lambda t: (common[t], t))].append((list(tokens), verdict, float(confidence)))
    filed = pages.sparkSession.createDataFrame(
        [(t, r) for t, r in index.items()], "token string, found array<struct<tokens: array<string>, verdict: string, confidence: double>>")
    # Only distinct hosts and paths meet the index; its size is bounded by the support.
    places = known.filter("_fixed is null").select("host", "path").distinct().withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    best = F.max(F.struct("r.confidence", F.size("r.tokens").alias("n"), (F.col("r.verdict") == "allow").alias("allow"), "r.verdict"))
    verdicts = (places.select("host", "path", "tokens", F.explode("tokens").alias("token")).join(F.broadcast(filed), "token")
                .select("host", "path", "tokens", F.explode("found").alias("r")).filter(F.size(F.array_except("r.tokens", "tokens")) == 0)
                .groupBy("host", "path").agg(best.alias("best")).select("host", "path", F.col("best.verdict").alias("_mined")))
    judged = known.join(verdicts, ["host", "path"], "left")
    new = [F.col("host"), F.col("path"), F.col("_fixed.rule").alias("rule"), F.coalesce("_fixed.verdict", "_mined", F.lit(otherwise)).alias("verdict")]
    others = [F.col(OTHERS).getField(c).alias(c) if c != "url" else F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*others, *new)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, with rules mined from hosts that are named after unwanted content."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    named = host_and_path(F.col("url"))[0].rlike(rf"(^|[.-])({'|'.join(UNWANTED)})([.-]|$)")
    labelled = pages.select("url", F.when(named, "block").otherwise("allow").alias("verdict"))
    return judge_urls(pages, labelled=labelled).select("page_id", "host", "path", "rule", "verdict")
