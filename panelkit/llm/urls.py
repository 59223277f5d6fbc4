"""Allow and block verdicts for URLs: a curated list decides where it can, and association
rules mined from its decisions judge the rest.

Every URL the list decides is a labelled basket of tokens (host labels, path segments, query
names).  FP-growth finds the token combinations that occur often enough, and those that point
to one verdict with enough confidence become rules.  An inverted index from each rule's rarest
token leads a URL to the rules it can match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.copies import LOWER, UPPER
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

VERDICT_ITEM = "verdict="
TOKEN = re.compile(r"[^/.?&#=:]+")
CURATED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

PAGE_URL_PARTS_SQL = r"""
SELECT page_id,
       translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
FROM pages
"""


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From behind the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the
    URL's, as a struct (rule, verdict); null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: str | None) -> set[str]:
    """Host labels, path segments and query names and values, each marked by its place."""
    if not url or "://" not in url:
        return set()
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    return {f"host:{x.lower()}" for x in TOKEN.findall(host)} | {f"path:{x}" for x in TOKEN.findall(rest[len(host) :])}


@F.pandas_udf(T.ArrayType(T.StringType()))
def tokens_of(urls: pd.Series) -> pd.Series:
    return urls.map(lambda url: sorted(url_tokens(url)))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> list[tuple[frozenset[str], str, float, float]]:
    """(tokens, verdict, confidence, lift) of every rule over ``labelled`` (tokens, verdict).

    Tokens that occur in exactly the same URLs count as one, so a URL that many pages share
    gives one combination instead of one for each subset of its tokens.
    """
    rows = labelled.count()
    if not rows:
        return []
    numbered = labelled.withColumn("row", F.xxhash64(F.col("tokens")).cast("decimal(20,0)"))
    tokens = numbered.select("row", F.explode("tokens").alias("token")).groupBy("token")
    often = tokens.agg(F.count("*").alias("n"), F.sum("row").alias("where")).where(F.col("n") >= min_support * rows)
    # At most (tokens a URL / min_support) tokens are that frequent, whatever the number of URLs.
    twins = often.groupBy("n", "where").agg(F.min("token").alias("token"))
    frequent = [row.token for row in twins.select("token").collect()]
    kept = F.array_intersect("tokens", F.array(*map(F.lit, frequent)) if frequent else F.array().cast("array<string>"))
    baskets = labelled.select(F.array_append(kept, F.concat(F.lit(VERDICT_ITEM), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT_ITEM) & ~F.exists("antecedent", lambda x: x.startswith(VERDICT_ITEM)))
    found = [(frozenset(r.antecedent), r.consequent[0].removeprefix(VERDICT_ITEM), r.confidence, r.lift) for r in rules.collect()]
    # A longer rule that is no surer than one of its parts says nothing new.
    best: dict[tuple[frozenset[str], str], float] = {(tokens, verdict): sure for tokens, verdict, sure, _ in found}
    return [rule for rule in found if all(best.get((rule[0] - {token}, rule[1]), 0.0) < rule[2] for token in rule[0])]


class RuleIndex:
    """Rules by one of their tokens, the one that the fewest rules hold."""

    def __init__(self, rules: Sequence[tuple[frozenset[str], str, float, float]], otherwise: str):
        use: dict[str, int] = defaultdict(int)
        for tokens, *_ in rules:
            for token in tokens:
                use[token] += 1
        self.by_token = defaultdict(list)
        for rule in rules:
            self.by_token[min(rule[0], key=lambda token: (use[token], token))].append(rule)
        self.otherwise = otherwise

    def judge(self, tokens: set[str]) -> str:
        """Verdict of the surest matching rule; of equals the one with more tokens, then block."""
        fitting = [rule for token in tokens for rule in self.by_token.get(token, ()) if rule[0] <= tokens]
        if not fitting:
            return self.otherwise
        return max(fitting, key=lambda rule: (rule[2], len(rule[0]), rule[1], sorted(rule[0])))[1]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], page_id: str = "page_id", url: str = "url", min_support: float = 0.005, min_confidence: float = 0.6) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row.

    ``rules`` are (verdict, host, path) with verdicts allow or block.  URLs that none fits get
    the verdict of the mined rules, and the commonest verdict where those are silent as well
    (allow if the list decided nothing).  A null URL or one without ``://`` has an empty host
    and path.  Repeated rows get equal verdicts; other columns are ignored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    rows = rows.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = rows.withColumn("found", curated_rule(F.col("host"), F.col("path"), rules))
    labelled = reliable_checkpoint(judged.where("found is not null").select(tokens_of("url").alias("tokens"), "found.verdict"))
    votes = {row.verdict: row["count"] for row in labelled.groupBy("verdict").count().collect()}
    commonest = max(sorted(votes), key=votes.get, default="allow")
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(mine_rules(labelled, min_support, min_confidence), commonest))

    @F.pandas_udf("string")
    def mined_verdict(urls: pd.Series) -> pd.Series:
        return urls.map(lambda value: index.value.judge(url_tokens(value)))

    verdict = F.coalesce(F.col("found.verdict"), mined_verdict("url"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(Tables(spark, folder).pages, CURATED_RULES)
