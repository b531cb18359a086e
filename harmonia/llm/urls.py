"""Web address filtering: explicit rules first, then a word model of the address.

Host names often run words together.  Each host label is split into the most
probable words by a unigram model (a Viterbi search).  Hosts that hold a word
known from unwanted sites teach a multinomial naive Bayes model over host
words and path tokens what to block; it judges every address without a rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.tables import corpus_table, stored

LONGEST_WORD = 63  # letters in one label of a host name at most


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Words that name unwanted sites: advertising, gambling, adult content, pills and spam.
UNWANTED_WORDS = ("ads", "adult", "adverts", "bet", "bets", "betting", "casino", "escort", "gambling", "lottery", "payday", "pharma", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for NULL or an address without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text like ``example.net/en/``, and its verdict; NULL when none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name), F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """How often each lower-case word of 2 to 63 letters occurs in all texts, markup left out."""
    plain = F.lower(F.regexp_replace(F.col(column), r"<[^>]*+>", " "))
    words = texts.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word"))
    return words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count()


def _cheapest_split(names: pd.Series, found: pd.Series, total: float) -> pd.Series:
    """Viterbi search: the words of each name with the least sum of costs, where the cost is -log(probability)."""
    out = []
    for name, words in zip(names, found, strict=True):
        known = {w["word"]: w["count"] for w in words} if words is not None else {}
        best, cut = np.full(len(name) + 1, np.inf), np.zeros(len(name) + 1, int)
        best[0] = 0
        for end in range(1, len(name) + 1):
            for start in range(max(0, end - LONGEST_WORD), end):
                n = known.get(name[start:end], 0)
                # An unknown word costs more with every letter.
                cost = best[start] + (np.log(total / n) if n else np.log(total) + 2.3 * (end - start))
                if cost < best[end]:
                    best[end], cut[end] = cost, start
        parts, end = [], len(name)
        while end:
            parts.append(name[cut[end] : end])
            end = cut[end]
        out.append(parts[::-1])
    return pd.Series(out)


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Split every distinct ``name`` into its most probable words: one row ``name, words`` each.

    All substrings that could be a word are looked up by a join, so the word
    list may be of any size.
    """
    names = names.where(F.length("name") > 0).distinct()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first().n + 1.0
    cuts = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - i + 1)), lambda n: F.substr("name", i, n))))
    parts = names.select("name", F.explode(F.array_distinct(cuts)).alias("word")).where(F.length("word") > 1)
    known = parts.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("found"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"name": batch["name"], "words": _cheapest_split(batch["name"], batch["found"], total)})

    return names.join(known, "name", "left").mapInPandas(split, "name string, words array<string>")


def address_tokens(addresses: DataFrame, counts: DataFrame, unwanted: Sequence[str]) -> DataFrame:
    """One row ``host, path, token, bad_host`` for each word of the host and each token of the path.

    Runs of digits in a path count as one token.  ``bad_host`` says whether
    the host holds an unwanted word.
    """
    labels = addresses.select("host", F.explode(F.split("host", r"[^\p{L}]+")).alias("name")).distinct()
    words = labels.join(segment_names(labels.select("name"), counts), "name")
    overlap = F.arrays_overlap("words", F.array(*map(F.lit, unwanted)))
    hosts = words.groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"), F.max(overlap).alias("bad_host"))
    in_path = F.split(F.regexp_replace(F.lower("path"), r"\d+", "0"), r"[^\p{L}\p{N}]+")
    tokens = F.concat(F.transform(F.coalesce("words", F.array()), lambda w: F.concat(F.lit("host:"), w)), F.transform(F.array_remove(in_path, ""), lambda w: F.concat(F.lit("path:"), w)))
    return addresses.join(hosts, "host", "left").select("host", "path", F.coalesce("bad_host", F.lit(False)).alias("bad_host"), F.explode(tokens).alias("token"))


def judge_urls(pages: DataFrame, counts: DataFrame, rules: Sequence[UrlRule] = SITE_RULES, unwanted: Sequence[str] = UNWANTED_WORDS, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    A row that a rule fits gets the rule's verdict.  The others are judged by
    a naive Bayes model learned from all distinct addresses: those of hosts
    with an ``unwanted`` word teach what to block, all others what to allow.
    An address that is NULL, has no ``://`` or no token is allowed, unless a
    rule fits.  Existing columns of the four names are replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(url))
    pages = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    seeds = pages.sparkSession.createDataFrame([(w, 1) for w in unwanted], "word string, count long")
    counts = counts.unionByName(seeds).groupBy("word").agg(F.sum("count").alias("count"))
    tokens = stored(address_tokens(pages.select("host", "path").distinct(), counts, unwanted), "address-tokens")

    bad, good = F.sum(F.col("bad_host").cast("long")), F.sum((~F.col("bad_host")).cast("long"))
    prior = tokens.select("host", "path", "bad_host").distinct().agg(bad.alias("b"), good.alias("g")).first()
    per_token = tokens.groupBy("token").agg(bad.alias("b"), good.alias("g"))
    size = per_token.agg(F.count("*").alias("n"), F.sum("b").alias("b"), F.sum("g").alias("g")).first()
    b, g, n = size.b or 0, size.g or 0, size.n
    weight = F.log((F.col("b") + 1) / (b + n + 1.0)) - F.log((F.col("g") + 1) / (g + n + 1.0))
    start = float(np.log(((prior.b or 0) + 1) / ((prior.g or 0) + 1)))
    scores = tokens.join(per_token.select("token", weight.alias("weight")), "token").groupBy("host", "path").agg(F.sum("weight").alias("score"))
    judged = F.when(F.col("score") + start > 0, "block").otherwise("allow")
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return pages.join(scores, ["host", "path"], "left").select("row.*", "host", "path", name.alias("rule"), F.coalesce(verdict, judged).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's address, with word frequencies from the text of all pages."""
    pages = corpus_table(spark, root, "pages")
    return judge_urls(pages.select("page_id", "url"), word_counts(pages, "html")).select("page_id", "host", "path", "rule", "verdict")
