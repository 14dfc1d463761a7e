"""Judge URLs by an allow and block list, and by rules mined from labelled URLs.

A URL becomes a set of tokens: its scheme, host, domain, path words and parameter names.  Tokens
and combinations of tokens nearly all of whose URLs lead to bad pages become block rules, unless
part of them is one already.  FP-growth finds the combinations that are frequent among bad URLs.
Rules are matched through an inverted index from each rule's rarest token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bind import bind
from tablekit.llm.quality_rules import text_statistics
from tablekit.llm.stored import stored
from tablekit.session import read_table

# Verdict, host and path prefix: a host stands for its subdomains too.
LISTED = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): what follows ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased, and from there up to ``?``, ``#`` or the end.  Both are empty for NULL and
    for URLs without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = LISTED) -> Column:
    """The longest rule of the list that fits, as a struct ``verdict``, ``rule``; NULL if none
    does.  Of two equally long rules the one with the longer host wins."""
    chosen = F
    for verdict, domain, prefix in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]))):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        chosen = chosen.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + prefix).alias("rule")))
    return chosen.otherwise(F.lit(None))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; numbers in paths count as one token."""
    host, path = url_parts(url)
    labels = F.split(host, r"\.")
    words = F.transform(F.array_remove(F.split(F.lower(path), r"[/._-]+"), ""),
                        lambda w: F.concat(F.lit("path="), F.regexp_replace(w, r"^\d+$", "#")))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda n: F.concat(F.lit("query="), n))
    found = F.concat(
        F.array(F.concat(F.lit("scheme="), F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z]*", 0)),
                F.concat(F.lit("host="), host), F.concat(F.lit("end="), F.element_at(labels, -1))),
        words, names)
    return F.array_distinct(found)


def mine_rules(labelled: DataFrame, support: float = 0.0005, confidence: float = 0.8, most_tokens: int = 3) -> DataFrame:
    """Block rules (rule, tokens, anchor) from rows of ``url`` and ``bad``.

    A rule has up to ``most_tokens`` tokens, is held by bad URLs that make up at least ``support`` of
    all rows, and at least ``confidence`` of the rows with its tokens are bad.  Its anchor is its
    rarest token.  NULL labels count as not bad.  Without bad URLs there are no rules.

    Only tokens that make no rule by themselves are combined, and of tokens that occur in exactly
    the same URLs only one, so long or often repeated URLs don't multiply the combinations.
    """
    urls = stored(labelled.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"))
                  .withColumn("tokens", url_tokens(F.col("url"))), "labelled-urls")
    rows, bad = urls.agg(F.sum("n"), F.sum("n_bad")).first()
    least = max(1.0, support * (rows or 0))
    same_urls = (F.count(F.lit(1)), F.sum(F.xxhash64("url").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("url", F.lit(1))))
    counts = stored(
        urls.select("url", "n", "n_bad", F.explode("tokens").alias("token")).groupBy("token").agg(
            F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"), F.struct(*same_urls).alias("where")).where(F.col("n_bad") >= least),
        "url-tokens")
    alone = F.col("n_bad") >= confidence * F.col("n")
    rules = counts.where(alone).select(F.array("token").alias("tokens"), F.col("token").alias("anchor"))
    mixed = counts.where(~alone).groupBy("where").agg(F.min("token").alias("token"))
    if bad:
        held = urls.where("n_bad > 0").select("url", "n_bad", F.explode("tokens").alias("token")).join(mixed, "token")
        baskets = held.groupBy("url", "n_bad").agg(F.collect_list("token").alias("items"))
        baskets = baskets.select("items", F.explode(F.sequence(F.lit(1).cast("long"), "n_bad")).alias("copy"))
        frequent = FPGrowth(itemsCol="items", minSupport=min(1.0, least / bad)).fit(baskets).freqItemsets
        sets = frequent.where(F.size("items").between(2, most_tokens)).select(F.array_sort("items").alias("tokens"))
        rarest = sets.select("tokens", F.explode("tokens").alias("token")).join(counts, "token").groupBy("tokens").agg(F.min_by("token", "n").alias("anchor"))
        found = _held(urls, rarest).groupBy("rule_tokens", "anchor").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
        rules = rules.unionByName(found.where(F.col("n_bad") >= confidence * F.col("n")).select(F.col("rule_tokens").alias("tokens"), "anchor"))
    return _minimal(rules)


def _held(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with ``tokens``) beside each rule all of whose tokens they hold."""
    index = rules.select(F.col("tokens").alias("rule_tokens"), "anchor")
    beside = urls.withColumn("anchor", F.explode("tokens")).join(index, "anchor")
    return beside.where(F.size(F.array_except("rule_tokens", "tokens")) == 0)


def _minimal(rules: DataFrame) -> DataFrame:
    """Rules of which no part is a rule too."""
    named = stored(rules.select(F.xxhash64("tokens").alias("rule"), "tokens", "anchor"), "url-rules")
    parts = named.select(F.col("tokens").alias("part"), F.col("anchor").alias("token"))
    longer = named.where(F.size("tokens") > 1).select("rule", "tokens", F.explode("tokens").alias("token")).join(parts, "token")
    longer = longer.where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
    return named.join(longer.select("rule"), "rule", "left_anti")


def matching_urls(urls: DataFrame, rules: DataFrame, id_column: str) -> DataFrame:
    """Ids of URLs that hold all tokens of a rule."""
    tokens = urls.select(F.col(id_column), url_tokens(F.col("url")).alias("tokens"))
    return _held(tokens, rules).select(id_column).distinct()


def visible_text(html: Column) -> Column:
    """What a reader sees of a page: its text without scripts, styles, comments and tags."""
    unseen = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(unseen, r"<[^>]*>", " ")


def is_poor(html: Column, least_words: int = 10, most_repeated: float = 0.2) -> Column:
    """Whether a page has next to no text, or text much of which repeats itself.  NULL has none."""
    statistics = bind(visible_text(html), text_statistics)
    return bind(statistics, lambda s: (s["n_words"] < least_words) | (s["n_repeat_words"] > most_repeated * s["n_words"]))


def judge_urls(urls: DataFrame, id_column: str, url_column: str = "url", bad_column: str = "bad") -> DataFrame:
    """host, path, rule and verdict (allow or block) of every URL.

    The list decides first.  For the rest, rules are mined from all URLs and whether they led to a
    bad page, so hosts and paths with mostly bad pages are blocked as a whole.  URLs
    that nothing blocks are allowed, NULL and malformed ones included.  Rows that share an id
    share what the mined rules say.
    """
    host, path = url_parts(F.col("url"))
    rows = urls.select(F.col(id_column), F.col(url_column).alias("url"), F.col(bad_column).alias("bad"))
    rows = stored(rows.select(id_column, "url", "bad", host.alias("host"), path.alias("path")), "urls")
    rows = rows.withColumn("listed", listed_rule(F.col("host"), F.col("path")))
    rules = mine_rules(rows.select("url", "bad"))
    blocked = matching_urls(rows.where("listed IS NULL"), rules, id_column).withColumn("mined", F.lit("block"))
    return rows.join(blocked, id_column, "left").select(
        id_column, "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict"))


def page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page, with rules mined from the pages' own texts."""
    pages = read_table(spark, sf_dir, "pages")
    return judge_urls(pages.select("page_id", "url", is_poor(F.col("html")).alias("bad")), "page_id")
