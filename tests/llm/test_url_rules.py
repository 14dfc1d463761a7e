"""Mined URL rules against a plain search over all token combinations.  All URLs are made up."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from tablekit.llm.url_rules import is_poor, judge_urls, mine_rules, url_tokens


def plain_rules(rows, support, confidence):
    """Minimal token sets of up to three tokens that reach both limits, as the sets of rows that hold them."""
    found = []
    for size in (1, 2, 3):
        for combination in {c for tokens, _ in rows for c in combinations(sorted(tokens), size)}:
            if any(set(f) <= set(combination) for f in found):
                continue
            held = [bad for tokens, bad in rows if tokens.issuperset(combination)]
            if sum(held) >= max(1, support * len(rows)) and sum(held) >= confidence * len(held):
                found.append(combination)
    return found


def test_rules_equal_a_plain_search(spark):
    rng = random.Random(6)
    urls = []
    for _ in range(250):
        words = rng.sample(["news", "win", "shop", "blog", "bets"], rng.randint(1, 3))
        bad = {"win", "shop"} <= set(words) or "bets" in words and rng.random() < 0.95 or rng.random() < 0.05
        urls.append((f"http://{rng.choice('ab')}.org/{'/'.join(words)}", bad))
    df = spark.createDataFrame(urls, "url string, bad boolean")
    rows = [(set(r.t), r.bad) for r in df.select(url_tokens(F.col("url")).alias("t"), "bad").collect()]
    blocked = lambda rules: {i for i, (tokens, _) in enumerate(rows) if any(tokens.issuperset(r) for r in rules)}
    mined = [r.tokens for r in mine_rules(df, support=0.02).collect()]
    expected = plain_rules(rows, 0.02, 0.8)
    assert blocked(mined) == blocked(expected) and 0 < len(blocked(mined)) < len(rows)
    assert all(not set(a) < set(b) for a in mined for b in mined)


def test_mined_rules_block_unlisted_urls(spark):
    rows = [(i, f"https://farm.org/offer/{i}", i % 10 > 0) for i in range(40)] + [(100 + i, f"https://paper.org/story/{i}", i % 10 == 0) for i in range(200)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), "page_id").collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == set(range(40))
    assert all(r.rule is None for r in got.values())


def test_long_repeated_urls(spark):
    long = "http://a.org/" + "/".join(f"w{i}" for i in range(30))
    for bad in (True, False):
        rows = [(long, bad)] * 50 + [(f"http://b.org/w{i % 30}/x", i % 7 == 0) for i in range(50)]
        rules = mine_rules(spark.createDataFrame(rows, "url string, bad boolean"), support=0.05)
        assert (rules.count() > 0) == bad


def test_poor_pages(spark):
    good = "<p>" + " ".join(f"word{i}" for i in range(30)) + "</p>"
    pages = [(1, good), (2, None), (3, "<script>" + good + "</script><p>few words</p>"), (4, "<b>buy it now or never my friend</b> " * 9), (5, "<!-- " + good + " -->")]
    got = spark.createDataFrame(pages, "id long, html string").select("id", is_poor(F.col("html")).alias("poor")).collect()
    assert {r.id for r in got if r.poor} == {2, 3, 4, 5}
