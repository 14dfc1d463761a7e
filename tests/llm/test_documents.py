"""Document operators against brute force on small made-up tables with odd rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm import decontaminate, language_id, quality_rules, url_rules
from tablekit.llm.line_dedup import LineIndex, drop_repeated_lines
from tablekit.llm.ngram_join import choose_bands, one_per_class, similar_texts

COLUMNS = "doc_id long, text string, n_lines string, copy string, item string"


def made(spark, rows):
    """Rows of (id, text) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "a", None, "b") for i, t in rows], COLUMNS)


def prose(rng, n):
    return " ".join(rng.choice("amber birch cedar delta ember frost grove hazel inlet jetty knoll ledge".split()) + str(rng.randrange(9)) for _ in range(n))


def near_copies():
    rng = random.Random(4)
    rows = []
    for _ in range(12):
        words = prose(rng, 120).split()
        for _ in range(rng.randrange(1, 7)):
            changed = list(words)
            for at in rng.sample(range(120), rng.randrange(4)):
                changed[at] = "other"
            rows.append(" ".join(changed))
    rows += [rows[0].upper(), rows[0], "two words", "Two, words!", "", None, "!!!"]
    return list(enumerate(rows)) + [(None, rows[0]), (3, rows[3])]


def test_bands_reach_the_wanted_recall():
    bands, rows = choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= 128


def test_links_equal_brute_force(spark):
    rows = near_copies()

    def grams(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for _, t in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    expected = []
    for i, (doc, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        expected.append((doc, min(ids, default=None), len(links[i])))
    got = [(r.doc_id, r.class_id, r.n_links) for r in similar_texts(made(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = one_per_class(made(spark, rows))
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert {r.doc_id for r in kept.collect()} == {c if c is not None else None for _, c, _ in expected} | {None}


def kept_lines(rows, least=3):
    keys = {i: {k for line in (t or "").split("\n") if len(k := line.strip(" \t").lower()) >= 20} for i, t in rows}
    holders = {}
    for i, own in keys.items():
        for k in own:
            holders.setdefault(k, []).append(i)
    drop = {(i, k) for k, ids in holders.items() if len(ids) >= least for i in ids if i != max(ids)}
    return {i: None if t is None else "\n".join(x for x in t.split("\n") if (i, x.strip(" \t").lower()) not in drop) for i, t in rows}


def test_lines_come_back_when_documents_are_deleted(spark):
    rng = random.Random(8)
    lines = [f"line number {k} of the shared ones" for k in range(12)] + ["short", "", "ÄÄÄÄÄÄÄÄÄÄ"]
    rows = [(i, "\n".join(rng.choice([str.upper, str])(x) if x.isascii() else x for x in rng.choices(lines, k=6))) for i in range(30)] + [(30, None), (31, "")]
    docs = made(spark, rows)
    text = lambda df: {r.doc_id: r.text for r in df.collect()}
    assert text(drop_repeated_lines(docs)) == kept_lines(rows)
    index = LineIndex.build(docs.where("doc_id < 12"), shards=4).insert(docs.where("doc_id >= 12"))
    assert text(index.apply(docs)) == kept_lines(rows)
    gone = spark.range(10, 28)
    left = [r for r in rows if not 10 <= r[0] < 28]
    assert text(index.delete(gone).apply(docs.where("doc_id < 10 OR doc_id >= 28"))) == kept_lines(left)


def test_reparameterized_questions_are_found(spark):
    question = "a farmer in the valley sells 12 apples and 30 pears to a trader who pays 12 coins for every single basket of fruit"
    asked_anew = question.replace("12", "47").replace("30", "8")
    other_shape = question.replace("12 apples", "47 apples").replace("30", "8").replace("12 coins", "5 coins")
    rng = random.Random(2)
    rows = [(1, f"{prose(rng, 30)}. {question.upper()}"), (2, f"{prose(rng, 9)} {asked_anew} {prose(rng, 40)}"), (3, prose(rng, 60)), (4, None), (5, ""),
            (6, question[:40]), (7, other_shape)]
    items = spark.createDataFrame([(9, question), (8, None), (7, "too short")], "item_id long, text string")
    got = {r.doc_id: r.changed for r in decontaminate.find_leaks(made(spark, rows), items).collect()}
    assert got.get(1) is False and got.get(2) is True and not {3, 4, 5, 6, 7} & set(got)
    assert decontaminate.find_leaks(made(spark, rows).limit(0), items).count() == 0


def leaks_of(spark, texts, questions):
    """{(number of the text, number of the question): changed}"""
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_leaks(made(spark, list(enumerate(texts))), items).collect()}


def test_questions_full_of_numbers_and_short_ones_are_found(spark):
    questions = ["add 12 7 9 31 4 18 25 6 11 3 8 14 together",
                 "what is the next number in this series 2 4 8 16 32 64 128 256 and why do you think that it grows",
                 "Who wrote Faust?"]
    rng = random.Random(5)
    texts = [f"{prose(rng, before)} {q} {prose(rng, 20)}" for q in questions for before in range(6)]
    texts += ["count 5 1 2 8 9 3 4 7 6 5 4 3 2 1 9 8 7 slowly", "who wrote a faust"]
    assert leaks_of(spark, texts, questions) == {(i, i // 6): False for i in range(18)}


def test_names_are_found_in_any_case(spark):
    question = "In which year did Albert Einstein receive the Nobel Prize in Physics for his work"
    short = "Every child in the village knows that the old mill stands still today"
    rng = random.Random(6)
    texts = [f"{prose(rng, before)} {q} {prose(rng, 20)}" for before in range(5) for q in (question.lower(), question.replace(" ", "\n"), question.upper())]
    found = leaks_of(spark, texts + [f"he said, {short}"], [question, short])
    assert found == {(i, 0): False for i in range(15)} | {(15, 1): False}
    anew = question.replace("Albert Einstein", "Marie Curie")
    assert leaks_of(spark, [f"{prose(rng, 7)} {anew} {prose(rng, 9)}"], [question]) == {(0, 0): True}


def test_questions_shortened_by_long_names_are_found(spark):
    questions = ["did the physicist Marie Salomea Curie win the prize with Pierre Curie in old Paris",
                 "how far is it from New York City to San Francisco Bay by way of Salt Lake City"]
    anew = ["did the physicist Niels Bohr win the prize with Aage Bohr in old Copenhagen",
            "how far is it from Rome to Milan by way of Florence"]
    other = ["did the physicist Niels Bohr win the prize with Niels Bohr in old Copenhagen", "how far is it from Rome to Milan by boat"]
    rng = random.Random(9)
    texts = [f"{prose(rng, before)} {q} {prose(rng, 20)}" for q in anew for before in range(6)]
    assert leaks_of(spark, texts + other, questions) == {(i, i // 6): True for i in range(12)}
    assert leaks_of(spark, questions, questions) == {(0, 0): False, (1, 1): False}


def test_values_of_several_words_are_one_placeholder(spark):
    question = "a merchant from Paris buys 850 sacks of grain and sells 40 of them in Rome for 3 coins each before winter"
    anew = question.replace("850", "1,200").replace("40", "2.5").replace("Paris", "New York City").replace("Rome", "Stratford-upon-Avon")
    other = question.replace("850", "1,250,000.75").replace("Paris", "Baden-Baden").replace("Rome", "San Marino")
    rng = random.Random(7)
    texts = [f"{prose(rng, n)} {q} {prose(rng, 20)}" for n in range(5) for q in (other, question)]
    assert leaks_of(spark, texts, [question]) == {(i, 0): i % 2 == 0 for i in range(10)}
    assert leaks_of(spark, [question], [other]) == {(0, 0): True}
    assert leaks_of(spark, [anew], [question]) == {(0, 0): True}
    words = spark.range(1).select(decontaminate.template_words(F.lit(anew)).alias("w")).first().w
    assert words[3] == "\x01new\x02york\x02city" and words[5] == "1\x02200" and len(words) == len(question.split())


def test_languages_of_held_out_texts_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known = docs.where(~language_id.held_out("doc_id"))
    model = language_id.train(known)
    found = docs.where(language_id.held_out("doc_id")).select("lang", language_id.language_of(F.col("text"), model).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) > 0.95 * len(found) and not any(r.f.rejected for r in found)
    odd = made(spark, [(1, None), (2, ""), (3, "12 !"), (4, "Съешь ещё этих мягких французских булок, да выпей чаю"), (5, "½")])
    rows = {r.doc_id: r.f for r in odd.select("doc_id", language_id.language_of(F.col("text"), model).alias("f")).collect()}
    assert all(r.rejected for r in rows.values())
    assert all(rows[i].lang == "und" and rows[i].score == 0 for i in (1, 2, 3, 5))
    # Sentences in other languages and random letters, made up for the test.
    foreign = ["La mattina dopo il vecchio pescatore uscì di casa prima dell'alba e camminò lungo la spiaggia fino alla sua barca",
               "Następnego ranka stary rybak wyszedł z domu przed świtem i poszedł wzdłuż plaży do swojej łodzi",
               "Seuraavana aamuna vanha kalastaja lähti kotoa ennen aamunkoittoa ja käveli rantaa pitkin veneelleen",
               "stary rybak wyszedł z domu",
               "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=150))]
    rejected = lambda df: [r.f.rejected for r in df.select(language_id.language_of(F.col("text"), model).alias("f")).collect()]
    assert all(rejected(made(spark, list(enumerate(foreign)))))
    for length in (8, 30, 120, 500):
        starts = docs.where(language_id.held_out("doc_id")).select(F.substring("text", 1, length).alias("text")).where(r"text RLIKE '\\p{L}'")
        assert sum(rejected(starts)) <= 0.01 * starts.count()
    empty = language_id.train(known.limit(0))
    assert odd.select(language_id.language_of(F.lit("text"), empty).alias("f")).first().f.rejected


@pytest.mark.parametrize("text", [None, "", " \n\t", "a b c d e a b c d e", "x x x x x x x", "a\na\n \n \nb # $\n a", "é ü\x0b*|"])
def test_statistics_equal_a_plain_count(spark, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    got = made(spark, [(1, text)]).select(quality_rules.text_statistics(F.col("text")).alias("s")).first().s
    assert tuple(got) == expected


def test_decision_list_learns_a_threshold():
    import numpy as np

    rng = np.random.default_rng(1)
    x = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (x["a"] > 0.8) & (x["b"] <= 0.5)
    rules = quality_rules.learn(x, bad).rules
    fits = np.any([quality_rules._covered(r, x, 3000) for r in rules], axis=0)
    assert (fits == bad).mean() > 0.98
    assert quality_rules.learn(x, np.zeros(3000, dtype=bool)).rules == ()


def test_urls(spark):
    rows = [(1, "http://A.example.com/en/1"), (2, "https://www.example.com/en/"), (3, "http://b.net/es/x?y"), (4, None), (5, "no scheme"),
            (6, "http://x.org?u=http://y"), (7, "http://anet/es/"), (8, "http://b.com")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
           url_rules.judge_urls(spark.createDataFrame([(*r, False) for r in rows], "page_id long, url string, bad boolean"), "page_id").collect()}
    assert got[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[2][2:] == ("www.example.com/en/", "allow") and got[3][2:] == ("net/es/", "block")
    assert got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][:3] == ("x.org", "", None) and got[7][2] is None and got[8][2] is None


def test_slices_hold_every_text_once():
    from tablekit.llm import words

    texts = [None, "", "A b"] * 200 + ["x" * 3_000_000, "end"]
    parts = list(words.slices(texts, 256))
    assert max(len(held) for _, held in parts) == 256
    assert [first for first, _ in parts] == [0, 256, 512, 601]
    assert [t for _, held in parts for t in held] == [(t or "").lower().encode() for t in texts]
