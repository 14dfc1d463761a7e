"""Quality filtering by a learned decision list.

Statistics of labelled texts train an ordered list of rules such as "more than 0.3 symbols a
word and words of under 4.5 characters: drop".  Rules are found by sequential covering: a rule
grows condition by condition on two thirds of the examples, is pruned on the last third, and
the examples that it covers are set aside before the next rule is sought.  The list becomes an
ordinary CASE WHEN expression, so filtering runs inside Spark like any other column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bind import bind
from tablekit.llm.sampling import hash_fraction
from tablekit.llm.stored import stored
from tablekit.session import read_table

BLANKS = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 5


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that stand twice or more in the text."""

    def windows(codes: Column) -> Column:
        """Window hashes; near the end, where no full window begins, there is none."""
        whole = F.transform(codes, lambda a, i: F.xxhash64(a, *(F.get(codes, i + k) for k in range(1, REPEAT_WINDOW))))
        return F.slice(whole, F.lit(1), F.greatest(F.size(codes) - (REPEAT_WINDOW - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; sorted by place, each covers the words up to the next.
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = bind(ordered, lambda o: F.filter(
            F.transform(o, lambda x, i: F.when(
                (x["hash"] == F.get(o, i - 1)["hash"]) | (x["hash"] == F.get(o, i + 1)["hash"]), x["at"])),
            lambda at: at.isNotNull()))
        return bind(F.array_sort(repeated), lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
            F.lit(0), lambda total, n: total + n))

    # Most texts repeat nothing, which a set of the hashes tells without sorting.
    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: bind(
        windows(codes), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)))


def text_statistics(text: Column) -> Column:
    """Counts over the whole text as a struct of longs: ``n_words`` (runs of anything but ASCII
    white space), ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in five-word windows that
    occur twice or more).  All are 0 for NULL."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    trimmed = F.btrim(whole, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    return bind(words, counts)


def features(stats: str = "stats") -> dict[str, Column]:
    """Length-independent measures of a statistics column."""
    words = F.greatest(F.col(f"{stats}.n_words"), F.lit(1))
    return {
        "words": F.col(f"{stats}.n_words").cast("double"),
        "word_length": F.col(f"{stats}.word_chars") / words,
        "symbols_per_word": F.col(f"{stats}.n_symbols") / words,
        "repeated_lines_per_word": F.col(f"{stats}.n_dup_lines") / words,
        "repeated_words": F.col(f"{stats}.n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Condition:
    """``feature <= limit`` or, if ``above``, ``feature > limit``."""

    feature: str
    above: bool
    limit: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.limit if self.above else values <= self.limit

    def column(self, measures: dict[str, Column]) -> Column:
        value = measures[self.feature]
        return value > self.limit if self.above else value <= self.limit


@dataclass(frozen=True)
class DecisionList:
    """Rules in order, each a conjunction of conditions; a text is dropped by the first that
    fits and kept if none does."""

    rules: tuple[tuple[Condition, ...], ...]

    def kept(self, measures: dict[str, Column]) -> Column:
        """The verdict as a conditional expression over the measures."""
        verdict = F
        for rule in self.rules:
            fits = F.lit(True)
            for condition in rule:
                fits = fits & condition.column(measures)
            verdict = verdict.when(fits, F.lit(False))
        return verdict.otherwise(F.lit(True)) if self.rules else F.lit(True)


def _covered(rule: Sequence[Condition], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    fits = np.ones(n, dtype=bool)
    for condition in rule:
        fits &= condition.holds(x[condition.feature])
    return fits


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, cuts: int = 40) -> list[Condition]:
    """Add the condition with the most information about bad examples until none are mixed in."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), dtype=bool)
    while bad[inside].any() and not bad[inside].all() and len(rule) < 4:
        now = np.log2(bad[inside].mean())
        best: tuple[float, Condition | None] = (1e-9, None)
        for name, values in x.items():
            for limit in np.unique(np.quantile(values[inside], np.linspace(0, 1, cuts))).tolist():
                for above in (False, True):
                    condition = Condition(name, above, limit)
                    fits = inside & condition.holds(values)
                    hits = (bad & fits).sum()
                    if hits:
                        best = max(best, (hits * (np.log2(hits / fits.sum()) - now), condition), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(x[best[1].feature])
    return rule


def learn(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 5, max_rules: int = 12) -> DecisionList:
    """A decision list from measures and labels.  A rule is accepted if at least ``precision`` of
    the examples it covers are bad, and at least ``least`` of them."""
    rules: list[tuple[Condition, ...]] = []
    left = np.ones(len(bad), dtype=bool)
    check = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and (bad & left & ~check).any():
        grow = left & ~check
        rule = _grow({k: v[grow] for k, v in x.items()}, bad[grow])
        # Cut conditions from the end while that doesn't worsen the rule on unseen examples.
        prune = left & check

        def worth(conditions: Sequence[Condition]) -> float:
            fits = prune & _covered(conditions, x, len(bad))
            return ((bad & fits).sum() - (~bad & fits).sum()) / max(fits.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        fits = left & _covered(rule, x, len(bad))
        hits = (bad & fits).sum()
        if not rule or hits < least or hits < precision * fits.sum():
            break
        rules.append(tuple(rule))
        left &= ~fits
    return DecisionList(tuple(rules))


def train(stats: DataFrame, labels: DataFrame, id_column: str = "doc_id", good_column: str = "quality", examples: int = 20_000) -> DecisionList:
    """Learn from rows of ``stats`` (id and a ``stats`` struct) whose label is 1 (good) or 0.

    ``examples`` bounds the rows that training sees; beyond it they are chosen by a hash of the
    id.  Labels that are NULL or of unknown ids are ignored; without labels nothing is dropped.
    """
    known = labels.select(id_column, F.col(good_column).alias("good")).dropna()
    share = examples / max(known.count(), 1)
    chosen = known.where(hash_fraction(id_column) < share)
    rows = stats.join(chosen, id_column).select(id_column, "good", *(c.alias(n) for n, c in features().items())).limit(2 * examples).collect()
    rows.sort(key=lambda r: r[id_column])
    x = {name: np.array([r[name] for r in rows], dtype=float) for name in features()}
    return learn(x, np.array([r.good == 0 for r in rows], dtype=bool))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document: very short and very repetitive ones fail, the
    learned list judges the rest."""
    stats = stored(read_table(spark, sf_dir, "documents").select("doc_id", text_statistics(F.col("text")).alias("stats")), "text-statistics")
    rules = train(stats, read_table(spark, sf_dir, "labels"))
    failed = (F.col("stats.n_words") < 10) | (100 * F.col("stats.n_repeat_words") > 20 * F.col("stats.n_words"))
    return stats.select("doc_id", "stats.*", failed.alias("base_failed"), (~failed & rules.kept(features())).alias("kept"))
