"""Find benchmark questions in documents, also when their numbers, names or units changed.

Texts become templates: every number, name and unit of measure is replaced by a placeholder
of its type.  Windows of template words of the benchmark are joined with those of the
documents by hash.  Where a window holds placeholders, the values behind them are compared
too: a question asked anew gives equal values where the original has equal values, and other
values where it has others, over the whole passage; text that merely has the same shape does
not.  Windows that are mostly placeholders count only with the benchmark's own values.

Names are known by their capital letters, which change with case and with the words before.
So windows are also compared with names as plain words, and count if either form matches.

A passage of 13 words holds six windows of eight, and its first word may be taken for a name in
one text only.  The benchmark gives all its windows, so every fifth window of a document is
enough to notice the passage.  Passages that long names shorten are noticed by their windows
with names.  Only documents noticed that way are compared at every word.  All of it is built
from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bind import bind
from tablekit.llm.stored import stored
from tablekit.session import read_table

WINDOW = 8
MIN_WORDS = 13
MAX_BROADCAST_WINDOWS = 1_000_000

# Units of measure and money that count as such after a number.
UNITS = (
    "mm cm m km in inch inches ft feet foot yd yard yards mile miles mg g kg lb lbs pound pounds oz ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years mph kmh percent dollar dollars cent cents euro euros degrees"
).split()

# ASCII control characters, so that plain text stays cheap to process.  The first begins a name,
# the second joins the parts of a number or name.
_MARK, _JOINT = "\x01", "\x02"
_NUMBER_CODE, _NAME_CODE, _UNIT_CODE = 1, 2, 3


def plain_words(text: Column) -> Column:
    """Lower-cased words of a text, with an empty one at an end that isn't a word.  A number with
    separators or decimals is one word."""
    joined = F.regexp_replace(text, r"[.,](?<=\p{N}[.,])(?=\p{N})", _JOINT)
    return F.split(F.lower(joined), rf"[^\p{{L}}\p{{N}}{_MARK}{_JOINT}]+")


def template_words(text: Column) -> Column:
    """The same, but a name (capitalized words in a row inside a sentence, with all that hyphens add) is one word that begins with a mark."""
    marked = F.regexp_replace(text, r"\s+(?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;]\s{1,9})", f" {_MARK}")
    return plain_words(F.regexp_replace(marked, rf"(?:-(?=\p{{L}})| {_MARK}?(?=\p{{Lu}}))(?<={_MARK}[\p{{L}}-]{{1,60}}[ -]{_MARK}?)", _JOINT))


def _n_plain_words(word: Column) -> Column:
    """How many plain words a template word stands for."""
    return F.when(word.startswith(_MARK), F.size(F.split(word, _JOINT))).otherwise(1)


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def _codes(words: Column) -> Column:
    """The template: a code for every placeholder, a hash for every other word."""

    def code(word: Column, i: Column) -> Column:
        return (
            F.when(_is_number(word), F.lit(_NUMBER_CODE).cast("long"))
            .when(word.startswith(_MARK), F.lit(_NAME_CODE).cast("long"))
            .when(word.isin(UNITS) & (i > 0) & _is_number(F.get(words, i - 1)), F.lit(_UNIT_CODE).cast("long"))
            .otherwise(F.xxhash64(word))
        )

    return F.transform(words, code)


def _every(codes: Column, step: int) -> Column:
    """Start (from 1) of the window at every ``step``-th word; NULL if there is none."""
    return F.when(F.size(codes) >= WINDOW, F.sequence(F.lit(1), F.size(codes) - WINDOW + 1, F.lit(step)))


def _with_names(codes: Column) -> Column:
    """Starts of all windows that hold a name."""
    names = F.filter(F.transform(codes, lambda code, i: F.when(code == _NAME_CODE, i + 1)), lambda at: at.isNotNull())
    around = F.transform(names, lambda at: F.sequence(F.greatest(F.lit(1), at - WINDOW + 1), F.least(at, F.size(codes) - WINDOW + 1), F.lit(1)))
    return F.when(F.size(codes) >= WINDOW, F.flatten(around))


def _windows(codes: Column, starts: Column) -> Column:
    """(at, window): start and hash of the windows of template words at ``starts``."""
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(codes, i, WINDOW)).alias("window")))


def _slots(words: Column, codes: Column, at: Column) -> Column:
    """The words of a window that stand behind placeholders; NULL in place of the others."""
    part = F.arrays_zip(F.slice(words, at, WINDOW).alias("word"), F.slice(codes, at, WINDOW).alias("code"))
    return F.transform(part, lambda x: F.when(x["code"].between(_NUMBER_CODE, _UNIT_CODE), x["word"]))


def _all_windows(texts: DataFrame, key: str) -> DataFrame:
    """(key, version, named, words, at, shape, slots, window) of the windows at every word, with
    names as placeholders (``named``) and without.  ``version`` tells texts that share a key apart.  ``shape`` is the hash of the template; ``window`` is the
    same, or a hash of the values too where the window is mostly placeholders: by its shape alone
    it would match any table or list."""
    forms = [F.struct(F.lit(named).alias("named"), F.array_remove(words(F.col("text")), "").alias("words"))
             for named, words in ((False, plain_words), (True, template_words))]
    words = texts.select(key, F.xxhash64("text").alias("version"), F.inline(F.array(*forms)))

    def with_slots(codes: Column) -> Column:
        return F.transform(_windows(codes, _every(codes, 1)), lambda x: F.struct(
            x["at"], x["window"].alias("shape"), _slots(F.col("words"), codes, x["at"]).alias("slots")))

    literal = F.size(F.filter("slots", lambda s: s.isNull()))
    return words.select(key, "version", "named", "words", F.inline(bind(_codes(F.col("words")), with_slots))).withColumn(
        "window", F.when(literal * 2 >= WINDOW, F.col("shape")).otherwise(F.xxhash64("shape", "slots")))


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """(item, item_version, named, item_at, shape, window, item_slots, part, n_windows, n_named) of the
    items of at least six different windows.  Both forms of the same words share a ``part``;
    ``n_named`` counts the parts that have a window with names as placeholders."""
    start = F.aggregate(F.slice("words", 1, F.col("at") - 1), F.lit(1), lambda n, word: n + _n_plain_words(word))
    windows = _all_windows(items, "item").select(
        "item", F.col("version").alias("item_version"), "named", F.col("at").alias("item_at"), start.alias("start"),
        "shape", "window", F.col("slots").alias("item_slots"))
    parts = windows.where("NOT named").groupBy("item", "item_version", "start").agg(F.min("window").alias("part"))
    sizes = parts.groupBy("item").agg(F.countDistinct("part").alias("n_windows")).where(F.col("n_windows") > MIN_WORDS - WINDOW)
    whole = windows.join(parts, ["item", "item_version", "start"]).join(sizes, "item").drop("start")
    named = whole.where("named").groupBy("item", "item_version").agg(F.countDistinct("part").alias("n_named"))
    return whole.join(named, ["item", "item_version"], "left").fillna(0, ["n_named"])


def _held_whole(source: DataFrame, items: DataFrame) -> DataFrame | None:
    """(id, item) of the texts that hold all words of an item in a row; None if no item has words."""
    def hashes(text: Column) -> Column:
        return F.transform(F.array_remove(plain_words(text), ""), lambda w: F.xxhash64(w))

    whole = stored(items.select("item", hashes(F.col("text")).alias("words")).where(F.size("words") > 0).select(
        "item", F.size("words").alias("n_words"), F.xxhash64("words").alias("whole")), "whole-items")
    lengths = [r.n_words for r in whole.select("n_words").distinct().collect()]
    if not lengths:
        return None

    def runs(words: Column) -> Column:
        def of_length(n: int) -> Column:
            starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
            return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, n)))

        return F.concat(*[of_length(n) for n in lengths])

    held = source.select("id", F.explode(F.array_distinct(bind(hashes(F.col("text")), runs))).alias("whole"))
    small = whole.count() <= MAX_BROADCAST_WINDOWS
    return held.join(F.broadcast(whole) if small else whole, "whole").select("id", "item").distinct()


def _values(item_slots: Column, slots: Column) -> Column:
    """The item's values in a window, each with the value that stands in its place."""
    return F.filter(F.arrays_zip(item_slots.alias("old"), slots.alias("new")), lambda p: p["old"].isNotNull())


def _same_question(values: Column) -> Column:
    """Whether equal values of the item stand for equal values here, and others for others."""
    def different(side: str) -> Column:
        return F.size(F.array_distinct(F.transform(values, lambda p: p[side])))

    pairs = F.size(F.array_distinct(values))
    return (different("old") == pairs) & (different("new") == pairs)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item.

    Returns one row per document and item: the two ids, ``n_matched`` and ``n_windows`` (the
    item's distinct eight-word windows that were found, and all of them) and ``changed``
    (true if no copy with the benchmark's own numbers, names and units was found).  An item
    is held if at least six of its windows are, which 13 words in a row give.  If it has fewer
    with its names as placeholders, all of those are enough.  An item without
    six different windows, such as one of under 13 words, is held where all its words stand in a
    row, and counts as one window; a benchmark item of one common word is thus held by many texts.

    NULL texts and ids match nothing.  Rows that share an id count as one document.  Other
    columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("item IS NOT NULL")
    sought = stored(_benchmark_windows(items), "benchmark-windows")
    small = sought.count() <= MAX_BROADCAST_WINDOWS

    def bounded(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if small else side

    def samples(words: Column, starts: Callable[[Column], Column]) -> Column:
        found = bind(bind(words, _codes), lambda c: _windows(c, starts(c))["window"])
        return F.coalesce(found, F.array().cast("array<bigint>"))

    def sparse(codes: Column) -> Column:
        return _every(codes, MIN_WORDS - WINDOW)

    sampled = source.select("id", F.explode(F.concat(
        samples(plain_words(F.col("text")), sparse),
        samples(template_words(F.col("text")), lambda codes: F.array_union(sparse(codes), _with_names(codes))))).alias("shape"))
    noticed = stored(sampled.join(bounded(sought.select("shape").distinct()), "shape", "left_semi").select("id").distinct(), "noticed")
    windows = _all_windows(source.join(noticed, "id", "left_semi"), "id").select("id", "version", "named", "at", "window", "slots")
    hits = windows.join(bounded(sought.drop("shape")), ["named", "window"])
    # The windows of one passage lie as far from each other here as in the item.
    passages = hits.groupBy("id", "version", "item", "item_version", "n_windows", "n_named", "named", (F.col("at") - F.col("item_at")).alias("place")).agg(
        F.collect_set(F.struct("part", (F.col("item_slots") == F.col("slots")).alias("equal"))).alias("parts"),
        F.flatten(F.collect_set(_values(F.col("item_slots"), F.col("slots")))).alias("values"))
    enough = MIN_WORDS - WINDOW + 1
    # Long names may leave an item fewer windows than that; then all of them are wanted.
    complete = F.col("named") & (F.col("n_named") < enough) & (F.size(F.array_distinct("parts.part")) == F.col("n_named"))
    found = (
        passages.select("id", "item", "n_windows", _same_question(F.col("values")).alias("same"), complete.alias("complete"), F.inline("parts"))
        .where("equal OR same")
        .groupBy("id", "item", "n_windows")
        .agg(F.countDistinct("part").alias("n_matched"), F.countDistinct(F.when(F.col("equal"), F.col("part"))).alias("n_equal"),
             F.max(F.col("same") & F.col("complete")).alias("complete"))
    )
    leaks = found.where((F.col("n_matched") >= enough) | F.col("complete")).select("id", "item", "n_matched", "n_windows", (F.col("n_equal") < enough).alias("changed"))
    whole = _held_whole(source, items.join(sought.select("item").distinct(), "item", "left_anti"))
    if whole is not None:
        one = F.lit(1).cast("long")
        leaks = leaks.union(whole.select("id", "item", one, one, F.lit(False)))
    return leaks.withColumnsRenamed({"id": id_column, "item": item_column})


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """docs without the documents that hold a benchmark item; all columns stay."""
    leaks = stored(find_leaks(docs, benchmark, id_column, text_column).select(id_column).distinct(), "leaks")
    return docs.join(leaks, id_column, "left_anti").select(docs.columns)


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark table."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
