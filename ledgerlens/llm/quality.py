"""Quality rules from how far a text's distributions lie from those of its language.

Each text has two histograms: of character classes and of its language's common words,
which are those that occur in most of the language's texts. The reference of a language is
the sum over all its texts that pass the basic rules. A text is dropped if
the Jensen-Shannon distance of either histogram from the reference is too large, or if it
has far fewer common words than the reference, as lists and menus do. What is too far
follows from the spread over the language's own texts. Short texts have noisy histograms,
so distances and shares of words are scaled by length. Everything is built-in column
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import WORD_PATTERN
from ledgerlens.llm.workers import stored

#: Words that stand for a language, as they occur in the most of its texts.
COMMON_WORDS = 20
#: One letter stands for each common word, the first one for all other words.
_LETTERS = "".join(chr(0x100 + k) for k in range(COMMON_WORDS + 1))
_BLANK = r"[\x20\x09-\x0D]+"
CLASSES = ("letter", "space", "digit", "mark", "symbol", "other")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Limits lie so many spreads above a language's median. A spread is the way from the lower quartile to the median.
CLASS_SPREADS, WORD_SPREADS, SCARCITY_SPREADS = 6, 8, 5
#: Clean texts with numbers or names in them lie up to this far above the median.
CLASS_MIN_CHARS, CLASS_LEAST_EXCESS = 200, 0.15
WORD_MIN_WORDS, WORD_LEAST_DISTANCE = 100, 0.3
#: The spread of scarcity if chance alone places the common words; few texts may show less.
CHANCE_SPREAD = 0.674


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, though lambdas in the body use it often."""
    return F.transform(F.array(value), body)[0]


def repeat_words(words: Column) -> Column:
    """Words of an array that lie in a three-word window found twice or more in it."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

    def repeated(s: Column) -> Column:
        return F.filter(F.transform(s, lambda x, k: F.when(
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull())

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))),
                           F.lit(0), lambda a, b: a + b)

    places = bound(F.sort_array(bound(words, windows)), repeated)
    return F.when(F.size(words) >= 3, bound(F.sort_array(places), covered)).otherwise(0).cast("long")


def common_words(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """For each language ``known``, the words of letters that occur in the most of its texts, in lower case.

    Texts count, not occurrences, so a text that repeats itself has no more weight than others.
    """
    words = F.explode(F.array_distinct(F.split(F.lower(text_col), _BLANK, -1)))
    counts = (docs.select(lang_col, words.alias("word")).filter(F.col("word").rlike(r"^\p{L}+\z"))
              .groupBy(lang_col, "word").agg(F.count("*").alias("n")))
    place = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.desc("n"), "word"))
    return (counts.withColumn("place", place).filter(F.col("place") <= COMMON_WORDS)
            .groupBy(lang_col).agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("known")))


def text_features(docs: DataFrame, text_col: str = "text", known_col: str = "known") -> DataFrame:
    """Add the counts that the rules use, and the histograms ``classes`` and ``common``, the latter of the known words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)))
    words = F.col("_words")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD_PATTERN))
    known = F.coalesce(F.col(known_col), F.array().cast("array<string>"))
    df = df.select(
        "*", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeat_words(words).alias("n_repeat_words"),
        F.array_join(F.transform(words, lambda w: F.substring(
            F.lit(_LETTERS), F.array_position(known, F.lower(w)).cast("int") + 1, F.lit(1))), "").alias("_letters"),
        F.regexp_replace(text, r"\p{L}+", "").alias("_rest"), F.length(text).alias("_length"))
    rest = F.regexp_replace(F.col("_rest"), _BLANK, "")
    df = df.drop("_words").withColumn("_rest", rest)
    rest = F.col("_rest")

    def number(of: Column, pattern: str) -> Column:
        return F.length(of) - F.length(F.regexp_replace(of, pattern, ""))

    df = df.select("*", number(rest, r"[#*$%&|<>]").cast("long").alias("n_symbols"),
                   number(rest, "[0-9]+").alias("_digits"), number(rest, r"[.,;:!?'\"()-]+").alias("_marks"))
    space = F.col("_length") - F.col("word_chars")
    letters = F.col("word_chars") - F.length("_rest")
    other = F.length("_rest") - F.col("n_symbols") - F.col("_digits") - F.col("_marks")
    counts = [F.length("_letters") - F.length(F.replace(F.col("_letters"), F.lit(c), F.lit(""))) for c in _LETTERS]
    return (df.withColumn("classes", F.array(*[c.cast("long") for c in (
                letters, space, F.col("_digits"), F.col("_marks"), F.col("n_symbols"), other)]))
            .withColumn("common", F.array(*[c.cast("long") for c in counts]))
            .drop("_rest", "_letters", "_length", "_digits", "_marks"))


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms; null if one is empty."""
    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda s, v: s + v)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def shares(x: Column) -> Column:
        return bound(total(x), lambda n: F.transform(x, lambda v: v / F.nullif(n, F.lit(0.0))))

    terms = F.zip_with(shares(a), shares(b), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(total(terms), F.lit(0.0)))


def scarcity(common: Column, reference: Column, n_words: Column) -> Column:
    """How far the share of common words lies below the reference's, in standard deviations of chance."""
    def angle(x: Column) -> Column:
        return F.asin(F.sqrt(_common_share(x)))

    return 2 * F.sqrt(n_words) * (angle(reference) - angle(common))


def _common_share(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda s, v: s + v)
    return 1 - F.get(histogram, 0) / F.nullif(total, F.lit(0.0))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """One row per document: its counts, ``base_failed``, both distances and ``kept``.

    Texts without a language share a reference of their own. A null text has no words and
    fails; repeated rows are judged alike. A language none of whose texts pass the basic
    rules has no reference, and its distances are null.
    """
    docs = docs.select(id_col, F.coalesce(F.col(lang_col), F.lit("")).alias("_lang"), F.col(text_col).alias("_text"))
    # What is joined by language is stored first: one row each, so Spark knows its size, and can
    # broadcast it or split the texts of a language that holds most of them.
    known = stored(common_words(docs, "_lang", "_text"), "common-words")
    features = text_features(docs.join(known, "_lang", "left"), "_text").drop("_text", "known")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    features = stored(features.withColumn("base_failed", failed), "quality-features")
    sizes = {"classes": len(CLASSES), "common": len(_LETTERS)}
    sums = [F.array(*[F.sum(F.when(~F.col("base_failed"), F.col(c)[k])).cast("double") for k in range(n)])
            .alias(f"_{c}") for c, n in sizes.items()]
    common = F.col("common").cast("array<double>")
    references = stored(features.groupBy("_lang").agg(*sums), "language-references")
    judged = features.join(references, "_lang", "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance(F.col("classes").cast("array<double>"), F.col("_classes")).alias("class_distance"),
        distance(common, F.col("_common")).alias("word_distance"), "_lang",
        scarcity(common, F.col("_common"), F.col("n_words")).alias("_scarcity"),
        (_common_share(common) < _common_share(F.col("_common")) / 2).alias("_few"))
    judged = stored(judged.withColumn("_scaled", F.col("word_distance") * F.sqrt("n_words")), "quality-distances")
    quartiles = stored(judged.filter(~F.col("base_failed")).groupBy("_lang").agg(*[
        F.percentile_approx(c, [0.25, 0.5]).alias(f"{c}_quartiles") for c in ("class_distance", "_scaled", "_scarcity")]),
        "language-quartiles")

    def above(column: str, spreads: int, least_spread: float = 0.0) -> Column:
        """Whether the value lies more than so many spreads above its language's median."""
        lower, median = (F.get(f"{column}_quartiles", k) for k in (0, 1))
        return F.col(column) > median + spreads * F.greatest(median - lower, F.lit(least_spread))

    odd_classes = (F.col("word_chars") >= CLASS_MIN_CHARS) & above("class_distance", CLASS_SPREADS, CLASS_LEAST_EXCESS / CLASS_SPREADS)
    odd_words = ((F.col("n_words") >= WORD_MIN_WORDS) & (F.col("word_distance") > WORD_LEAST_DISTANCE)
                 & above("_scaled", WORD_SPREADS))
    few_words = F.col("_few") & above("_scarcity", SCARCITY_SPREADS, CHANCE_SPREAD)
    odd = [F.coalesce(test, F.lit(False)) for test in (odd_classes, odd_words, few_words)]
    return (judged.join(quartiles, "_lang", "left").withColumn("kept", ~(F.col("base_failed") | odd[0] | odd[1] | odd[2]))
            .select(*[c for c in judged.columns if c not in ("_lang", "_scarcity", "_few", "_scaled")], "kept"))
