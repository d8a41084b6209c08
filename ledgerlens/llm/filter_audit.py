"""How text filters interact: what each removes, alone and after others, in every order.

Texts are read once, as bytes, by a finite-state transducer given as a table: its state says
whether the byte before belonged to a word, and each byte's output says what begins or counts
there. The word spans that it yields go into a hash table whose matches are verified byte by
byte, which gives the number of distinct words.

A document's failures are a set of filters, written as the bits of a number. The documents of a
part are counted by such sets, and every order of the filters follows from these few counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix, slices, text_bytes, word_hashes
from ledgerlens.llm.workers import prepare_workers, return_memory, stored, unused_name

COUNTS = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")
#: What a byte can mean, as bits of the transducer's output.
WORD_START, WORD_END, CAPITAL, CONTINUATION, SYMBOL = 1, 2, 4, 8, 16
SYMBOLS = b"#$%&*|"
#: Longer words are compared to their end one by one.
LONG_WORD = 64


def transducer() -> np.ndarray:
    """Outputs by state (0: after white space, 1: within a word) and byte."""
    out = np.zeros((2, 256), np.uint8)
    blank = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
    out[0, ~blank] |= WORD_START
    out[1, blank] |= WORD_END
    out[:, ord("A"):ord("Z") + 1] |= CAPITAL
    out[:, 0x80:0xC0] |= CONTINUATION
    out[:, list(SYMBOLS)] |= SYMBOL
    return out


_OUTPUT = transducer()
_IN_WORD = (_OUTPUT[0] & WORD_START).astype(bool)


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """For each text of a column its COUNTS; null counts as empty."""
    data, bounds = text_bytes(column)
    state = np.zeros(len(data), np.uint8)
    state[1:] = _IN_WORD[data[:-1]]
    first = bounds[:-1][np.diff(bounds) > 0]
    state[first] = 0
    output = _OUTPUT[state, data]

    def places(event: int) -> np.ndarray:
        return np.flatnonzero(output & event)

    def number(event: int) -> np.ndarray:
        return np.diff(np.searchsorted(places(event), bounds))

    starts = places(WORD_START)
    # A word also ends where its text does.
    last = bounds[1:][np.diff(bounds) > 0]
    ends = np.sort(np.concatenate([places(WORD_END), last[_IN_WORD[data[last - 1]]]]))
    owner = np.searchsorted(bounds, starts, "right") - 1
    size = len(column)
    return {"n_words": np.bincount(owner, minlength=size),
            "n_distinct": np.bincount(owner[distinct_words(data, starts, ends, owner)], minlength=size),
            "n_capitals": number(CAPITAL), "n_chars": np.diff(bounds) - number(CONTINUATION), "n_symbols": number(SYMBOL)}


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray,
                   hashes: np.ndarray | None = None) -> np.ndarray:
    """One word of each set of equal words of an owner, by a hash table with open addressing.

    All words look at their slot at once. A free slot takes one of those that want it; words
    equal to the one that it holds are done, and the others go on to the next slot.
    """
    if hashes is None:
        hashes = word_hashes(data, starts)
    bits = max(1, 2 * len(starts) - 1).bit_length()
    table = np.full(1 << bits, -1, np.int32)
    word = np.arange(len(starts), dtype=np.int32)
    slot = (mix(hashes + mix(owner.astype(np.uint64))) >> np.uint64(64 - bits)).astype(np.int64)
    while len(word):
        free = table[slot] < 0
        table[slot[free]] = word[free]
        held = table[slot]
        other = (owner[held] != owner[word]) | (hashes[held] != hashes[word])
        check = np.flatnonzero(~other & (held != word))
        other[check] = ~equal_spans(data, starts[held[check]], ends[held[check]], starts[word[check]], ends[word[check]])
        word, slot = word[other], (slot[other] + 1) & ((1 << bits) - 1)
    return table[table >= 0]


def equal_spans(data: np.ndarray, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """Whether two spans of bytes are equal, for many pairs at once."""
    length = a_end - a
    equal = length == b_end - b
    live = np.flatnonzero(equal)
    for k in range(LONG_WORD):
        live = live[length[live] > k]
        if not len(live):
            return equal
        same = data[a[live] + k] == data[b[live] + k]
        equal[live[~same]] = False
        live = live[same]
    for i in live:
        equal[i] = np.array_equal(data[a[i]:a_end[i]], data[b[i]:b_end[i]])
    return equal


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add COUNTS (long) of every whole text: words, distinct words, ``A`` to ``Z``, code points and SYMBOLS.

    Words are runs of characters other than ASCII white space; case matters. A null text
    counts as empty. Input columns with the names of the added ones are replaced.
    """
    prepare_workers(docs.sparkSession)
    fields = [f"{c}:bigint" for c in COUNTS]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [count_texts(part["text"]) for part in slices([pa.record_batch([column], ["text"])], "text")]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([p[c] for p in parts] or [[]]), pa.int64()) for c in COUNTS], names=list(COUNTS))
        return_memory()

    rest = [c for c in docs.columns if c not in COUNTS or c == text_col]
    name = unused_name("_counts", docs.columns)
    counted = docs.withColumn(name, F.arrow_udf(run, f"struct<{','.join(fields)}>")(F.col(text_col)))
    return counted.select(*[F.col(f"`{c}`") for c in rest], *[F.col(f"{name}.{c}").alias(c) for c in COUNTS])


def failure_profile(docs: DataFrame, failures: Sequence[Column], labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Count the documents of each part by the set of filters that they fail.

    Bit k of ``fails`` is set where ``failures[k]`` holds, a column of ``docs``; null means that the
    document passes. One more filter is added as the last bit: a text that a document with a smaller id
    holds as well. ``labels`` gives ``quality`` and ``toxic`` by id; of repeated ids any 1 counts. Returns
    ``part`` (null: empty), ``fails``, and the numbers of documents ``n``, ``good`` and ``toxic``.

    Rows without an id have no labels, fail no copy test and make nothing a copy. Repeated rows each count.
    """
    own = sum((F.when(f, F.lit(1 << k)).otherwise(F.lit(0)) for k, f in enumerate(failures)), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       own.alias("fails"), F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("text"))
    # Stored, so that Spark can split the rows of an id that very many documents share.
    marks = stored(labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")), "label-marks")
    kind = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    by_id = (rows.join(marks, "id", "left").select("id", "part", "fails", "text", *kind)
             .groupBy("text", "id", "part", "fails", "good", "toxic").agg(F.count("*").alias("n")))
    named = F.col("id").isNotNull()
    by_text = by_id.groupBy("text", "part", "fails", "good", "toxic").agg(
        F.sum("n").alias("n"), F.sum(F.when(~named, F.col("n"))).alias("nameless"),
        F.min(F.when(named, F.struct("id", "n"))).alias("first"))
    # A text has few rows left here: one for each part and pair of labels.
    least = F.min("first.id").over(Window.partitionBy("text"))
    originals = F.when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0) + F.coalesce("nameless", F.lit(0))
    sets = F.explode(F.array(F.struct(F.col("fails"), F.col("originals").alias("n")), F.struct(
        (F.col("fails") + F.lit(1 << len(failures))).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))))
    return (by_text.withColumn("least", least).withColumn("originals", F.coalesce(originals, F.lit(0)).cast("long"))
            .select("part", "good", "toxic", sets.alias("set")).filter("set.n > 0")
            .groupBy("part", F.col("set.fails").alias("fails"))
            .agg(F.sum("set.n").alias("n"), F.sum(F.when(F.col("good"), F.col("set.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("set.n")).otherwise(0)).alias("toxic")))


def audit_orders(profile: DataFrame, names: str) -> DataFrame:
    """What each filter removes at each step of every order, from a failure profile.

    ``names`` has a letter for each bit of ``fails``. One row for each part, ``filter_order`` and
    ``step`` (from 1), with these numbers of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what its filter removes in all
    orders together. An empty profile gives no rows.
    """
    steps = [{"filter_order": "".join(order), "step": k + 1, "before": sum(1 << names.index(c) for c in order[:k]),
              "own": 1 << names.index(order[k])} for order in permutations(names) for k in range(len(names))]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,own:int>>")
    parts = profile.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))
    rows = parts.select("part", "sets", F.inline(table))
    before, own = F.col("before"), F.col("own")

    def total(chosen, value=lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", chosen), F.lit(0).cast("long"), lambda a, s: a + value(s))

    def fails(s: Column) -> Column:
        return s["fails"].bitwiseAND(own) != 0

    def reached(s: Column) -> Column:
        return s["fails"].bitwiseAND(before) == 0

    def removed(s: Column) -> Column:
        return fails(s) & reached(s)

    # Each of the filters that a document fails removes it in the same number of orders.
    orders = math.factorial(len(names))
    return rows.select(
        "part", "filter_order", "step", total(lambda s: reached(s) & ~fails(s)).alias("kept"), total(removed).alias("removed"),
        total(lambda s: fails(s) & ~reached(s)).alias("redundant"), total(lambda s: s["fails"] == own).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"), total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        total(fails, lambda s: (s["n"] * orders / F.bit_count(s["fails"])).cast("long")).alias("shapley"))
