"""Benchmark items that leaked into training documents, whole or edited.

Word n-grams of the items are counted over all documents. A document that holds a rare one
of an item, or any two in matching places, is aligned with the item around there by the
Smith-Waterman method, word by word, so copies with changed, added or missing words score
as well. Items are handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.llm.words import inside, owners, slices, window_hashes, words_of
from ledgerlens.llm.workers import prepare_workers, return_memory

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, 1
#: A rare n-gram may occur this many times as often as the item's median one.
COMMON_FACTOR, COMMON_LEAST = 4, 10
ITEMS_PER_BLOCK, CHARS_PER_BLOCK = 5000, 8 << 20
_BITS = 22


class Seeds(NamedTuple):
    """n-grams of a block of items, by fingerprint; ``item`` and ``place`` say where each stands."""

    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def filter(self) -> np.ndarray:
        """A table over the leading bits of fingerprints, for a quick first test."""
        seen = np.zeros(1 << _BITS, bool)
        seen[self.grams >> np.uint64(64 - _BITS)] = True
        return seen


def item_grams(texts: list[str | None]) -> tuple[list[np.ndarray], Seeds]:
    """Words of each item, and all n-grams of the block in the order of their fingerprints."""
    words = words_of(pa.array(texts, pa.string()), folded=True)
    fit = inside(words.first, SEED_WORDS)
    at = np.flatnonzero(fit)
    grams = window_hashes(words.hashes, SEED_WORDS)[fit]
    item = owners(words.first)[at]
    order = np.argsort(grams, kind="stable")
    return (np.split(words.hashes, words.first[1:-1]),
            Seeds(grams[order], item[order], (at - words.first[item])[order]))


def _found(hashes: np.ndarray, first: np.ndarray, grams: np.ndarray, quick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the documents whose n-gram is among the sorted ``grams``, and its first index there."""
    own = window_hashes(hashes, SEED_WORDS)
    at = np.flatnonzero(quick[own >> np.uint64(64 - _BITS)] & inside(first, SEED_WORDS))
    index = np.minimum(np.searchsorted(grams, own[at]), max(len(grams) - 1, 0))
    hit = grams[index] == own[at] if len(grams) else np.zeros(0, bool)
    return at[hit], index[hit]


def rare_seeds(docs: DataFrame, text_col: str, seeds: Seeds) -> np.ndarray:
    """Count the n-grams over all documents; tell which are not much commoner than the item's median.

    In an item that leaked often, those that its edited copies share can be common as well.
    """
    quick = seeds.filter()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.grams), np.int64)
        for batch in slices(batches, "text"):
            words = words_of(batch["text"], folded=True)
            _, index = _found(words.hashes, words.first, seeds.grams, quick)
            total += np.bincount(index, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counted = np.zeros(len(seeds.grams), np.int64)
    for row in (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "gram long, n long")
                .groupBy("gram").agg(F.sum("n").alias("n")).collect()):
        counted[row["gram"]] = row["n"]
    counted = counted[np.searchsorted(seeds.grams, seeds.grams)]
    by_item = np.argsort(seeds.item, kind="stable")
    limits = np.zeros(int(seeds.item.max()) + 1 if len(seeds.item) else 0)
    for own in np.split(by_item, np.flatnonzero(np.diff(seeds.item[by_item])) + 1):
        if len(own):
            limits[seeds.item[own[0]]] = max(COMMON_LEAST, COMMON_FACTOR * np.median(counted[own]))
    return counted <= limits[seeds.item]


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where in ``text`` it ends (exclusive)."""
    place = np.arange(len(text) + 1) * GAP
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + place) - place
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _slack(length: np.ndarray | int) -> np.ndarray | int:
    """How far added or missing words may shift parts of an item of so many words."""
    return length // 2 + SEED_WORDS


def _regions(starts: np.ndarray, length: int, size: int) -> list[tuple[int, int]]:
    """Stretches of a document, around where the item would lie, overlapping ones joined."""
    slack = _slack(length)
    out: list[tuple[int, int]] = []
    for start in np.unique(starts):
        lo, hi = max(0, int(start) - slack), min(size, int(start) + length + slack)
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _item_blocks(items: DataFrame, item_id_col: str, item_text_col: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items, in blocks of at most ITEMS_PER_BLOCK items and about CHARS_PER_BLOCK characters."""
    ids, texts, size = [], [], 0
    for item, text in items.select(item_id_col, item_text_col).toLocalIterator():
        if ids and (len(ids) == ITEMS_PER_BLOCK or size + len(text or "") > CHARS_PER_BLOCK):
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text or "")
    if ids:
        yield ids, texts


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """One row for each document and item found in it: id, ``item_id``, ``score``, ``start_word``, ``end_word``.

    The score is the alignment's share of that of an exact copy, from 0 to 1. Items of fewer
    than three words, and null texts, match nothing. Repeated documents or items give repeated
    rows. Without items the result is empty.
    """
    prepare_workers(docs.sparkSession)
    schema = _leak_schema(docs.schema[id_col], items.schema[item_id_col].dataType)
    found = None
    for ids, texts in _item_blocks(items, item_id_col, item_text_col):
        leaks = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                 .mapInArrow(_aligner(docs, text_col, schema, ids, texts, min_score), schema))
        found = leaks if found is None else found.unionAll(leaks)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """Drop the rows whose text holds an item, by the rules of find_leaks.

    Each row is judged by its text alone, so shared or missing ids don't matter.
    """
    prepare_workers(docs.sparkSession)
    schema = _leak_schema(T.StructField("row", T.LongType()), items.schema[item_id_col].dataType)
    kept = docs
    for ids, texts in _item_blocks(items, item_id_col, item_text_col):
        kept = kept.filter(_clean(_aligner(docs, text_col, schema, ids, texts, min_score))(F.col(text_col)))
    return kept


def _clean(find: Callable):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            clean = np.ones(len(column), bool)
            for found in find(iter([pa.record_batch([pa.array(range(len(column))), column], ["id", "text"])])):
                clean[found["row"].to_numpy()] = False
            yield pa.array(clean)
        return_memory()

    return F.arrow_udf(run, "boolean")


def _leak_schema(id_field: T.StructField, item_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(id_field.name, id_field.dataType), T.StructField("item_id", item_type),
                         T.StructField("score", T.DoubleType()), T.StructField("start_word", T.LongType()),
                         T.StructField("end_word", T.LongType())])


def _aligner(docs: DataFrame, text_col: str, schema: T.StructType, item_ids: list, item_texts: list, min_score: float) -> Callable:
    """Finds the items of a block in batches of ``id`` and ``text``; their n-grams are counted over ``docs`` first."""
    item_words, seeds = item_grams(item_texts)
    rare = rare_seeds(docs, text_col, seeds)
    quick = seeds.filter()
    slack = _slack(np.array([len(w) for w in item_words], np.int64))
    ends = np.searchsorted(seeds.grams, seeds.grams, "right")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch["text"], folded=True)
            at, index = _found(words.hashes, words.first, seeds.grams, quick)
            # An n-gram that several items share stands in the table once for each of them.
            again = ends[index] - index
            at, index = np.repeat(at, again), np.repeat(index, again) + _steps(again)
            doc = np.searchsorted(words.first, at, "right") - 1
            start = at - seeds.place[index] - words.first[doc]
            order = np.lexsort((start, seeds.item[index], doc))
            doc, item, start = doc[order], seeds.item[index][order], start[order]
            # A common n-gram counts if another one of the item stands where it would in a copy.
            near = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(start) <= slack[item[1:]])
            used = rare[index][order]
            used[1:] |= near
            used[:-1] |= near
            doc, item, start = doc[used], item[used], start[used]
            cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1
            rows = []
            for own in np.split(np.arange(len(doc)), cuts) if len(doc) else []:
                d, i = int(doc[own[0]]), int(item[own[0]])
                text, wanted = words.hashes[words.first[d]:words.first[d + 1]], item_words[i]
                score, end, lo = max((*align(wanted, text[lo:hi]), lo)
                                     for lo, hi in _regions(start[own], len(wanted), len(text)))
                if score >= min_score * MATCH * len(wanted):
                    _, length = align(wanted[::-1], text[lo:lo + end][::-1])
                    rows.append((d, item_ids[i], score / (MATCH * len(wanted)), lo + end - length, lo + end))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            ids = batch["id"].take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, *[pa.array(c, k) for c, k in zip(columns[1:], kinds[1:], strict=True)]], schema.names)

    kinds = to_arrow_schema(schema).types
    return run


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the counts, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
