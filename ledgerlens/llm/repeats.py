"""Passages that repeat across documents, found with prefix-partitioned suffix trees.

A suffix starts at a word and matters as far as its text may be shared. Two passages that
agree can be extended to the left until the words before them differ, so it is enough to
put suffixes into trees that start where the words before a run of words vary (or a text
starts). Each reaches as far as the windows that start before the next such place.

Suffixes are grouped by their leading words. A prefix is lengthened until its group fits in
a task, which sorts the suffixes, takes the words that neighbours have in common as the
depths of the tree's nodes, and reads from them the longest repeat of an earlier document.
If a prefix as long as a window still has too many suffixes, they are mostly copies. Such a
group is split over tasks, and each part also gets the group's different suffixes with the
smallest id of each, which stand for all earlier documents.

Before all this, texts that share no sampled run of words with another document are left
out: every window has one such run, the one with the smallest fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import Words, inside, slices, whole_groups, window_hashes, words_of
from ledgerlens.llm.workers import prepare_workers, stored

RUN_WORDS = 10
#: Leading words that suffixes are grouped by; the next length is for groups over GROUP_WORDS, and
#: the last one is a whole window.
PREFIX_WORDS = (10, 20, 40)
#: Words of one group that a task holds at once; larger groups are split into parts of about this size.
GROUP_WORDS = 1 << 19
#: Words of suffixes that are handed to Spark at once.
OUTPUT_WORDS = 1 << 18


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    step = 1
    while step * 2 <= width:
        x = np.minimum(x[:len(x) - step], x[step:])
        step *= 2
    return np.minimum(x[:len(x) - (width - step)], x[width - step:])


def sampled_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows, and the smallest fingerprint of a run of words in each."""
    size = min(RUN_WORDS, window)
    starts = np.flatnonzero(inside(words.first, window))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    return starts, sliding_least(window_hashes(words.hashes, size), window - size + 1)[starts]


def stored_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of words kept in a binary column, and the bounds of each row's words."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 8
    words = np.frombuffer(data, np.uint64, bounds[-1]) if data else np.zeros(0, np.uint64)
    return words[bounds[0]:], bounds - bounds[0]


def common_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of leading words that each suffix has in common with the next one."""
    size = np.diff(first)
    size = np.minimum(size[:-1], size[1:])
    if not len(size):
        return size
    begin = np.cumsum(size) - size
    step = np.arange(size.sum()) - np.repeat(begin, size)
    same = words[np.repeat(first[:-2], size) + step] == words[np.repeat(first[1:-1], size) + step]
    return np.minimum(np.minimum.reduceat(np.where(same, len(words), step), begin), size)


def depths_below(ids: list[int], common: list[int], window: int) -> list[int]:
    """Depth of the deepest node that each sorted suffix shares with one before it of a smaller id.

    ``common`` holds the words in common with the suffix before. Nodes above ``window`` words count as 0.
    """
    found = []
    path: list[tuple[int, int]] = []  # smallest id and depth of open nodes; both grow towards the leaves
    for own, depth in zip(ids, common, strict=True):
        if depth < window:
            path.clear()
        least = None
        while path and path[-1][1] > depth:
            least = path.pop()[0]
        if least is not None and not (path and path[-1][1] == depth):
            path.append((least, depth))
        while path and path[-1][0] >= own:
            path.pop()
        found.append(path[-1][1] if path else 0)
        path.append((own, 1 << 62))
    return found


def tree_repeats(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Longest repeat of a document with a smaller id at each suffix, for sorted suffixes of whole groups.

    Suffixes without a start stand for other documents and get no repeats.
    """
    common = common_words(*stored_words(batch["words"])).tolist()
    ids = batch["id"].to_pylist()
    before = depths_below(ids, [0, *common], window)
    after = depths_below(ids[::-1], [0, *common[::-1]], window)[::-1]
    depth = np.maximum(before, after)
    hit = np.flatnonzero((depth > 0) & batch["start"].is_valid().to_numpy(zero_copy_only=False))
    rows = batch.select(["id", "tag", "start"]).take(pa.array(hit))
    return rows.append_column("end", pa.array(rows["start"].to_numpy() + depth[hit]))


def _with_runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch["text"])
            starts, sample = sampled_runs(words, window)
            new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(sample) != 0)])[:len(starts)])
            bounds = np.searchsorted(starts[new], words.first).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(sample[new].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch[c] for c in ("id", "tag", "tag2")] + [found],
                                             ["id", "tag", "tag2", "runs"])

    return docs.mapInArrow(run, "id long, tag long, tag2 long, runs array<long>")


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """Parts of the texts whose windows have their sampled run in ``shared``, with the word before each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 21):
            words = words_of(batch["text"])
            starts, sample = sampled_runs(words, window)
            starts = starts[np.isin(sample.view(np.int64), batch["shared"].flatten().to_numpy(zero_copy_only=False))]
            if not len(starts):
                continue
            new = np.flatnonzero(np.diff(starts) != 1) + 1
            lo, hi = starts[np.concatenate([[0], new])], starts[np.concatenate([new, [len(starts)]]) - 1] + window
            owner = np.searchsorted(words.first, lo, "right") - 1
            begin = lo - words.first[owner]
            rows = batch.select(["id", "tag"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [rows["id"], rows["tag"], pa.array(begin), pa.array(words.hashes[lo - 1].view(np.int64), mask=begin == 0),
                 pa.array([words.hashes[a:b].tobytes() for a, b in zip(lo, hi, strict=True)], pa.binary())],
                ["id", "tag", "start", "left", "words"])

    return docs.mapInArrow(run, "id long, tag long, start long, left long, words binary")


def _places(stretches: DataFrame, window: int) -> DataFrame:
    """Every word at which a window of a stretch starts: the run of words there and the word before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = stored_words(batch["words"])
            if not len(words):
                continue
            count = np.diff(first) - window + 1
            row = np.repeat(np.arange(len(batch)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            place = first[row] + at
            left = words[place - 1].view(np.int64)
            left[at == 0] = batch["left"].fill_null(0).to_numpy()
            opens = np.zeros(len(row), bool)
            opens[at == 0] = batch["left"].is_null().to_numpy(zero_copy_only=False)
            rows = batch.select(["id", "tag", "start"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(at), pa.array(left, mask=opens),
                 pa.array(window_hashes(words, min(RUN_WORDS, window))[place].view(np.int64))],
                ["id", "tag", "start", "at", "left", "run"])

    return stretches.mapInArrow(run, "id long, tag long, start long, at long, left long, run long")


def _suffixes(stretches: DataFrame, window: int) -> DataFrame:
    """The suffixes that start at ``cuts`` of each stretch, with fingerprints of their leading words."""
    sizes = [min(size, window) for size in (*PREFIX_WORDS, window)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = stored_words(batch["words"])
            if not len(words):
                continue
            row = np.repeat(np.arange(len(batch)), batch["cuts"].value_lengths().to_numpy())
            at = batch["cuts"].flatten().to_numpy()
            lo = first[row] + at
            last = first[row + 1] - window + 1
            hi = np.minimum(np.append(lo[1:], len(words)), last) + window - 1
            prefixes = np.stack([window_hashes(words, size)[lo] for size in sizes], 1).view(np.int64)
            total = np.cumsum(hi - lo)
            begin = 0
            while begin < len(lo):
                end = max(begin + 1, int(np.searchsorted(total, total[begin] + OUTPUT_WORDS)))
                rows = batch.select(["id", "tag", "start"]).take(pa.array(row[begin:end]))
                bounds = np.arange(end - begin + 1, dtype=np.int32) * len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["tag"], pa.array(rows["start"].to_numpy() + at[begin:end]),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(prefixes[begin:end].ravel())),
                     pa.array([words[a:b].tobytes() for a, b in zip(lo[begin:end], hi[begin:end], strict=True)], pa.binary())],
                    ["id", "tag", "start", "prefixes", "words"])
                begin = end

    return stretches.mapInArrow(run, "id long, tag long, start long, prefixes array<long>, words binary")


def _tagged(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("tag"),
                       F.xxhash64(F.lit(1), text).alias("tag2"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Word spans whose windows also start in a document with a smaller id.

    One row for each such document: ``id``, ``tag`` (hash of its text), ``spans`` (array of
    start and end, end exclusive, which may overlap) and ``copy``, true for a text that an
    earlier document holds whole; a copy needs no spans. Rows without an id take no part.
    """
    prepare_workers(docs.sparkSession)
    docs = _tagged(docs, id_col, text_col).filter("id IS NOT NULL")
    known = stored(_with_runs(docs, window), "sampled-runs")
    # What is joined to a column with hot values is stored first, so Spark can split their rows over tasks.
    copies = stored(known.groupBy("tag", "tag2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .filter("first < last").drop("last"), "shared-texts")
    copies = (known.join(copies, ["tag", "tag2"]).filter("id > first AND size(runs) > 0")
              .select("id", "tag").distinct())
    runs = known.select("id", "tag", F.explode("runs").alias("run"))
    shared = stored(runs.groupBy("run").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
                    .filter("lo < hi").select("run"), "shared-runs")
    wanted = (runs.join(shared, "run").groupBy("id", "tag").agg(F.collect_list("run").alias("shared"))
              .join(copies, ["id", "tag"], "left_anti"))
    stretches = stored(_stretches(docs.select("id", "tag", "text").join(wanted, ["id", "tag"]), window), "shared-stretches")

    places = _places(stretches, window)
    branching = stored(places.groupBy("run").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.min("left").alias("a"), F.max("left").alias("b"),
        F.bool_or(F.col("left").isNull()).alias("opens")).filter("lo < hi AND (opens OR a < b)").select("run"), "branching-runs")
    cuts = (places.join(branching, "run").groupBy("id", "tag", "start")
            .agg(F.sort_array(F.collect_set("at")).alias("cuts")))
    suffixes = _suffixes(stored(stretches.join(cuts, ["id", "tag", "start"]), "cut-stretches")
                         .select("id", "tag", "start", "words", "cuts"), window)

    crowded = stored(suffixes.select(F.explode("prefixes").alias("prefix"), (F.octet_length("words") / 8).alias("n"))
                     .groupBy("prefix").agg(F.sum("n").alias("n")).filter(F.col("n") > GROUP_WORDS)
                     .select("prefix", F.ceil(F.col("n") / GROUP_WORDS).cast("int").alias("parts")), "crowded-prefixes")
    fitting = []
    for k in range(len(PREFIX_WORDS) + 1):
        own = F.get("prefixes", F.lit(k))
        suffixes = suffixes.join(crowded.select(F.col("prefix").alias(f"crowded{k}"), F.col("parts").alias(f"parts{k}")),
                                 own == F.col(f"crowded{k}"), "left")
        fitting.append(F.when(F.col(f"crowded{k}").isNull(), own))
    chosen = F.coalesce(*fitting)
    suffixes = suffixes.select("id", "tag", "start", "words", F.coalesce(chosen, own).alias("prefix"),
                               F.when(chosen.isNull(), F.col(f"parts{k}")).alias("parts"))
    part = F.pmod(F.xxhash64("id", "tag", "start"), F.col("parts")).cast("int")
    different = (suffixes.filter("parts IS NOT NULL").groupBy("prefix", "parts", "words").agg(F.min("id").alias("id"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    suffixes = (suffixes.withColumn("part", F.coalesce(part, F.lit(0))).drop("parts")
                .unionByName(different.drop("parts"), allowMissingColumns=True)
                .withColumn("prefix", F.xxhash64("prefix", "part")).select("id", "tag", "start", "prefix", "words"))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "prefix"):
            yield tree_repeats(batch, window)

    found = (suffixes.repartition("prefix").sortWithinPartitions("prefix", "words")
             .mapInArrow(trees, "id long, tag long, start long, end long"))
    return (found.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
            .withColumn("copy", F.lit(False))
            .unionAll(copies.select("id", "tag", F.array().cast("array<struct<start:bigint,end:bigint>>"), F.lit(True))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Remove every word in a window of words that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: id, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one blank. Ids are integers. Null and empty texts have no words; texts
    under ``window`` words, and rows without an id, stay whole; rows with equal ids do not
    count as earlier than each other.
    """
    spans = repeated_spans(docs, id_col, text_col, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            total, removed, kept = [], [], []
            columns = (batch[c] for c in ("text", "spans", "copy"))
            for text, own, copy in zip(*columns, strict=True):
                words = text.as_py().encode().split()
                total.append(len(words))
                if copy.as_py() and len(words) >= window:
                    words = []
                elif own.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for span in own.as_py():
                        gone[span["start"]] += 1
                        gone[span["end"]] -= 1
                    words = [w for w, n in zip(words, np.cumsum(gone), strict=False) if not n]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], [id_col, "n_words", "n_removed", "kept"])

    return (_tagged(docs, id_col, text_col).select("id", "tag", "text").join(spans, ["id", "tag"], "left")
            .select("id", "text", "spans", "copy")
            .mapInArrow(run, f"`{id_col}` long, n_words long, n_removed long, kept string"))
