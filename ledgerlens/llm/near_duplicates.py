"""Near-duplicate documents by BagMinHash signatures and exact multiset overlap.

A text is the multiset of its runs of five words. Each distinct run owns, for every range
of discretised weights (0 to 1, 1 to 2, 2 to 4, ...), a Poisson process of points in time;
a run of weight w keeps the points that lie at heights up to w. The first point that
reaches a signature slot fills it, so two texts agree in a slot with a probability equal
to their weighted Jaccard similarity. Bands of slots propose pairs, and the pairs are
verified on the whole texts.

Texts of a band's group are compared in tasks of bounded size. Only the links that join a
task's similar texts leave it, at most one for each text, and texts that links have joined
already are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import WORD_PATTERN, mix, shingles, slices, whole_groups, words_of
from ledgerlens.llm.workers import prepare_workers, return_memory, stored, unused_name

BANDS, ROWS = 20, 5
SLOTS = BANDS * ROWS
#: Texts, and their bytes, in a block; a task compares at most two blocks at a time.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 4 << 20
COLUMNS = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def multiset(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, hash) pairs: a key for each, its owner, its hash and its count."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + _STEP))
    keys, index, counts = np.unique(keys, return_index=True, return_counts=True)
    return keys, owner[index], hashes[index], counts


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """BagMinHash signatures (size x SLOTS) of ``size`` weighted sets; an empty set has zeros."""
    levels = 1 + np.ceil(np.log2(weights)).astype(np.int64)
    element = np.repeat(np.arange(len(owner)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    floor = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(floor, 1)
    owner, weight = owner[element], weights[element]
    seed = mix(hashes[element] + level.astype(np.uint64) * _STEP)
    total = np.bincount(owner, weight, size)
    horizon = np.divide(np.log(SLOTS) + 3, total, out=np.zeros(size), where=total > 0)
    result = np.zeros((size, SLOTS), np.uint64)
    open_sets = total > 0
    while open_sets.any():
        at = np.flatnonzero(open_sets[owner])
        first = np.full(size * SLOTS, np.inf)
        filled = np.zeros(size * SLOTS, np.uint64)
        state, time = seed[at], np.zeros(len(at))
        while len(at):
            state = state + _STEP
            draw = mix(state)
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / (SLOTS * width[at])
            on = time <= horizon[owner[at]]
            at, state, time, draw = at[on], state[on], time[on], draw[on]
            slot = ((mix(draw) >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
            height = floor[at] + 1 + (mix(draw + _STEP) % width[at].astype(np.uint64)).astype(np.int64)
            inside = height <= weight[at]
            slot = (owner[at] * SLOTS + slot)[inside]
            np.minimum.at(first, slot, time[inside])
            won = first[slot] == time[inside]
            filled[slot[won]] = draw[inside][won]
        done = np.isfinite(first).reshape(size, SLOTS).all(axis=1) & open_sets
        result[done] = filled.reshape(size, SLOTS)[done]
        open_sets &= ~done
        horizon *= 2
    return result


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of a signature, different from those of other bands."""
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * _STEP + signature[:, k::ROWS])
    return keys.view(np.int64)


def similar_texts(column: pa.Array, groups: np.ndarray, words: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all similar texts within each group: index of a text, and of the first it is joined to.

    ``groups`` is sorted. Overlaps are exact: each text is a set of (run, occurrence) tokens,
    and a product of the 0/1 matrix of texts and tokens counts those that two texts share.
    """
    _, owner, hashes, counts = multiset(*shingles(words_of(column), words))
    owner = np.repeat(owner, counts)
    occurrence = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    tokens = mix(np.repeat(hashes, counts) + occurrence.astype(np.uint64) * _STEP)
    order = np.argsort(owner, kind="stable")
    owner, tokens = owner[order], tokens[order]
    sizes = np.bincount(owner, minlength=len(column))
    cuts = np.flatnonzero(np.diff(groups)) + 1
    left, right = [], []
    for lo, hi in zip([0, *cuts], [*cuts, len(column)], strict=True):
        own = slice(*np.searchsorted(owner, [lo, hi]))
        joined = _components(_overlaps(owner[own] - lo, tokens[own], hi - lo), sizes[lo:hi], similarity)
        moved = np.flatnonzero(joined != np.arange(hi - lo))
        left.append(moved + lo)
        right.append(joined[moved] + lo)
    return np.concatenate(left), np.concatenate(right)


def _overlaps(owner: np.ndarray, tokens: np.ndarray, size: int) -> np.ndarray:
    """Number of tokens that each two texts share."""
    _, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((size, size), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        held = np.zeros((size, min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        held[owner[part], column[part] - start] = 1
        total += held @ held.T
    return total


def _components(common: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For each text, the first one that a chain of similar texts leads to."""
    union = sizes[:, None] + sizes[None, :] - common
    rows, columns = np.nonzero(common >= (similarity - 1e-9) * np.maximum(union, 1))
    joined = np.arange(len(sizes))
    while True:
        least = joined.copy()
        np.minimum.at(least, rows, joined[columns])
        least = least[least]
        if (least == joined).all():
            return joined
        joined = least


def _node(text_col: str) -> Column:
    """Names a distinct text."""
    return F.unhex(F.md5(F.col(text_col)))


def _banded(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``node`` and ``bands``; texts without words have no bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, owner, hashes, counts = multiset(*shingles(words_of(batch["text"]), words))
            signature = signatures(owner, hashes, counts, len(batch))
            known = np.bincount(owner, minlength=len(batch)) > 0
            bounds = np.concatenate([[0], np.cumsum(known * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(bounds), pa.array(band_keys(signature[known]).ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["node"], bands], ["id", "node", "bands"])
        return_memory()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "node", "text").mapInArrow(run, f"id {kind}, node binary, bands array<long>")


def _links(dealt: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that join all similar texts among those that share a ``part`` in ``dealt``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "part"):
            a, b = similar_texts(batch["text"], batch["part"].to_numpy(), words, similarity)
            yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(x)) for x in (a, b)], ["a", "b"])
        return_memory()

    return (dealt.join(texts, "node").select("part", "node", "text").repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, "a binary, b binary"))


def _blocks(texts: Column, size: Column) -> Column:
    return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES)).cast("int")


def _block(blocks: str, dealing: Column) -> Column:
    """The block that a text falls into, another one in each dealing."""
    return F.pmod(F.xxhash64("node", dealing), F.col(blocks)).cast("int")


def _similar_classes(groups: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """``node`` and ``component`` of all texts with a similar one among those that share a ``key`` in ``groups``.

    Groups with the same members count once. A large group is dealt into blocks twice, and
    only texts of one block are compared. Nearly all copies of one text are joined by then;
    _stragglers compares the others with the whole group.
    """
    sized = texts.select("node", F.octet_length("text").cast("long").alias("bytes"))
    sizes = groups.join(sized, "node").groupBy("key").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("set"))
    once = stored(sizes.groupBy("n", "set").agg(
        F.min("key").alias("key"), F.max(_blocks(F.col("n"), F.col("bytes"))).alias("blocks")).select("key", "blocks"), "group-blocks")
    dealings = F.explode(F.sequence(F.lit(0), F.least(F.col("blocks") - 1, F.lit(1)))).alias("dealing")
    dealt = (groups.join(once, "key").select("key", "node", "blocks", dealings)
             .select(F.xxhash64("key", "dealing", _block("blocks", F.col("dealing"))).alias("part"), "node"))
    classes = stored(connected_components(_links(dealt, texts, words, similarity)), "classes")
    large = once.filter("blocks > 1")
    if large.isEmpty():
        return classes
    members = stored(groups.join(large, "key").join(sized, "node").join(classes, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "large-groups")
    more = _links(_stragglers(members), texts, words, similarity)
    known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return stored(connected_components(known.unionAll(more)), "classes")


def _stragglers(members: DataFrame) -> DataFrame:
    """Deal large groups so that each text outside a group's main component meets every other text.

    ``members`` holds ``key``, ``node``, ``bytes``, ``blocks`` and ``component``. Texts of the main
    component are joined already, so they need not meet each other.
    """
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    rest = (parts.groupBy("key").agg(F.max(F.struct("n", "bytes", "component")).alias("main"),
                                     F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
            .select("key", F.col("main.component").alias("main"),
                    _blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("rest"))
            .filter("rest > 0"))
    own, alone = _block("blocks", F.lit(0)), _block("rest", F.lit(1))
    met = F.transform(F.sequence(F.lit(0), F.col("rest") - 1), lambda r: F.xxhash64("key", r, own))
    all_met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.xxhash64("key", alone, b))
    parts = F.when(F.col("component") == F.col("main"), met).otherwise(F.array_union(met, all_met))
    return members.join(rest, "key").select("node", F.explode(parts).alias("part"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: its id, and ``class_id``, the smallest id among its near copies.

    Documents are in one class if a chain of pairs with at least the given weighted Jaccard
    similarity joins them. Equal texts are always together, except that null texts and texts
    without words are alone, each with its own id. A text shorter than ``words`` words is one
    run. Repeated rows stay repeated.
    """
    banded, classes = _text_classes(docs, id_col, text_col, words, similarity)
    return (banded.join(classes.select("node", "class_id"), "node", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Keep one row of each group of near copies, one with the group's smallest id.

    Groups are told apart by their texts, so different texts stay even if they share an id or
    have none. Texts without words are alone, so all of them stay.
    """
    _, classes = _text_classes(docs, id_col, text_col, words, similarity)
    node, own_id, own_node = (unused_name(name, docs.columns) for name in ("_node", "_kept_id", "_kept_node"))
    kept = (classes.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"))
            .select(F.col("first.id").alias(own_id), F.col("first.node").alias(own_node)))
    named = docs.withColumn(node, _node(text_col))
    worded = F.coalesce(F.col(text_col).rlike(WORD_PATTERN), F.lit(False))
    same = F.col(id_col).eqNullSafe(F.col(own_id)) & (F.col(node) == F.col(own_node))
    chosen = named.filter(worded).join(kept, same, "left_semi").dropDuplicates([id_col, node])
    return chosen.unionAll(named.filter(~worded)).drop(node)


def _text_classes(docs: DataFrame, id_col: str, text_col: str, words: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``node`` of every row, and for each distinct text with words its class.

    The second table holds ``node``, its smallest ``id``, ``component`` (the same for all near
    copies) and ``class_id``, the smallest id in the component. Ids are null if all are.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _node(text_col).alias("node"))
    banded = stored(_banded(docs, words), "signatures")
    nodes = banded.filter(F.size("bands") > 0).groupBy("node").agg(F.min("id").alias("id"))
    keys = (banded.filter(F.size("bands") > 0).dropDuplicates(["node"])
            .select("node", F.explode("bands").alias("key")))
    # What is joined to a column with hot values is stored first, so Spark can split their rows over tasks.
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "shared-keys")
    groups = stored(keys.join(shared, "key"), "groups")
    # Joined on text and id, a text that many documents share is read once and lies in no hot task.
    wanted = groups.select("node").distinct().join(nodes, "node")
    same = (docs["node"] == wanted["node"]) & docs["id"].eqNullSafe(wanted["id"])
    texts = stored(docs.join(wanted, same, "left_semi").dropDuplicates(["node", "id"])
                   .select("node", "text"), "group-texts")
    classes = _similar_classes(groups, texts, words, similarity)
    least = stored(nodes.join(classes, "node").groupBy("component").agg(F.min("id").alias("class_id")), "class-ids")
    joined = classes.join(least, "component").select("node", "component", "class_id")
    named = stored(nodes.join(joined, "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("component"), F.coalesce("class_id", "id").alias("class_id")), "text-classes")
    return banded, named
