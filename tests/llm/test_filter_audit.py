"""Filter audit against a plain Python version that runs every order document by document."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.filter_audit import count_texts, distinct_words, with_text_counts
from ledgerlens.llm.queries import filter_interactions

BLANKS = " \t\n\v\f\r"


def plain_words(text: str) -> list[str]:
    for c in BLANKS:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = plain_words(text)
    return (len(words), len(set(words)), sum("A" <= c <= "Z" for c in text), len(text), sum(c in "#$%&*|" for c in text))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.text(st.sampled_from("aAZé€😀#|  " + BLANKS), max_size=30), max_size=8))
def test_counts_equal_plain_ones(texts):
    counts = count_texts(pa.array(texts, pa.string()))
    assert list(zip(*(c.tolist() for c in counts.values()), strict=True)) == [plain_counts(t) for t in texts]


def test_long_words_and_texts():
    long = "x" * 300
    texts = [f"{long} {long}y {long} {long[:-1]}z", "word " * 200_000 + "end", ""]
    counts = count_texts(pa.array(texts))
    assert counts["n_distinct"].tolist() == [3, 2, 0]


def test_words_with_equal_hashes_are_told_apart():
    data = np.frombuffer(b"one two one six", np.uint8)
    starts, ends = np.array([0, 4, 8, 12]), np.array([3, 7, 11, 15])
    found = distinct_words(data, starts, ends, np.zeros(4, np.int64), np.zeros(4, np.uint64))
    assert sorted(bytes(data[starts[i]:ends[i]]) for i in found) == [b"one", b"six", b"two"]


def plain_audit(docs, labels):
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    rows = []
    for i, text, source in docs:
        n, distinct, capitals, chars, symbols = plain_counts(text)
        fails = {"A": n < 200, "B": 100 * distinct < 50 * n, "C": 100 * capitals > 2 * chars, "D": symbols > 0,
                 "E": i is not None and first[text or ""] < i}
        rows.append((source or "", {k for k, v in fails.items() if v}, i in good, i in toxic))
    out, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in r[1] for r in own) - len(gone), sum(r[1] == {name} for r in own),
                    sum(r[2] for r in gone), sum(r[3] for r in gone))
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def store(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_audit_equals_plain_version(spark, tmp_path):
    clean = " ".join(f"word{k}" for k in range(220))
    docs = [(1, clean, "web"), (2, clean, "web"), (3, clean, None), (3, clean, None), (4, clean + " #", "web"), (5, "A B A A A", "web"),
            (6, None, ""), (7, "", "books"), (8, "word " * 300, "books"), (None, clean, "web"), (None, None, None),
            (9, clean + " " + "AB " * 40, "books"), (9, "same id, other text", "books"), (10, clean.upper(), "web")]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, None, 1), (8, 1, None), (8, 0, 0), (9, 1, 0), (None, 1, 1), (77, 1, 1)]
    store(spark, tmp_path, docs, labels)
    found = filter_interactions(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                             "toxic_lost", "shapley"]
    assert [t for _, t in found.dtypes] == ["string", "string", "int", *["bigint"] * 7]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) == 3 * 600
    assert set(rows) == plain_audit(docs, labels)


def test_audit_of_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert {tuple(r) for r in filter_interactions(spark, folder).collect()} == plain_audit(docs, labels)


def test_empty_tables_and_clashing_names(spark, tmp_path):
    store(spark, tmp_path, [], [])
    assert filter_interactions(spark, str(tmp_path)).count() == 0
    docs = spark.createDataFrame([("a a", 7, "x")], "text string, n_words long, _counts string")
    assert with_text_counts(docs).collect() == [("a a", "x", 2, 1, 0, 3, 0)]
