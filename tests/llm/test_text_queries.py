"""The text queries over stored tables, column by column against plain Python.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece

from ledgerlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": ["tho", "ing", "wer", "sk"], "bb": ["él", "ció", "que", "ñi"]}


def sha256(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents() -> dict[int, tuple[str | None, str | None]]:
    """Text and language by id: two invented languages, secrets, copies, shared passages and odd texts."""
    draw = random.Random(11)

    def prose(lang: str, n: int) -> str:
        return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(n))

    rows = {k: (prose(lang, draw.randrange(20, 200)), lang) for k, lang in enumerate(["aa", "bb"] * 100)}
    passage = prose("aa", 60)
    secrets = ['PassWord = "hunter22x"', "api_key:abcde", "apikey: a.b-c/d+e", "token='x_y_z=='", "AKIA" + "Q7" * 8, "AKIASHORT",
               "0f" * 12 + "A", "secret=" + "ab12" * 8, "passwd token=abcdef password: 123456", "é🙂 Secret  =  zzzzzz"]
    for k in range(20):
        rows[300 + k] = (f"{prose('bb', k)}\n{passage}\n{prose('bb', 9)}", "bb")
        rows[400 + k] = (f"{prose('aa', 30)} {draw.choice(secrets)} {prose('aa', 5)}\n{secrets[k % 10]}", "aa")
    rows |= {500: (rows[3][0], "bb"), 501: (None, "aa"), 502: ("", None), 503: (" \n\t", "bb"), 504: ("12 - 3", None),
             505: ("漢字\x0b<b> $5 | #", None), 506: ("x " * 2000, "aa")}
    return rows


@pytest.fixture(scope="module")
def pages() -> dict[int, str | None]:
    return {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "one", 6: "<p>é</p>", 7: "WARC/1.0\r\n\r\n"}


@pytest.fixture(scope="module")
def folder(spark, documents, pages, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tables")
    item = " ".join(documents[7][0].split()[:20])
    tables = {
        "documents": ([(k, *v, "web", 1) for k, v in documents.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "pages": ([(k, "http://a.example/", v) for k, v in pages.items()], "page_id long, url string, html string"),
        "benchmark": ([(1, item), (2, "never said by any of these texts at all")], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_texts_without_repeats(spark, folder, documents):
    split = {k: WORD.findall(text or "") for k, (text, _) in documents.items()}
    first: dict[tuple, int] = {}
    for k in sorted(split):
        for s in range(len(split[k]) - 49):
            first.setdefault(tuple(split[k][s:s + 50]), k)
    got = by_id(queries.documents_without_repeats(spark, folder))
    assert got.keys() == split.keys()
    for k, w in split.items():
        gone = {p for s in range(len(w) - 49) if first[tuple(w[s:s + 50])] < k for p in range(s, s + 50)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        assert (got[k].n_words, got[k].n_removed, got[k].kept_sha256) == (len(w), len(gone), sha256(kept))


def known_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """Start, rank of the kind, kind and end of each known form of secret."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_of_known_forms(spark, folder, documents):
    got = by_id(queries.document_secrets(spark, folder))
    assert got.keys() == documents.keys()
    for k, (text, _) in documents.items():
        spans = known_secrets(text or "")
        kinds = Counter(kind for _, _, kind, _ in spans)
        joined = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert (got[k].n_assign, got[k].n_access, got[k].n_hex) == tuple(kinds[x] for x in ("assign", "access", "hex"))
        assert got[k].base_sha256 == sha256(",".join(joined))
        assert set(joined) <= set(got[k].spans.split(",")) and (joined or "assign" not in got[k].spans)


def test_leaks_hold_the_item(spark, folder, documents):
    item = documents[7][0].split()[:20]
    holders = {k for k, (text, _) in documents.items() if " ".join(item) in " ".join((text or "").split())}
    found = queries.leaked_benchmark_items(spark, folder).collect()
    exact = {r.doc_id for r in found if r.score == 1}
    assert exact == holders and {r.item_id for r in found} == {1}
    for r in found:
        if r.score == 1:
            assert documents[r.doc_id][0].split()[r.start_word:r.end_word] == item


def test_archived_pages(spark, folder, pages):
    data = {k: (html or "").encode() for k, html in pages.items()}
    latest = {payload: k for k, payload in sorted(data.items())}
    got = by_id(queries.archived_pages(spark, folder), "page_id")
    assert {k: tuple(r)[1:5] for k, r in got.items()} == {
        k: (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response" if latest[payload] == k else "revisit", None if latest[payload] == k else latest[payload])
        for k, payload in data.items()}


def test_shards(spark, folder, documents):
    got = by_id(queries.document_shards(spark, folder))
    assert got.keys() == documents.keys()
    slots: dict[int, list[int]] = {}
    for k, (text, _) in documents.items():
        data = (text or "").encode()
        assert (got[k]["size"], got[k].text_crc32, got[k].law, got[k].grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        slots.setdefault(got[k].shard, []).append(got[k].slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == [*range(len(s))] for s in slots.values())


def test_languages(spark, folder, documents):
    got = by_id(queries.document_languages(spark, folder))
    assert got.keys() == documents.keys()
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 4 == 2) and 0 <= r.score <= 1 for k, r in got.items())
    assert {got[k].lang_pred for k in (501, 502, 503, 504)} == {"und"}
    unseen = [k for k in range(200) if got[k].held_out]
    assert sum(got[k].lang_pred == documents[k][1] for k in unseen) >= 0.95 * len(unseen)


def test_pieces(spark, folder, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = by_id(queries.document_pieces(spark, folder))
    assert got.keys() == documents.keys()
    for k, (text, _) in documents.items():
        ids = library.encode(text or "", add_eos=True)
        assert (got[k].n_tokens, got[k].ids_sha256, got[k].decoded_sha256) == (
            len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
