"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import struct
from heapq import heappop

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.byte_pairs import LONG_TEXT, SPLIT, BytePairs, encode_byte_pairs
from ledgerlens.llm.queries import byte_pair_ranks, document_byte_pairs


@pytest.fixture(scope="module")
def coder():
    with open(byte_pair_ranks(), "rb") as f:
        return BytePairs(f.read())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=coder.ranks, special_tokens={})


def test_every_token_and_neighbouring_tokens(coder, library):
    words = [token.decode() for token in coder.ranks if token.decode(errors="ignore").encode() == token]
    texts = [*words, *map("".join, zip(words, words[7:], strict=False))]
    ids = [library.encode_ordinary(t) for t in texts]
    assert [list(memoryview(c).cast("i")) for c in coder.encode(texts)] == ids


def test_merges_alone_give_the_library_ids(coder, library):
    text = " internationalisation aaaaaaaaab été😀😀 zzzzz  antidisestablishmentarianism1234567 \n\n\n ...!!!???"
    words = coder.split.findall(text)
    assert [list(memoryview(c).cast("i")) for c in coder.replay([w.encode() for w in words])] == [library.encode_ordinary(w) for w in words]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(max_size=40) | st.text(st.sampled_from("aabnst'  \n\t1é漢€"), max_size=60), max_size=6))
def test_any_text(coder, library, texts):
    coded = [list(memoryview(c).cast("i")) for c in coder.encode(texts)]
    assert coded == [library.encode_ordinary(t) for t in texts]
    assert [coder.decode(ids).decode() for ids in coded] == texts


def test_ranks_that_turn_back():
    """A merge may form a pair of lower rank, which then comes first within its word."""
    own = {bytes([b]): b for b in range(256)} | {b"xab": 256, b"ab": 257, b"abx": 258, b"xabx": 259}
    lines = b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in own.items())
    odd = tiktoken.Encoding("odd", pat_str=SPLIT, mergeable_ranks=own, special_tokens={})
    texts = ["xabxabxab", "ababxabab", "xxababxxab", "abxabx" * 30]
    assert [list(memoryview(c).cast("i")) for c in BytePairs(lines).encode(texts)] == [odd.encode_ordinary(t) for t in texts]


def test_a_merge_waits_only_in_its_own_word():
    """Words are independent: a pair of lower rank in one of them doesn't put off the same merge in the others."""
    own = {bytes([b]): b for b in range(256)} | {b"abx": 256, b"ab": 257}
    coder = BytePairs(b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in own.items()))
    pops = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ledgerlens.llm.byte_pairs.heappop", lambda heap: pops.append(heap[0]) or heappop(heap))
        coded = coder.replay([b"abx"] * 50)
    assert coded == [(256).to_bytes(4, "little")] * 50
    assert len(pops) == 2


def test_common_words_stay_known(coder, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.byte_pairs.KNOWN_WORDS", 1)
    coder.learn({"qzxa", "qzxb"})
    replayed = []
    replay = coder.replay
    monkeypatch.setattr(coder, "replay", lambda words: replayed.extend(words) or replay(words))
    coder.learn({"qzxa", "qzxc"})
    assert replayed == [b"qzxc"]
    assert "qzxb" not in coder.known


def test_column_and_digests(spark, tmp_path, library):
    long = "Über 12 words, \n\n  and so on " * (LONG_TEXT // 25) + " " * 5000 + "x" * 5000
    rows = [(1, "It's a test  "), (2, None), (3, ""), (4, "<|endoftext|>"), (4, long), (None, "It's a test  ")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, _coded string")
    found = encode_byte_pairs(docs, byte_pair_ranks()).collect()
    key = str
    assert sorted(((r.doc_id, r.token_ids, r.decoded, r["_coded"]) for r in found), key=key) == sorted(
        ((i, library.encode_ordinary(t or ""), t or "", "clash") for i, t in rows), key=key)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def expected(text):
        ids = library.encode_ordinary(text or "")
        return (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                hashlib.sha256((text or "").encode()).hexdigest())

    digests = document_byte_pairs(spark, str(tmp_path))
    assert digests.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    assert sorted(map(tuple, digests.collect()), key=key) == sorted(((i, *expected(t)) for i, t in rows), key=key)
    assert encode_byte_pairs(docs.limit(0), byte_pair_ranks()).count() == 0
