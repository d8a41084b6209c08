"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

The split pattern cuts texts into words, and equal words are encoded once. All new words of a
batch lie in one row of symbols, first their single bytes. An inverted index leads from each
token to the places where two neighbours would merge into it. The merges are replayed in the
order of their ranks: each one takes its places from the index, joins the symbols there, and
enters only the pairs that these form with their neighbours.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workers import prepare_workers, return_memory, unused_name

#: Splits texts as the public rank files expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words held at a time, and words remembered from one batch to the next.
BATCH_WORDS, KNOWN_WORDS = 100_000, 300_000
#: Longer texts are split bit by bit.
LONG_TEXT = 1 << 20
#: Stands where no token does.
NONE = -1
_coders: dict[int, BytePairs] = {}


class BytePairs:
    """Encodes and decodes with the ranks in the lines of a rank file (Base64 token, rank)."""

    def __init__(self, ranks: bytes, split: str = SPLIT):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.merges = {left << 32 | right: rank for token, rank in self.ranks.items() for k in range(1, len(token))
                       if (left := self.ranks.get(token[:k])) is not None and (right := self.ranks.get(token[k:])) is not None}
        self.of_byte = np.array([*[self.ranks[bytes([b])] for b in range(256)], NONE])
        self.split = regex.compile(split)
        self.known: dict[str, bytes] = {}  # ids as little-endian 32-bit integers

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word; merges are applied to all words, by rank and then from left to right."""
        if not words:
            return []
        # No pair reaches over the end of a word, where a symbol of no token stands.
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        line = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
        line[ends] = 256
        start = self.of_byte[line]
        symbols, places = start.tolist(), self._places(start)
        after, before = [*range(1, len(symbols) + 1)], [*range(-1, len(symbols) - 1)]
        merge, word_ends = self.merges.get, ends.tolist()
        agenda = [*places]
        heapify(agenda)
        while agenda:
            rank = heappop(agenda)
            put_off, word_end = [], 0
            for at in sorted(places.pop(rank)):
                if at < word_end:
                    put_off.append(at)
                    continue
                right = after[at]
                if merge(symbols[at] << 32 | symbols[right]) != rank:
                    continue  # another merge has taken one of the two
                symbols[at], symbols[right] = rank, NONE
                after[at] = end = after[right]
                before[end] = at
                sooner = False
                if (new := merge(rank << 32 | symbols[end])) is not None:
                    if new in places:
                        places[new].append(at)
                    else:
                        places[new] = [at]
                        heappush(agenda, new)
                    sooner = new < rank
                left = before[at]
                if left >= 0 and (new := merge(symbols[left] << 32 | rank)) is not None:
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heappush(agenda, new)
                    sooner |= new < rank
                if sooner:  # a merge of lower rank comes before the rest of this one in the word
                    word_end = word_ends[bisect_left(word_ends, at)]
            if put_off:
                places[rank] = put_off
                heappush(agenda, rank)
        final = np.array(symbols)
        left = final != NONE
        ids = final[left].astype("<i4").tobytes()
        bounds = np.concatenate([[0], np.cumsum(left)[ends] * 4]).tolist()
        return [ids[a:b] for a, b in pairwise(bounds)]

    def _places(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """The index of the first pairs: where two neighbours merge, by the rank of the merge."""
        pairs, of_pair = np.unique(symbols[:-1] << 32 | symbols[1:], return_inverse=True)
        ranks = np.array([self.merges.get(pair, NONE) for pair in pairs.tolist()], np.int64)[of_pair]
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        cuts = np.flatnonzero(np.diff(ranks[order])) + 1
        return {int(ranks[own[0]]): own.tolist() for own in np.split(order, cuts) if len(own)}

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet. One that is a token itself needs no merges."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {word: self.known[word] for word in words & self.known.keys()}  # the common ones stay
        new = {word: word.encode() for word in words - self.known.keys()}
        rest = []
        for word, data in new.items():
            if data in self.ranks:
                self.known[word] = self.ranks[data].to_bytes(4, "little")
            else:
                rest.append(word)
        self.known.update(zip(rest, self.replay([new[word] for word in rest]), strict=True))

    def words(self, text: str) -> Iterator[list[str]]:
        """The matches of the split pattern, in lists of bounded size."""
        if len(text) <= LONG_TEXT:
            yield self.split.findall(text)
        else:
            yield from map(list, batched((m[0] for m in self.split.finditer(text)), BATCH_WORDS))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        coded: list[list[bytes]] = []
        held: list[tuple[int, list[str]]] = []
        size = 0

        def finish() -> None:
            self.learn(set(chain.from_iterable(words for _, words in held)))
            for k, words in held:
                coded[k].append(b"".join(map(self.known.__getitem__, words)))
            held.clear()

        for k, text in enumerate(texts):
            coded.append([])
            for words in self.words(text):
                held.append((k, words))
                size += len(words)
                if size >= BATCH_WORDS:
                    finish()
                    size = 0
        finish()
        return [b"".join(parts) for parts in coded]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _coder(ranks: bytes, split: str) -> BytePairs:
    """One coder for all tasks of a worker; it is built from the rank file once."""
    key = hash((ranks, split))
    if key not in _coders:
        _coders.clear()
        _coders[key] = BytePairs(ranks, split)
    return _coders[key]


def encode_byte_pairs(docs: DataFrame, rank_path: str, text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """Add ``token_ids`` (array<int>) and ``decoded``, the text that the ids give again.

    Ids equal those of the tiktoken library without special tokens. The whole text is encoded. A
    null or empty text has no ids and decodes to an empty text. Input columns with the names of
    the added ones are replaced.
    """
    prepare_workers(docs.sparkSession)
    with open(rank_path, "rb") as f:
        ranks = f.read()
    added = ["token_ids", "decoded"]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks, split)
        for column in batches:
            coded = coder.encode(t.as_py() or "" for t in column)
            ids = np.frombuffer(b"".join(coded), "<i4")
            offsets = np.cumsum([0, *map(len, coded)]) // ids.itemsize
            decoded = [coder.decode(ids[a:b].tolist()) for a, b in pairwise(offsets)]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.binary()).cast(pa.string())], names=added)
        coder.known.clear()
        return_memory()

    name = unused_name("_coded", docs.columns)
    coded = docs.withColumn(name, F.arrow_udf(run, "struct<token_ids:array<int>,decoded:string>")(F.col(text_col)))
    return coded.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added],
                        *[F.col(f"{name}.{c}").alias(c) for c in added])
