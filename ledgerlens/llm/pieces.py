"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A normalised text falls into segments that no piece can span (a run of word marks and
the word after it), so each distinct segment is encoded once per task. A segment is
encoded with an agenda: all adjacent symbol pairs that form a piece wait in a heap
ordered by piece score, the best one is merged, and the pairs it creates join the heap.
New segments of every Arrow batch are checked against the sentencepiece library in one
call; should one differ, the library's ids are used and counted in ``n_corrected``.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workers import prepare_workers, return_memory, unused_name

#: The library's word mark, and the blank that stands for it here: texts of single bytes
#: take less memory.
MARK, BLANK = "▁", " "
CACHED_SEGMENTS = 400_000
#: Texts whose new segments are encoded together.
TEXTS = 500
_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts with one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        size = lib.get_piece_size()
        special = [i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)]
        self.bytes = {int(lib.id_to_piece(i)[3:5], 16): i for i in range(size) if lib.is_byte(i)}
        skip = {*special, *self.bytes.values()}
        self.ids = {lib.id_to_piece(i).replace(MARK, BLANK): i for i in range(size) if i not in skip}
        merged = sorted((p for p in self.ids if len(p) > 1), key=lambda p: -lib.get_score(self.ids[p]))
        self.rank = {p: k for k, p in enumerate(merged)}
        self.length = [len(p) for p in merged]
        self.unknown = lib.unk_id()
        spans_words = any(re.search("[^ ] ", p) for p in self.ids)
        self.segments = re.compile(".+" if spans_words else " +[^ ]*|[^ ]+", re.DOTALL)
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers

    def split(self, text: str) -> list[str]:
        """The normalised text, cut where no piece can span."""
        return self.segments.findall(self.library.normalize(text).replace(MARK, BLANK))

    def encode_segment(self, text: str) -> list[int]:
        """Merge adjacent symbols, best-scored piece first and leftmost among equals."""
        rank, length = self.rank, self.length
        size = len(text)
        ends = [*range(1, size + 1)]  # of the symbol that starts at a place; 0 once it is merged into another
        before = [*range(-1, size - 1)]
        bits = size.bit_length()
        places = (1 << bits) - 1
        agenda = [rank[p] << bits | i for i in range(size - 1) if (p := text[i:i + 2]) in rank]
        heapify(agenda)
        while agenda:
            best = heappop(agenda)
            left = best & places
            right = ends[left]
            if not right or right >= size:
                continue
            end = left + length[best >> bits]
            if ends[right] != end:
                continue
            ends[left], ends[right] = end, 0
            if end < size:
                before[end] = left
                if (p := text[left:ends[end]]) in rank:
                    heappush(agenda, rank[p] << bits | left)
            if left and (p := text[(first := before[left]):end]) in rank:
                heappush(agenda, rank[p] << bits | first)
        out, at, known = [], 0, self.ids
        while at < size:
            piece = text[at:ends[at]]
            if piece in known:
                out.append(known[piece])
            elif self.bytes:
                out += [self.bytes[b] for b in piece.encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
            at = ends[at]
        return out

    def learn(self, segments: set[str]) -> set[str]:
        """Encode segments not known yet; returns those where the library's ids were taken instead."""
        if len(self.known) > CACHED_SEGMENTS:
            self.known.clear()
        new = [*(segments - self.known.keys())]
        # The library puts a mark before each text that isn't empty, so it can check the other segments only.
        plain = [s for s in new if s[0] == BLANK and len(s) > 1]
        checks = dict(zip(plain, self.library.encode([s[1:] for s in plain], num_threads=1), strict=True))
        wrong = set()
        for segment in new:
            ids = self.encode_segment(segment)
            if checks.get(segment, ids) != ids:
                ids = checks[segment]
                wrong.add(segment)
            self.known[segment] = array("i", ids).tobytes()
        return wrong


def encoder_for(model: bytes, key: str) -> PieceEncoder:
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", add_end: bool = True,
                  decode: bool = True) -> DataFrame:
    """Add ``piece_ids`` (array<int>), ``decoded`` (string) and ``n_corrected`` (long).

    Ids equal those of the sentencepiece library without sampling, followed by the end
    id if ``add_end``. A null or empty text has the end id alone and decodes to an empty
    text. Input columns with the names of the added ones are replaced.
    """
    prepare_workers(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = f.read()
    key = f"{model_path}:{len(model)}:{hash(model)}"
    added = ["piece_ids", "decoded", "n_corrected"]
    rest = docs.drop(*[c for c in added if c != text_col])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(model, key)
        library, known = encoder.library, encoder.known
        end = array("i", [library.eos_id()] if add_end else []).tobytes()
        parts = (column[at:at + TEXTS] for column in batches for at in range(0, len(column), TEXTS))
        for part in parts:
            texts = [encoder.split(t.as_py() or "") for t in part]
            wrong = encoder.learn(set(chain.from_iterable(texts)))
            coded = [b"".join(map(known.__getitem__, segments)) + end for segments in texts]
            ids = np.frombuffer(b"".join(coded), np.int32)
            offsets = np.cumsum([0, *map(len, coded)]) // ids.itemsize
            decoded = [library.decode(ids[a:b].tolist()) if decode else None for a, b in pairwise(offsets)]
            corrected = [sum(s in wrong for s in segments) if wrong else 0 for segments in texts]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.StructArray.from_arrays(
                [lists, pa.array(decoded, pa.string()), pa.array(corrected, pa.int64())], names=added)
        known.clear()
        return_memory()

    encode = F.arrow_udf(run, "struct<piece_ids:array<int>,decoded:string,n_corrected:bigint>")
    name = unused_name("_coded", docs.columns)
    coded = rest.withColumn(name, encode(F.col(text_col)))
    return coded.select(*[F.col(f"`{c}`") for c in rest.columns if c not in added],
                        *[F.col(f"{name}.{c}").alias(c) for c in added])

