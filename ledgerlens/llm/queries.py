"""The operators of this subpackage applied to the stored text tables.

Each function takes the session and a folder of Parquet tables and works on every row.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_pairs import encode_byte_pairs
from ledgerlens.llm.decontaminate import find_leaks
from ledgerlens.llm.filter_audit import audit_orders, failure_profile, with_text_counts
from ledgerlens.llm.language import ByteNetwork, identify_languages, train_network, training_stretches
from ledgerlens.llm.near_duplicates import near_duplicate_classes
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.quality import judge_quality
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.llm.secret_scan import KINDS, ordinary_tokens, random_tokens, scan_secrets, train_token_models
from ledgerlens.llm.shards import balance_shards
from ledgerlens.llm.turn_repair import DELETE, INITIALS, coded_turns, in_stretches, repair_turns
from ledgerlens.llm.warc import read_warc, write_warc
from ledgerlens.session import output_dir
from ledgerlens.sources.tables import read_table

SHARDS = 40
#: Documents in one of four parts, by the checksum of their id, are held out from training.
PARTS, HELD_OUT_PART = 4, 2


def piece_model() -> str:
    """The merge-type SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_pair_ranks() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out() -> Column:
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(PARTS))
    return F.coalesce(part == HELD_OUT_PART, F.lit(False))


def token_models(docs: DataFrame) -> dict[str, float]:
    """Character models for secrets, trained on words of the documents and on random strings."""
    return train_token_models(ordinary_tokens(docs).unionAll(random_tokens(docs)))


def language_network(docs: DataFrame) -> ByteNetwork:
    """A language network trained on a bounded sample of documents that are not held out."""
    sample = training_stretches(docs.filter(~held_out()), "doc_id", "text", "lang")
    return train_network([(r["lang"], r["piece"]) for r in sample.select("lang", "piece").collect()])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repeat counts, and whether the quality rules keep it."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of secrets by kind, and where they stand."""
    docs = read_table(spark, data_dir, "documents")
    spans = F.col("secret_spans")

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(docs, token_models(docs)).select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(joined(F.filter(spans, lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        joined(spans).alias("spans"), number(KINDS[3]))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the score and place."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = output_dir(spark, "pages-warc", fresh=True)
    write_warc(read_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its place in one of 40 shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.crc32(text.cast("binary")).alias("text_crc32"))
    return balance_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language that a network trained on other documents gives its text."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, language_network(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and a digest of the decoded text."""
    return piece_digests(encode_pieces(read_table(spark, data_dir, "documents"), piece_model()))


def piece_digests(coded: DataFrame) -> DataFrame:
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "n_corrected")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the smallest id among its near copies."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: what five document filters remove at each step of every order in which they can run.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % capitals. D: holds a
    symbol. E: an earlier document has the same text.
    """
    docs = with_text_counts(read_table(spark, data_dir, "documents"))
    failures = [F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"),
                100 * F.col("n_capitals") > 2 * F.col("n_chars"), F.col("n_symbols") > 0]
    return audit_orders(failure_profile(docs, failures, read_table(spark, data_dir, "labels")), "ABCDE")


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number and digest of its byte-level BPE ids, and a digest of the decoded text."""
    coded = encode_byte_pairs(read_table(spark, data_dir, "documents"), byte_pair_ranks())
    digest = F.arrow_udf(id_digests, "string")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest("token_ids").alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def id_digests(lists: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids, taken as little-endian 32-bit integers."""
    ids = lists.values.to_numpy().astype("<u4")
    return pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in pairwise(np.asarray(lists.offsets))], pa.string())


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, the edits that repair it, their cost, and a digest of the result.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` holds the ``conv_id`` to
    report; those without turns have no faults and no edits.
    """
    coded = coded_turns(turns)
    spans = coded.groupBy("key", "turn").agg(
        F.count("*").alias("n"), *[F.sum((F.conv("code", 16, 10).cast("int") >= 4 * k).cast("long")).alias(f"from_{k}") for k in (1, 2, 3)])
    faults = spans.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.col("from_1") - F.col("from_2")).alias("blank"), F.sum(F.col("from_2") - F.col("from_3")).alias("duplicate"),
        F.sum("from_3").alias("truncated"))
    initials = F.translate(F.concat("turns", "after"), "0123456789abcdef", INITIALS * 4)
    pairs = F.transform(F.sequence(F.lit(1), F.length(initials)), lambda i: F.substring(initials, i, F.lit(2)))
    wrong = F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au"))
    illegal = in_stretches(coded).groupBy("key").agg(F.sum(F.size(wrong).cast("long")).alias("illegal"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    # A digest needs its conversation's texts in order, so one task reads them, a batch at a time.
    repaired = (repair_turns(turns, coded).repartition("conv_id").sortWithinPartitions("conv_id", "number", "step")
                .select("conv_id", "edit", "cost", "role", "text")
                .mapInArrow(repair_digests, f"id {kind}, cost long, audit string, repaired_sha256 string"))
    found = faults.join(illegal, "key").join(repaired.withColumn("key", F.struct("id")), "key", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select(F.struct(F.col("conv_id").alias("id")).alias("key")).distinct().join(found, "key", "left")
            .select(F.col("key.id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def repair_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, letters and SHA-256 of the turns left, for edits in the order of their conversations."""
    def finished() -> pa.RecordBatch:
        digest = hashlib.sha256(b"") if text is None else text
        return pa.RecordBatch.from_arrays(
            [pa.array([current], kind), pa.array([total]), pa.array(["".join(letters)]), pa.array([digest.hexdigest()])],
            ["id", "cost", "audit", "repaired_sha256"])

    current, total, letters, text, kind = None, 0, [], None, None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, edit, cost, role, said in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if letters and conv != current:
                yield finished()
                total, letters, text = 0, [], None
            current = conv
            total += cost
            letters.append(edit)
            if edit != DELETE:
                line = f"{role}:{said}".encode()
                if text is None:
                    text = hashlib.sha256(line)
                else:
                    text.update(b"\n" + line)
    if letters:
        yield finished()
