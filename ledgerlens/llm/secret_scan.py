"""Secrets in texts: known forms by pattern, unknown ones by character Markov models.

Two first-order character models are trained from labelled tokens, one of random strings
and one of ordinary identifiers and words. A long token whose log-likelihood ratio, per
character pair, favours the random model is reported as a secret of kind ``random``. The
patterned kinds are ``assign`` (a value assigned to a name such as password or token),
``access`` (access key ids) and ``hex`` (long hexadecimal strings).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WORD_PATTERN
from ledgerlens.llm.workers import prepare_workers

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""",
    re.IGNORECASE | re.ASCII)
NAMES = re.compile(r"passw|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: A token for the models: unbroken characters of the usual credential alphabets.
MIN_TOKEN = 20
TOKEN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_TOKEN},}}(?![^\W\d_])")
#: Log-likelihood ratio per character pair from which a token counts as random.
MIN_RATIO = 0.7
#: Least length of what is left of a token beside a known secret, without the characters that join them.
MIN_PART, JOINTS = 8, "-_=+/"
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def ordinary_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    sample_docs: int = 2000) -> DataFrame:
    """Tokens labelled 0: words of a bounded sample of documents, and identifiers made of them.

    The sample is the ``sample_docs`` documents whose hashed ids come first. Words that hold
    characters outside the token alphabet, or a digit, are left out.
    """
    ids = (docs.select(id_col).distinct().orderBy(F.xxhash64(F.col(id_col)), id_col).limit(sample_docs))
    words = (docs.join(F.broadcast(ids), id_col, "left_semi")
             .select(F.explode(F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
             .filter(F.col("word").rlike("^[A-Za-z]{3,}$")))
    number = F.pmod(F.xxhash64("word"), F.lit(2100)).cast("string")
    forms = F.array("word", F.lower("word"), F.concat("word", F.lit("_"), "word", F.lit("-"), number, F.lit("/"), number),
                    F.concat(F.lower("word"), F.lit("-"), F.initcap("word"), F.initcap("word"), F.lit("/"), "word"))
    return words.select(F.explode(forms).alias("token"), F.lit(0).alias("random"))


def random_tokens(docs: DataFrame, id_col: str = "doc_id", sample_docs: int = 5000) -> DataFrame:
    """Tokens labelled 1: pseudo-random strings in hexadecimal and Base64, made from hashed ids."""
    digest = F.sha2(F.col(id_col).cast("string"), 256)
    forms = F.array(digest, *[F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat(digest, F.lit(k)), 256))), "=", "")
                              for k in "abc"])
    return (docs.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
            .orderBy(F.xxhash64(F.col(id_col)), id_col).limit(sample_docs)
            .select(F.explode(forms).alias("token"), F.lit(1).alias("random")))


def train_token_models(samples: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio (random against ordinary) of each character pair.

    ``samples`` holds ``token`` and ``random`` (1 or 0). Counting runs in Spark; at most two
    rows for each pair of token characters reach the driver. A rare pair leans on how common its
    second character is.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2)))
    counts = (samples.filter(F.length("token") > 1).select("random", F.explode(pairs).alias("pair"))
              .filter(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
              .groupBy("random", "pair").count().collect())
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for row in counts:
        a, b = row["pair"]
        seen[row["random"]].update({a + b: row["count"], (a, ""): row["count"], ("", b): row["count"], "": row["count"]})

    def log_p(k: int, a: str, b: str) -> float:
        alone = (seen[k]["", b] + 0.5) / (seen[k][""] + 0.5 * len(letters))
        return math.log((seen[k][a + b] + alone) / (seen[k][a, ""] + 1))

    return {a + b: log_p(1, a, b) - log_p(0, a, b) for a in letters for b in letters}


def token_ratio(token: str, ratios: dict[str, float]) -> float:
    """Mean log-likelihood ratio of a token's character pairs."""
    return sum(ratios[token[i:i + 2]] for i in range(len(token) - 1)) / (len(token) - 1)


def find_secrets(text: str, ratios: dict[str, float] | None = None) -> list[tuple[int, int, int]]:
    """All spans of one text as (start, index into KINDS, end), in order."""
    spans = []
    if NAMES.search(text.lower()):
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if ratios:
        known, at, reached = sorted(spans), 0, 0
        for m in TOKEN.finditer(text):
            free, parts = m.start(), []
            while at < len(known) and known[at][0] < m.end():
                parts.append((max(free, reached), known[at][0]))
                reached = max(reached, known[at][2])
                at += 1
            parts.append((max(free, reached), m.end()))
            for start, end in parts:
                if end - start < m.end() - m.start():  # the rest of a token that known spans cover in part
                    start += len(text[start:end]) - len(text[start:end].lstrip(JOINTS))
                    end = start + len(text[start:end].rstrip(JOINTS))
                # A short part must weigh as much as the shortest token that counts.
                if end - start >= MIN_PART and token_ratio(text[start:end], ratios) >= MIN_RATIO * max(1, (MIN_TOKEN - 1) / (end - start - 1)):
                    spans.append((start, 3, end))
    return sorted(spans)


def mask(text: str, spans: list[tuple[int, int, int]], instead: str) -> str:
    """The text with every span, overlapping ones together, replaced."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], instead]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, ratios: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add ``secret_spans``: kind, start and end (code points, end exclusive), by start.

    The whole text is searched; a null or empty text has no spans. An input column named
    ``secret_spans`` is replaced.
    """
    return docs.withColumn("secret_spans", _spans(docs, ratios, text_col))


def mask_secrets(docs: DataFrame, ratios: dict[str, float], text_col: str = "text",
                 instead: str = "[secret]") -> DataFrame:
    """Replace every secret in the text column; a null text stays null."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = (t.as_py() for t in column)
            yield pa.array([t and mask(t, find_secrets(t, ratios), instead) for t in texts], pa.string())

    return docs.withColumn(text_col, F.arrow_udf(run, "string")(F.col(text_col)))


def _spans(docs: DataFrame, ratios: dict[str, float], text_col: str) -> Column:
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for column in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b}
                             for a, k, b in find_secrets(t.as_py() or "", ratios)] for t in column], kind)

    return F.arrow_udf(run, SPAN_TYPE)(F.col(text_col))
