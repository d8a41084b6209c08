"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in stretches of STRETCH bytes, from both ends, and gives every
byte position a probability for each language; a document's probabilities are the mean
over all its positions. It is trained here with numpy by backpropagation through time.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_bytes
from ledgerlens.llm.workers import prepare_workers, return_memory, unused_name

STRETCH = 64
UNITS = 8
#: Stretches that are read side by side.
BLOCK = 4096
#: Times as many documents as wanted are looked at to find those with the lowest hashes.
CANDIDATES = 4
UNDETERMINED = "und"


def training_stretches(docs: DataFrame, id_col: str, text_col: str, lang_col: str,
                       docs_per_language: int = 400, stretches: int = 6) -> DataFrame:
    """A bounded sample of labelled text: ``lang`` and ``piece``, a stretch of characters.

    For each language the ``docs_per_language`` documents whose hashes come first are taken,
    and from each the given number of stretches, at hashed places.
    """
    usable = (docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("hash")))
    # Only rows whose hash is so low that few of their language can lie below it compete for a place.
    share = usable.groupBy("lang").agg((CANDIDATES * docs_per_language / F.count("*")).alias("share"))
    places = [F.substring("text", F.pmod(F.xxhash64(F.col("hash"), F.lit(k)), F.greatest(F.length("text") - STRETCH, F.lit(1)))
                          .cast("int") + 1, F.lit(STRETCH)) for k in range(stretches)]
    candidates = (usable.join(F.broadcast(share), "lang").filter(F.col("hash") / 2.0 ** 64 + 0.5 <= F.col("share"))
                  .select("lang", "hash", F.array(*places).alias("pieces")).dropDuplicates(["lang", "hash"]))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return (candidates.withColumn("place", first).filter(F.col("place") <= docs_per_language)
            .select("lang", F.explode("pieces").alias("piece")))


def _logistic(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class ByteNetwork:
    """Weights of both directions and of the output layer.

    For each direction: ``table`` (3 units x 256, the input part of the gates for each byte,
    biases included), ``inner`` (3 units x units) and ``out`` (languages x units).
    """

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.units = units
        self.weights = {}
        for side in "fb":
            self.weights[f"table_{side}"] = draw.normal(0, 0.3, (3 * units, 256))
            self.weights[f"inner_{side}"] = draw.normal(0, 0.3, (3 * units, units))
            self.weights[f"out_{side}"] = draw.normal(0, 0.3, (len(languages), units))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def read(self, data: np.ndarray, side: str, logits: np.ndarray, trace: list | None = None) -> None:
        """Run one direction over ``data`` (positions x stretches), adding to ``logits``."""
        n = self.units
        table, inner, out = (self.weights[f"{k}_{side}"] for k in ("table", "inner", "out"))
        state = np.zeros((n, data.shape[1]), np.float32)
        for t in range(len(data)) if side == "f" else reversed(range(len(data))):
            given = np.take(table, data[t], axis=1)
            own = inner @ state
            gates = _logistic(given[:2 * n] + own[:2 * n])
            fresh = np.tanh(given[2 * n:] + gates[n:] * own[2 * n:])
            if trace is not None:
                trace.append((t, state, gates, fresh, own[2 * n:]))
            state = fresh + gates[:n] * (state - fresh)
            logits[t] += out @ state

    def position_probabilities(self, data: np.ndarray) -> np.ndarray:
        """Positions x languages x stretches."""
        logits = np.zeros((len(data), len(self.languages), data.shape[1]), np.float32)
        self.read(data, "f", logits)
        self.read(data, "b", logits)
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, data: np.ndarray, used: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over used positions, back through time on both sides."""
        n = self.units
        logits = np.zeros((len(data), len(self.languages), data.shape[1]), np.float32)
        traces: dict[str, list] = {"f": [], "b": []}
        for side in "fb":
            self.read(data, side, logits, traces[side])
        logits -= logits.max(axis=1, keepdims=True)
        error = np.exp(logits)
        error /= error.sum(axis=1, keepdims=True)
        error[:, target, np.arange(len(target))] -= 1
        error *= (used / used.sum())[:, None, :]
        found = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for side in "fb":
            inner, out = self.weights[f"inner_{side}"], self.weights[f"out_{side}"]
            later = np.zeros((n, data.shape[1]), np.float32)
            changes = np.zeros((len(data), 3 * n, data.shape[1]), np.float32)
            for t, state, gates, fresh, own in reversed(traces[side]):
                keep, reset = gates[:n], gates[n:]
                found[f"out_{side}"] += error[t] @ (fresh + keep * (state - fresh)).T
                later = later + out.T @ error[t]
                d_fresh = later * (1 - keep) * (1 - fresh * fresh)
                change = changes[t]
                change[:n] = later * (state - fresh) * keep * (1 - keep)
                change[n:2 * n] = d_fresh * own * reset * (1 - reset)
                change[2 * n:] = d_fresh
                inward = change.copy()
                inward[2 * n:] *= reset
                found[f"inner_{side}"] += inward @ state.T
                later = later * keep + inner.T @ inward
            flat = changes.transpose(1, 0, 2).reshape(3 * n, -1)
            for row, values in enumerate(flat):
                found[f"table_{side}"][row] = np.bincount(data.ravel(), values, 256)
        return found


def stretches_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into stretches: byte matrix (positions x stretches), lengths, and the text of each."""
    sizes = np.diff(bounds)
    counts = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = bounds[:-1][owner] + number * STRETCH
    length = np.minimum(STRETCH, bounds[1:][owner] - start)
    return start, length, owner


def _matrix(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.arange(STRETCH)[:, None]
    used = place < length
    return np.where(used, data[np.minimum(start + place, len(data) - 1)], 0), used


def train_network(samples: list[tuple[str, str]], steps: int = 160, batch: int = 384,
                  rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit a network to (language, text) samples, drawn evenly over the languages."""
    languages = sorted({lang for lang, _ in samples})
    network = ByteNetwork(languages, seed=seed)
    if len(languages) < 2:
        return network
    samples = sorted(samples)
    data, bounds = text_bytes(pa.array([piece for _, piece in samples], pa.string()))
    start, length = bounds[:-1], np.minimum(np.diff(bounds), STRETCH)
    label = np.array([languages.index(lang) for lang, _ in samples])
    own = [np.flatnonzero(label == k) for k in range(len(languages))]
    draw = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, steps + 1):
        target = draw.integers(0, len(languages), batch)
        row = np.array([own[k][draw.integers(len(own[k]))] for k in target])
        matrix, used = _matrix(data, start[row], length[row])
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in network.gradients(matrix, used.astype(np.float32), target).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            network.weights[k] -= (now * mean[k] / (1 - 0.9 ** step)
                                   / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


def label_texts(column: pa.Array, network: ByteNetwork) -> tuple[np.ndarray, np.ndarray]:
    """Per text and language: mean probability, and share of positions where it is likeliest."""
    data, bounds = text_bytes(column)
    size = len(network.languages)
    pooled, shares = np.zeros((size, len(column))), np.zeros((size, len(column)))
    start, length, owner = stretches_of(data, bounds)
    for at in range(0, len(start), BLOCK):
        part = slice(at, at + BLOCK)
        matrix, used = _matrix(data, start[part], length[part])
        p = network.position_probabilities(matrix)
        best = p.argmax(axis=1)
        for k in range(size):
            pooled[k] += np.bincount(owner[part], np.where(used, p[:, k], 0).sum(axis=0), len(column))
            shares[k] += np.bincount(owner[part], ((best == k) & used).sum(axis=0), len(column))
    total = np.maximum(np.diff(bounds), 1)
    return pooled / total, shares / total


def has_letter(text: str | None) -> bool:
    return bool(text) and any(unicodedata.category(c)[0] == "L" for c in text)


def identify_languages(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_shares`` (language to share of positions).

    Every position of the whole text counts. A text that is null or has no letter gets
    ``und``, score 0 and no shares, and so does every text if the network knows no language.
    Input columns with these names are replaced.
    """
    prepare_workers(docs.sparkSession)
    languages = network.languages

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(languages or [UNDETERMINED], object)
        for column in batches:
            if languages:
                pooled, shares = label_texts(column, network)
                known = np.array([has_letter(t.as_py()) for t in column], bool)
            else:
                pooled, shares, known = np.zeros((1, len(column))), np.zeros((0, len(column))), np.zeros(len(column), bool)
            best = pooled.argmax(axis=0)
            score = np.clip(pooled[best, np.arange(len(column))], 0, 1)
            yield pa.StructArray.from_arrays(
                [pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                 pa.array(np.where(known, score, 0.0), pa.float64()),
                 pa.array([[(lang, float(s)) for lang, s in zip(languages, own, strict=True) if s > 0] if k else []
                           for k, own in zip(known, shares.T, strict=True)], pa.map_(pa.string(), pa.float64()))],
                names=["lang_pred", "score", "lang_shares"])
        return_memory()

    label = F.arrow_udf(run, "struct<lang_pred:string,score:double,lang_shares:map<string,double>>")
    added = ["lang_pred", "score", "lang_shares"]
    name = unused_name("_label", docs.columns)
    coded = docs.drop(*added).withColumn(name, label(F.col(text_col)))
    return coded.select("*", *[F.col(f"{name}.{c}").alias(c) for c in added]).drop(name)
