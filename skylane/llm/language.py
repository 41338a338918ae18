"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text's vector is the mean of the embeddings of its byte trigrams and
four-grams, which share a table of hashed buckets. ``train`` fits embeddings and
softmax by stochastic gradient descent in numpy on a bounded sample of labelled
documents. A part of the sample held back from training sets the temperature that
makes scores match accuracy, and the score under which a prediction is rejected.

As everything after the lookup is linear, prediction sums one precomputed row of
class scores for each n-gram, over the whole text.

Null texts and texts without a letter get ``und`` with score 0 and are rejected.
A letter-bearing text too short for any n-gram gets the class of the bias. Rows
that repeat are predicted alike. Without labelled rows every text gets ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm import textarrays as T

BUCKETS = 1 << 16
UNKNOWN = "und"
SAMPLE_ROWS = 3000        # labelled documents used for training, over all languages
SAMPLE_BYTES = 100_000    # longer documents aren't drawn into the sample
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class Model:
    """``table`` has a row of class scores for each bucket, already divided by the temperature."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    reject_below: float
    accuracy: float      # on the part of the sample held back from training


def _grams(b: T.Block, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the n-gram at every byte, and the range of starts that stay inside each document."""
    x = T.LOWER[b.data].astype(np.uint32)
    m = max(len(x) - n + 1, 0)
    h = np.full(m, n, np.uint32)
    for i in range(n):
        h = h * np.uint32(0x01000193) ^ x[i:i + m]
    h = (h * np.uint32(0x9E3779B1)) >> np.uint32(16)
    lo = np.minimum(b.offsets[:-1], m)
    return h, lo, np.clip(b.offsets[1:] - n + 1, lo, m)


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text with their shares."""
    out = []
    for b in T.blocks(texts):
        grams = [_grams(b, n) for n in (3, 4)]
        for i in range(len(b)):
            ids, n = np.unique(np.concatenate([h[lo[i]:hi[i]] for h, lo, hi in grams]), return_counts=True)
            out.append((ids.astype(np.int64), (n / max(n.sum(), 1)).astype(np.float32)))
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def fit(texts: pa.Array, labels: list[str], dim: int = 12, epochs: int = 6, rate: float = 2.0,
        seed: int = 7) -> Model:
    """Train on texts and their languages; every fifth example only calibrates."""
    languages = tuple(sorted(map(str, set(labels))))
    if not languages:
        return Model((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    x, y = _features(texts), np.searchsorted(languages, labels)
    order = rng.permutation(len(x))
    held, learn = (order[::5], np.delete(order, np.s_[::5])) if len(order) >= 50 else (order, order)
    emb = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    out = rng.normal(0, 0.1, (dim, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(learn)
        for lo in range(0, len(learn), 32):
            rows = learn[lo:lo + 32]
            vec = np.stack([x[i][1] @ emb[x[i][0]] for i in rows])
            err = _softmax(vec @ out + bias)
            err[np.arange(len(rows)), y[rows]] -= 1
            back = err @ out.T
            out -= step * vec.T @ err / len(rows)
            bias -= step * err.mean(0) / 10
            for i, g in zip(rows, back):
                emb[x[i][0]] -= step * np.outer(x[i][1], g)
    z = np.stack([x[i][1] @ emb[x[i][0]] for i in held]) @ out + bias
    heat = min((0.1 * 1.25 ** k for k in range(25)),
               key=lambda t: -np.log(_softmax(z / t)[np.arange(len(held)), y[held]] + 1e-9).mean())
    p = _softmax(z / heat)
    right = p.argmax(1) == y[held]
    # All but a thousandth of the right predictions pass, and a coin toss never does better than failing.
    below = float(min(np.quantile(p.max(1)[right], 0.001) / 2, 0.5)) if right.any() else 1.0
    return Model(languages, (emb @ out / heat).astype(np.float32), (bias / heat).astype(np.float32), below,
                 float(right.mean()))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          rows: int = SAMPLE_ROWS) -> Model:
    """Fit on about ``rows`` labelled documents, drawn evenly over the languages by a hash of the id.

    The languages' frequencies are counted over all rows; only the sample's texts
    reach the driver, at most ``SAMPLE_BYTES`` each.
    """
    rows_in = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows_in.groupBy(lang_col).count().collect()}
    if not counts:
        return fit(pa.array([], pa.string()), [])
    share = rows / len(counts)
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    odds = F.lit(0.0)
    for lang, n in counts.items():
        odds = F.when(F.col(lang_col) == lang, F.lit(min(1.0, share / n))).otherwise(odds)
    sample = (rows_in.where(draw < odds).where(F.octet_length(text_col) <= SAMPLE_BYTES)
              .select(F.col(id_col).alias("i"), F.col(lang_col).alias("l"), F.col(text_col).alias("t")).toArrow()
              .sort_by("i"))
    return fit(sample["t"].combine_chunks().cast(pa.string()), sample["l"].to_pylist())


def _predict_block(m: Model, b: T.Block, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros((len(b), len(m.languages)))
    n = np.zeros(len(b))
    for size in (3, 4):
        h, lo, hi = _grams(b, size)
        n += hi - lo
        run = np.zeros(len(h) + 1)
        for c in range(len(m.languages)):
            np.cumsum(m.table[:, c][h], dtype=np.float64, out=run[1:])
            total[:, c] += run[hi] - run[lo]
    letters = b.per_doc(_ASCII_LETTER[b.data]) > 0
    for i in np.flatnonzero(~letters & (np.diff(b.offsets) > 0)):
        letters[i] = any(map(str.isalpha, texts[b.first + int(i)].as_py()))
    best, score = np.full(len(b), len(m.languages)), np.zeros(len(b))
    if m.languages:
        p = _softmax(total / np.maximum(n, 1)[:, None] + m.bias)
        best, score = np.where(letters, p.argmax(1), best), np.where(letters, p.max(1), 0.0)
    return best, score


def predict(docs: DataFrame, model: Model, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``lang_pred``, ``score`` and ``rejected`` for each id, without a shuffle."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x 65,536 floats
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches):
        m = shared.value
        for batch in batches:
            for b in T.blocks(batch.column(1)):
                best, score = _predict_block(m, b, batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, len(b)), pa.array(names[best], pa.string()), pa.array(score),
                     pa.array((best == len(m.languages)) | (score < m.reject_below))],
                    ["id", "lang_pred", "score", "rejected"])

    kind = slim.schema["id"].dataType.simpleString()
    return (slim.mapInArrow(run, f"id {kind}, lang_pred string, score double, rejected boolean")
            .withColumnRenamed("id", id_col))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
