"""Score the quality of documents with attention over their passages.

A label belongs to a whole document, though often only some of its passages show why.  Each
document is therefore a bag of passages.  A passage is encoded by what its characters are and how
they follow one another; a gate learns from the document labels alone which passages matter, and
the document's score comes from the passages weighted by that attention.

The model has a few thousand weights.  It is fitted on at most `MAX_TRAINING_DOCS` labelled
documents, chosen evenly by a hash of their text, and then scores every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.text import text_groups

MAX_TRAINING_DOCS = 4000
PASSAGE_BYTES = 400
PIECE_BYTES = 2000 * PASSAGE_BYTES  # text that is encoded at once; arrays take some 50 times as much
HIDDEN = 24

# Kinds of bytes: one for each ASCII punctuation mark, and one each for the rest.
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_OTHER, _LOWER, _UPPER, _DIGIT, _SPACE, _LINE, _BEYOND = range(7)
_KIND = np.zeros(256, dtype=np.int64)
_KIND[ord("a") : ord("z") + 1] = _LOWER
_KIND[ord("A") : ord("Z") + 1] = _UPPER
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[[32, 9, 11, 12, 13]] = _SPACE
_KIND[10] = _LINE
_KIND[128:] = _BEYOND
_KIND[list(_PUNCTUATION)] = np.arange(7, 7 + len(_PUNCTUATION))
KINDS = 7 + len(_PUNCTUATION)
_COARSE = np.minimum(np.arange(KINDS), 7)  # all punctuation marks as one kind
FEATURES = KINDS + 64 + 2


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of the passages of all texts, and the number of passages of each text.

    A passage is a stretch of `PASSAGE_BYTES` bytes, the last one shorter; an empty text has one
    empty passage.  Features: shares of the kinds of bytes, shares of pairs of neighbouring
    coarse kinds, the passage's length, and how alike its bytes are (high where words repeat).
    """
    if len(texts) == 1 and len(texts[0]) > PIECE_BYTES:
        parts = [passages([texts[0][at : at + PIECE_BYTES]]) for at in range(0, len(texts[0]), PIECE_BYTES)]
        return np.concatenate([rows for rows, _ in parts]), sum(counts for _, counts in parts)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    first = np.cumsum(counts) - counts
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    data = _KIND[raw]
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(first, sizes) + (np.arange(len(data)) - starts) // PASSAGE_BYTES
    n = int(counts.sum())
    single = np.bincount(passage * KINDS + data, minlength=n * KINDS).reshape(n, KINDS)
    coarse = _COARSE[data]
    pairs = np.zeros((n, 64))
    if len(data) > 1:
        same = passage[1:] == passage[:-1]
        pairs = np.bincount((passage[1:] * 64 + coarse[:-1] * 8 + coarse[1:])[same], minlength=n * 64).reshape(n, 64)
    length = np.maximum(single.sum(1, keepdims=True), 1)
    alike = (np.bincount(passage * 256 + raw, minlength=n * 256).reshape(n, 256) / length) ** 2
    rows = np.concatenate([np.sqrt(single / length), np.sqrt(pairs / length), length / PASSAGE_BYTES, 10 * alike.sum(1, keepdims=True)], axis=1)
    return rows.astype(np.float32), counts


@dataclass
class AttentionModel:
    """h = tanh(x E + e); attention = softmax over a bag of (tanh(h V) * sigmoid(h U)) a; score = sigmoid(z w + b)."""

    weights: dict[str, np.ndarray]
    center: np.ndarray
    scale: np.ndarray

    def forward(self, rows: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        x = (rows - self.center) / self.scale
        h = np.tanh(x @ w["E"] + w["e"])
        t, s = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-(h @ w["U"])))
        logit = (t * s) @ w["a"]
        power = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), counts))
        attention = power / np.repeat(np.add.reduceat(power, starts), counts)
        z = np.add.reduceat(attention[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["w"] + w["b"], -30, 30)))
        return {"x": x, "h": h, "t": t, "s": s, "attention": attention, "z": z, "score": score}

    def gradients(self, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy of the bags."""
        w, f = self.weights, self.forward(rows, counts)
        starts, h, t, s, attention = np.cumsum(counts) - counts, f["h"], f["t"], f["s"], f["attention"]
        error = (f["score"] - labels) / len(labels)
        to_z = np.repeat(error, counts)[:, None] * w["w"]
        along = (to_z * h).sum(1)
        to_logit = attention * (along - np.repeat(np.add.reduceat(attention * along, starts), counts))
        gate = to_logit[:, None] * w["a"]
        to_t, to_s = gate * s * (1 - t**2), gate * t * s * (1 - s)
        to_h = (attention[:, None] * to_z + to_t @ w["V"].T + to_s @ w["U"].T) * (1 - h**2)
        return {
            "E": f["x"].T @ to_h, "e": to_h.sum(0), "V": h.T @ to_t, "U": h.T @ to_s, "a": (t * s).T @ to_logit,
            "w": f["z"].T @ error, "b": np.array(error.sum()),
        }


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 128, seed: int = 5) -> AttentionModel:
    """Fit by Adam on batches of documents; without documents every score is 0.5."""
    rng = np.random.default_rng(seed)
    parts = [passages(texts[i : i + 100]) for i in range(0, len(texts), 100)] or [passages([b""])]  # in parts, for memory
    rows, counts = (np.concatenate(column) for column in zip(*parts))
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {"E": draw(FEATURES, HIDDEN), "e": np.zeros(HIDDEN), "V": draw(HIDDEN, HIDDEN), "U": draw(HIDDEN, HIDDEN), "a": draw(HIDDEN), "w": np.zeros(HIDDEN), "b": np.array(0.0)}
    model = AttentionModel(weights, rows.mean(0), rows.std(0) + 0.02)
    first = np.cumsum(counts) - counts
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1 if texts else 0):
        some = rng.integers(0, len(texts), min(batch, len(texts)))
        own = np.concatenate([np.arange(first[i], first[i] + counts[i]) for i in some])
        for k, g in model.gradients(rows[own], counts[some], labels[some]).items():
            g = g + 1e-4 * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g**2
            rate = 0.01 * (1 - step / (steps + 1))
            weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> AttentionModel:
    """Learn `quality` (1 good, 0 not) from rows of (doc_id, quality).

    Labels without a document, null labels and null ids are ignored.  If a document has several
    labels or several rows, each combination counts.  At most `max_docs` rows are used, those
    with the lowest hash of their text, so the choice does not depend on how the data lie.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("order", F.xxhash64(F.lit(3), "text"))
    keys = ["order", "quality", "doc_id"]
    chosen = texts.select("doc_id", "order").join(known, "doc_id").orderBy(keys).limit(max_docs)  # without the texts, which would be shuffled
    own = texts.join(F.broadcast(chosen.select("doc_id", "order")), ["doc_id", "order"], "left_semi").dropDuplicates(["doc_id", "order"])
    bags = own.join(F.broadcast(chosen), ["doc_id", "order"]).orderBy(keys).select("text", "quality").toArrow()
    return fit([t.encode() for t in bags["text"].to_pylist()], bags["quality"].to_numpy())


def score(docs: DataFrame, model: AttentionModel, keep_text: bool = True) -> DataFrame:
    """Add `score` (0 to 1, higher: better) to every document; null texts count as empty.

    The whole text is read.  A column named `score` is replaced.
    """
    docs = docs.drop("score")
    columns = [c for c in docs.columns if keep_text or c != "text"]
    schema = docs.select(columns).withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, PIECE_BYTES):
            rows, counts = passages([(t or "").encode() for t in batch.column("text").to_pylist()])
            scores = pa.array(model.forward(rows, counts)["score"], pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], scores], [*columns, "score"])

    return docs.mapInArrow(run, schema)
