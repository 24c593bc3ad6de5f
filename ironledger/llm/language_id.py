"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its byte n-grams, followed by a linear
softmax. The model is trained on the driver by stochastic gradient descent in
numpy, from a bounded sample of labelled documents. Since both layers are
linear, a trained model is one table of scores per n-gram bucket and language,
and predicting adds up table rows over a whole text.

Scores are calibrated on documents kept out of training, every fifth of each
language: a temperature makes them probabilities, and the rejection threshold
lets nearly all of those documents pass. Where no language has five documents,
those of the training calibrate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.selection import without_ids
from ironledger.llm.words import slices, text_bytes
from ironledger.session import ship_functions

# Labelled documents that the driver reads for training and calibration.
SAMPLE_ROWS = 3_000
# Bytes of a document that make one training example, which starts anywhere in it.
EXAMPLE_BYTES = 240
# Examples drawn for each training document, on average.
DRAWS = 24

BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
WIDTH = 16

# A-Z as a-z; other ASCII bytes than letters count as spaces.
_FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


class Model(NamedTuple):
    """Languages, scores by n-gram bucket and language, temperature and least accepted score."""

    languages: list[str]
    scores: np.ndarray
    temperature: float
    threshold: float


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte, by order; the last bytes are padded."""
    folded = np.append(_FOLDED[data], np.full(max(ORDERS), 32, np.uint32))
    out = np.empty((len(ORDERS), len(data)), np.uint16)
    code = np.zeros(len(data), np.uint32)
    for n in range(max(ORDERS)):
        code = code * np.uint32(0x01000193) + folded[n : n + len(data)] + np.uint32(n)
        if n + 1 in ORDERS:
            mixed = code * np.uint32(0x9E3779B1)
            out[ORDERS.index(n + 1)] = mixed >> np.uint32(16)
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _mean_scores(texts: pa.Array, scores: np.ndarray) -> np.ndarray:
    """The mean score of each text's n-grams for every language; 0 for empty texts."""
    data, offsets = text_bytes(texts)
    buckets = ngram_buckets(data)
    lengths = np.diff(offsets)
    out = np.zeros((len(texts), scores.shape[1]))
    full = np.flatnonzero(lengths)
    if len(full):
        for k in range(scores.shape[1]):
            total = sum(scores[:, k][b] for b in buckets)
            out[full, k] = np.add.reduceat(total, offsets[:-1][full], dtype=np.float64)
    return out / np.maximum(1, lengths * len(ORDERS))[:, None]


def calibration_rows(labels: list[str]) -> np.ndarray:
    """True for every fifth text of each language, or for all texts if there is no such text."""
    seen: dict[str, int] = {}
    held = np.zeros(len(labels), bool)
    for k, label in enumerate(labels):
        seen[label] = seen.get(label, 0) + 1
        held[k] = seen[label] % 5 == 0
    return held if held.any() else ~held


def train(texts: list[str], labels: list[str], draws: int = DRAWS, rate: float = 8.0, seed: int = 7) -> Model:
    """Fit a model on the texts that don't calibrate it; each step draws texts, and a piece of each."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    held = calibration_rows(labels)
    random = np.random.default_rng(seed)
    data = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    learned = np.array([k for k in range(len(texts)) if len(data[k]) and (held.all() or not held[k])], int)
    embeddings = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights = np.zeros((WIDTH, len(languages)), np.float32)
    steps = -(-draws * len(learned) // 32)
    for step in range(steps):
        batch = random.choice(learned, 32)
        starts = random.integers(0, [max(1, len(data[k]) - EXAMPLE_BYTES + 1) for k in batch])
        examples = [ngram_buckets(data[k][at : at + EXAMPLE_BYTES]).ravel() for k, at in zip(batch, starts, strict=True)]
        speed = rate * (1 - step / steps)
        sizes = np.array([len(e) for e in examples])
        grams = np.concatenate(examples)
        hidden = np.add.reduceat(embeddings[grams], np.cumsum(sizes) - sizes) / sizes[:, None]
        error = _softmax(hidden @ weights)
        error[np.arange(len(batch)), target[batch]] -= 1
        back = error @ weights.T
        weights -= (speed / len(batch)) * (hidden.T @ error).astype(np.float32)
        np.subtract.at(embeddings, grams, np.repeat((speed / len(batch) * back / sizes[:, None]).astype(np.float32), sizes, axis=0))
    scores = embeddings @ weights
    scores -= scores.mean(axis=1, keepdims=True)
    logits = _mean_scores(pa.array([t for t, h in zip(texts, held, strict=True) if h], pa.string()), scores)
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(logits)), target[held]] + 1e-9).mean()
            for t in (0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0)}
    temperature = min(loss, key=loss.get)
    sure = _softmax(logits / temperature).max(axis=1)
    return Model(languages, scores, temperature, float(min(0.5, np.quantile(sure, 0.002))))


def held_out():
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fitted(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Train on the labelled documents with the least hashed ids; None without any.

    The driver reads ``sample_rows`` texts at most.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.coalesce(~held_out(), F.lit(False)))
    place = F.xxhash64(F.col("doc_id").cast("string"))
    last = labelled.select(place.alias("place")).orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]
    if last is None:
        return None
    rows = labelled.filter(place <= last).select(place.alias("place"), "text", "lang").limit(sample_rows).collect()
    rows.sort(key=lambda r: (r["place"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def _predict(model: dict):
    known = np.array([*model["languages"], "und"], object)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                likely = _softmax(_mean_scores(texts, model["scores"]) / model["temperature"])
                best, score = likely.argmax(axis=1), likely.max(axis=1)
                data, offsets = text_bytes(texts)
                letters = np.append(0, np.cumsum((data | 32 >= 97) & (data | 32 <= 122)))
                for k in np.flatnonzero(letters[offsets[1:]] == letters[offsets[:-1]]):
                    if not any(c.isalpha() for c in texts[int(k)].as_py() or ""):
                        best[k], score[k] = len(known) - 1, 0
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(known[best], pa.string()), pa.array(score, pa.float64()),
                    pa.array((score < model["threshold"]) | (best == len(known) - 1)),
                ], names=["doc_id", "lang_pred", "score", "rejected"])

    return run


def languages_of(docs: DataFrame, model: Model | None) -> DataFrame:
    """Predicted language, calibrated score and rejection of every whole text.

    ``docs`` has doc_id and text; other columns are ignored. A text that is null
    or has no letter gets ``und``, score 0 and is rejected. Without a model all
    texts get that.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    ship_functions()
    return texts.mapInArrow(_predict(model._asdict()), "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was kept out of training."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    found = languages_of(docs, fitted(docs))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised; without labelled rows, all of them."""
    model = fitted(docs)
    if model is None:
        return docs
    return without_ids(docs, languages_of(docs, model).filter("rejected"))
