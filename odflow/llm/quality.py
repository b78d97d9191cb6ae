"""Text quality from trusted good documents and unlabelled text (positive-unlabelled learning)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.shingles import word_hashes
from odflow.sources.tables import read_input

PUNCTUATION = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", dtype=np.uint8)
ACCEPTED = 0.3   # documents scoring at least this are good


def features(text: str | None) -> np.ndarray:
    """Shares of character classes, repetition, word length and size of a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    words = word_hashes(text)
    n, m = max(len(data), 1), max(len(words), 1)
    shares = np.concatenate([counts[PUNCTUATION], [counts[65:91].sum(), counts[48:58].sum(), counts[10]]]) / n
    again = np.count_nonzero(words[1:] == words[:-1]) / m
    return np.concatenate([np.log1p(1000 * shares),
                           [np.log1p(1000 * again), len(np.unique(words)) / m, np.log(n / m), np.log1p(len(words))]])


class QualityModel:
    """A logistic model of standardised features; ``score`` gives the probability of good quality."""

    def __init__(self, mean, scale, weights):
        self.mean, self.scale, self.weights = mean, scale, weights

    def score(self, texts) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        x = (np.stack([features(t) for t in texts]) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
                     rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model.

    With class prior p the risk is p E+[l(+)] + max(0, Eu[l(-)] - p E+[l(-)]). Where the second term
    turns negative, the step goes uphill on it, which keeps the model from overfitting the positives.
    """
    every = np.concatenate([positive, unlabelled])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
    p, u = (np.hstack([np.ones((len(x), 1)), (x - mean) / scale]) for x in (positive, unlabelled))
    w, m, v = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for t in range(1, steps + 1):
        gp, gu = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        if np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean() >= 0:
            grad = prior * (p.T @ (sp - 1)) / len(p) + negative
        else:
            grad = -negative
        grad = grad + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, scale, w)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept out of training: crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = 40_000) -> QualityModel:
    """Fit on trusted good documents and unlabelled ones.

    At most about ``max_rows`` documents of either kind are drawn, by a hash of their ids, so the fit
    costs the same for any corpus. The class prior is the share of good ones among the training labels.
    Held-out labels are never read. Without a good document, every score is the prior (0.5 without labels).
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    n, good = known.agg(F.count("*"), F.coalesce(F.sum(F.col(label_col)), F.lit(0))).first()
    width = len(features(""))
    prior = min(max(good / n, 0.01), 0.99) if n else 0.5
    share = lambda rows: F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * min(1, max_rows / max(rows, 1)))
    trusted = F.broadcast(known.where((F.col(label_col) == 1) & share(good)).select(F.col(id_col).alias("_known")).distinct())
    drawn = docs.select(id_col, text_col, share(docs.count()).alias("_drawn")).join(
        trusted, F.col(id_col) == F.col("_known"), "left").select(
        F.col(text_col).alias("text"), F.col("_known").isNotNull().alias("good"), F.coalesce("_drawn", F.lit(True)).alias("drawn"))

    def run(batches):
        for b in batches:
            yield pd.DataFrame({"good": b["good"], "drawn": b["drawn"], "x": [features(t) for t in b["text"]]})
    rows = drawn.where("good or drawn").mapInPandas(run, "good boolean, drawn boolean, x array<double>").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.empty((0, width))
    p, u = x[rows["good"].to_numpy(bool)], x[rows["drawn"].to_numpy(bool)]
    if not len(p) or not len(u):
        return QualityModel(np.zeros(width), np.ones(width), np.r_[np.log(prior / (1 - prior)), np.zeros(width)])
    return fit_non_negative(p, u, prior)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of every row, from its whole text alone. Null texts score like empty ones."""
    def run(batches):
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "score": model.score(b["text"])})
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType
    return rows.mapInPandas(run, "id string, score double").select(F.col("id").cast(kind).alias(id_col), "score")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", accepted: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accepted``, with all their columns."""
    def run(batches):
        for b in batches:
            yield b.filter(pa.array(model.score(b.column(text_col).to_pylist()) >= accepted, pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, with the rows that training never saw marked."""
    docs = read_input(spark, folder, "documents")
    scores = score_quality(docs, fit_quality(docs, read_input(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
