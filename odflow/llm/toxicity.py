"""Toxicity categories predicted one after the other (a classifier chain)."""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.quality import held_out
from odflow.sources.tables import read_input

LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)      # beginnings of words that count as terms of their own
TERMS = 300            # terms kept per category
FOLDS = 5


def terms(text: str | None) -> set[str]:
    """The distinct words of a whole text in lower case, and the beginnings of longer words."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in PREFIXES])


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by gradient descent with momentum; the first weight is the intercept."""
    w, m, v = (np.zeros(x.shape[1] + 1, dtype=np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        gap = (_predict(x, w) - y).astype(np.float32)
        grad = np.r_[gap.mean(), gap @ x / len(x)] + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
    return w


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30)))


class Chain:
    """Linear models in order; each also sees the probabilities of the categories before it."""

    def __init__(self, columns: dict[str, int], models: list[np.ndarray]):
        self.columns, self.models = columns, models

    def matrix(self, texts) -> np.ndarray:
        x = np.zeros((len(texts), len(self.columns)), dtype=np.float32)
        for row, text in enumerate(texts):
            x[row, [self.columns[t] for t in terms(text) & self.columns.keys()]] = 1
        return x

    def score(self, texts) -> np.ndarray:
        x = self.matrix(texts)
        for w in self.models:
            x = np.hstack([x, _predict(x, w)[:, None].astype(np.float32)])
        return x[:, len(self.columns):]


def _telling_terms(rows: DataFrame, categories: list[str]) -> list[str]:
    """Per category, the terms whose share of documents differs most between its two classes, among those it is known of."""
    known = {c: f"{c} known" for c in categories}
    columns = [*categories, *known.values()]

    def run(batches):
        for b in batches:
            n = {c: Counter() for c in ("all", *categories, *known.values())}
            for i, text in enumerate(b["text"]):
                found = terms(text)
                n["all"].update(found)
                for c in categories:
                    if b[c].iloc[i] == 1:
                        n[c].update(found)
                    if pd.notna(b[c].iloc[i]):
                        n[known[c]].update(found)
            yield pd.DataFrame({"term": list(n["all"]), "n": list(n["all"].values()),
                                **{c: [n[c][t] for t in n["all"]] for c in columns}})
    counts = rows.mapInPandas(run, ", ".join(["term string", "n long", *[f"`{c}` long" for c in columns]])) \
        .groupBy("term").agg(*[F.sum(f"`{c}`").alias(c) for c in ("n", *columns)]).where("n >= 3")
    totals, kept = rows.agg(*[F.sum(c).alias(c) for c in categories], *[F.count(c).alias(known[c]) for c in categories]).first(), set()
    for c in categories:
        inside, all_in, n, all_n = F.col(c), totals[c] or 0, F.col(f"`{known[c]}`"), totals[known[c]]
        gap = inside / max(all_in, 1) - (n - inside) / max(all_n - all_in, 1)
        share = n / max(all_n, 1)
        kept |= {r["term"] for r in counts.where(n > 0).orderBy((gap * gap / (share * (1.0001 - share))).desc(), "term").limit(TERMS).collect()}
    return sorted(kept)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
              max_rows: int = 20_000) -> Chain:
    """Fit a chain over 0/1 columns of ``labels``, in the given order.

    Each model is trained on all documents with a label of its own category, whether the others are labelled or
    null. Later models see out-of-fold probabilities of the earlier categories, so they learn how far to trust
    them. About ``max_rows`` labelled documents per category at most are drawn, by a hash of their ids. Of
    repeated labels the largest counts. Held-out labels are not read. A category without labels scores 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & ~held_out(id_col)).groupBy(id_col).agg(*[F.max(c).alias(c) for c in categories])
    n = known.agg(*[F.count(c).alias(c) for c in categories]).first()
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    chosen = [F.col(c).isNotNull() & (place < int(1_000_000 * min(1, max_rows / max(n[c], 1)))) for c in categories]
    drawn = F.broadcast(known.where(reduce(or_, chosen)))
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(drawn, id_col).select(
        "text", *categories, F.pmod(F.xxhash64(id_col, F.lit("fold")), F.lit(FOLDS)).alias("fold"))
    chain = Chain({t: i for i, t in enumerate(_telling_terms(rows, categories))}, [])

    def run(batches):
        for b in batches:
            yield pd.DataFrame({"x": [np.packbits(r > 0).tobytes() for r in chain.matrix(b["text"])], "fold": b["fold"],
                                **{c: b[c] for c in categories}})
    data = rows.mapInPandas(run, ", ".join(["x binary", "fold int", *[f"`{c}` double" for c in categories]])).toPandas()
    width = len(chain.columns)
    x = np.unpackbits(np.frombuffer(b"".join(data["x"]), np.uint8).reshape(len(data), -1), axis=1)[:, :width].astype(np.float32) \
        if len(data) and width else np.zeros((len(data), width), np.float32)
    fold = data["fold"].to_numpy()
    for c in categories:
        y = data[c].to_numpy(np.float32)
        own = ~np.isnan(y)
        chain.models.append(_fit(x[own], y[own]) if own.any() else np.zeros(x.shape[1] + 1, np.float32))
        if c != categories[-1]:
            unseen = np.zeros(len(y), np.float32)
            for k in np.unique(fold):
                rest = own & (fold != k)
                unseen[fold == k] = _predict(x[fold == k], _fit(x[rest], y[rest])) if rest.any() else 0.5
            x = np.hstack([x, unseen[:, None]])
    return chain


def score_toxicity(docs: DataFrame, chain: Chain, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and one probability per category of every row, from its whole text. Null texts score like empty ones."""
    def run(batches):
        for b in batches:
            yield pd.DataFrame({"id": b["id"], **dict(zip(categories, chain.score(b["text"]).T.astype(float)))})
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInPandas(run, ", ".join(["id string", *[f"`{c}` double" for c in categories]]))
    return scored.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *categories)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document.

    The labels name two harms, poor quality and toxicity; the chain predicts them in this order.
    """
    harms = ["low_quality", "toxic"]
    labels = read_input(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    docs = read_input(spark, folder, "documents")
    scores = score_toxicity(docs, fit_chain(docs, labels, harms), harms)
    return scores.select("doc_id", held_out().alias("held_out"), F.col("toxic").alias("score"),
                         (F.col("toxic") >= 0.5).cast("int").alias("predicted"), "low_quality")
