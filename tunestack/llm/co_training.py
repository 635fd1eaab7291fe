"""A quality classifier trained by two views that teach each other.

One classifier sees what a text is like, the other what is known about it: its
language, source and length.  In every round each view labels the unlabelled documents
it is surest of for the other one.  At the end both views are calibrated on labelled
documents that neither has seen, and combined.

Training uses bounded samples; scoring is one projection over all documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


class View(NamedTuple):
    """A linear classifier over standardised features."""

    weights: np.ndarray
    bias: float


class QualityModel(NamedTuple):
    content: View
    metadata: View
    combined: View


def content_features(text: Column) -> list[Column]:
    """What the text itself is like; all lie in a fixed range, so odd texts cannot dominate."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    n, chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))

    def share(pattern: str, of: Column) -> Column:
        return F.least((F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / of, F.lit(3.0))

    return [share(r"[#*$%&|<>!=_~^{}\[\]\\]+", n), share(r"\p{Lu}+", chars), share(r"\p{N}+", chars),
            # Long texts repeat more words by nature.
            F.size(F.array_distinct(words)) / F.pow(n, 0.9), (F.size(F.array_distinct(words)) / n < 0.4).cast("double"),
            F.least(chars / n, F.lit(20.0))]


def metadata_features(docs: DataFrame, id_col: str, text_col: str, languages: int = 4, sources: int = 16) -> list[Column]:
    """What is known about the document: all its short columns, and its size.

    Strings are hashed into a few indicator features each.
    """
    out = [F.log1p(F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("double"))]
    for name, buckets in (("lang", languages), ("source", sources)):
        if name in docs.columns and name not in (id_col, text_col):
            bucket = F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(buckets))
            out += [(bucket == b).cast("double") for b in range(buckets)]
    return out


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> View:
    """Logistic regression by Newton steps; the features' scale is folded into the weights."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, penalty = np.zeros(z.shape[1]), np.full(z.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), z.T @ (p - y) + penalty * w)
    return View(w[:-1] / scale, float(w[-1] - (w[:-1] * mean / scale).sum()))


def logit(view: View, x: np.ndarray) -> np.ndarray:
    return np.clip(x @ view.weights + view.bias, -10, 10)


def surest(view: View, x: np.ndarray, share: float, confidence: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose label the view is surest of, at most ``share`` of each class, and those labels."""
    score, limit = logit(view, x), np.log(confidence / (1 - confidence))
    top = np.argsort(-score, kind="stable")[: int(share * (score > 0).sum()) + 1]
    low = np.argsort(score, kind="stable")[: int(share * (score < 0).sum()) + 1]
    top, low = top[score[top] > limit], low[score[low] < -limit]
    return np.concatenate([top, low]), np.repeat([1.0, 0.0], [len(top), len(low)])


def co_train(known: tuple[np.ndarray, np.ndarray], y: np.ndarray, free: tuple[np.ndarray, np.ndarray], rounds: int,
             confidence: float = 0.9, seed: int = 11) -> QualityModel:
    """Train on the (content, metadata) features of labelled and unlabelled documents."""
    held = np.random.default_rng(seed).random(len(y)) < 0.3
    if len(np.unique(y[~held])) < 2 or len(np.unique(y[held])) < 2:
        held[:] = False
    views = [fit(x[~held], y[~held]) for x in known]
    for r in range(1, rounds + 1):
        lessons = [surest(v, x, r / rounds, confidence) for v, x in zip(views, free, strict=True)]
        views = [fit(np.concatenate([known[i][~held], free[i][rows]]), np.concatenate([y[~held], labels]))
                 for i, (rows, labels) in enumerate(reversed(lessons))]
    own = held if held.any() else ~held
    return QualityModel(*views, fit(np.column_stack([logit(v, x[own]) for v, x in zip(views, known, strict=True)]), y[own]))


def linear(view: View, features: list[Column]) -> Column:
    return F.greatest(F.lit(-10.0), F.least(F.lit(10.0), sum((f * float(w) for f, w in zip(features, view.weights, strict=True)), F.lit(view.bias))))


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 4,
                     sample: int = 5000, threshold: float = 0.5) -> DataFrame:
    """Score the quality of every document.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad).  Training takes at most
    ``sample`` labelled and ``sample`` unlabelled documents, fixed by a hash of the id.
    Returns ``doc`` (the input row as a struct), ``content``, ``metadata`` and ``score`` (0 to 1) and ``kept``.

    NULL and empty texts are scored like others.  Repeated labels count once, as bad
    if they disagree.  With labels of one class or none, all documents are kept with that class' score or 1.
    """
    content, metadata = content_features(F.col(text_col)), metadata_features(docs, id_col, text_col)
    known = labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("quality"))
    # The sample is drawn from ids alone; only its documents' texts are then looked at.
    ids = docs.select(F.col(id_col).alias("id")).distinct().join(known, "id", "left")
    order = F.xxhash64("id")
    picked = [r for part in (F.col("quality").isNotNull(), F.col("quality").isNull()) for r in ids.where(part).orderBy(order, "id").limit(sample).collect()]
    quality = {r["id"]: r["quality"] for r in picked}
    rows = docs.select(F.col(id_col).alias("id"), F.array(*content).alias("c"), F.array(*metadata).alias("m")).where(
        F.col("id").isin(list(quality))).dropDuplicates(["id"]).orderBy("id").collect() if quality else []
    y = np.array([-1 if quality[r["id"]] is None else quality[r["id"]] for r in rows], float)
    doc = F.struct(*docs.columns).alias("doc")
    if len(np.unique(y[y >= 0])) < 2:
        sure = F.lit(float(y.max()) if (y >= 0).any() else 1.0)
        return docs.select(doc, sure.alias("content"), sure.alias("metadata"), sure.alias("score"), F.lit(True).alias("kept"))
    views = [np.array([r[k] for r in rows], float) for k in "cm"]
    model = co_train(tuple(v[y >= 0] for v in views), y[y >= 0], tuple(v[y < 0] for v in views), rounds)

    def chance(x: Column) -> Column:
        return 1 / (1 + F.exp(-x))

    logits = docs.select(doc, linear(model.content, content).alias("c"), linear(model.metadata, metadata).alias("m"))
    score = chance(linear(model.combined, [F.col("c"), F.col("m")]))
    return logits.select("doc", chance(F.col("c")).alias("content"), chance(F.col("m")).alias("metadata"), score.alias("score"),
                         (score >= threshold).alias("kept"))
