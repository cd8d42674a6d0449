"""Bounded samples of labelled documents, and the small models fitted to them on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.llm.staging import sized, staged


def labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, half of them of either label if
    there are enough, chosen by a hash of their ids.  Null labels are passed over."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    halves = [known.where(F.col("label") == k).orderBy(*order).limit(rows // 2) for k in (0, 1)]
    chosen = staged(docs.sparkSession, halves[0].union(halves[1]), "labelled-sample")
    return docs.select("doc_id", "text").join(sized(chosen), "doc_id").select("text", "label")


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with an intercept last, by Newton's method; classes
    count alike.  With one class only, the intercept says which."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    if len(np.unique(y)) < 2:
        w[-1] = 4.0 if len(y) and y[0] else -4.0
        return w
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) / len(y) + penalty * np.append(w[:-1], 0)
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(np.append(np.full(len(w) - 1, penalty), 1e-9))
        change = np.linalg.solve(hessian, gradient)
        w -= change * min(1.0, 5 / (np.abs(change).max() + 1e-9))
        if np.abs(change).max() < 1e-6:
            break
    return w
