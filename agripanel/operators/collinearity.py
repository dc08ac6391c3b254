"""Variance inflation factors from one distributed pass over the data.

VIF_i = 1 / (1 - R_i^2) of the regression of feature i on the others.  Without
an intercept it equals G_ii * (G^-1)_ii for the Gram matrix G = X'X, so one
pass suffices for every feature and every pruning round: each partition sums its
own rows' outer products with NumPy, partial matrices are summed with an ordinary
aggregation keyed by matrix cell, and only the p x p result (p = number of
features, independent of the row count) reaches the driver.  Pruning then works
on sub-matrices of G without rescanning the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative eigenvalue size below which the scaled Gram matrix counts as singular.
SINGULAR_TOL = 1e-10


def gram_matrix(df: DataFrame, features: list[str], centered: bool = False) -> np.ndarray:
    """X'X over all rows (nulls as 0), computed per partition and summed by matrix cell.

    ``centered`` adds a constant column so the centred (intercept) form can be derived.
    """
    cols = list(features) + (["_one"] if centered else [])
    src = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    if centered:
        src = src.withColumn("_one", F.lit(1.0))
    p = len(cols)

    def partial(batches):
        acc = np.zeros((p, p))
        for b in batches:
            x = b[cols].to_numpy(dtype=float)
            acc += x.T @ x
        i, j = np.triu_indices(p)
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "v": acc[i, j]})

    parts = src.mapInPandas(partial, "i int, j int, v double")
    cells = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    g = np.zeros((p, p))
    for r in cells:
        g[r["i"], r["j"]] = r["v"]
        g[r["j"], r["i"]] = r["v"]
    if centered:
        n = g[-1, -1]
        s = g[:-1, -1]
        g = g[:-1, :-1] - np.outer(s, s) / n if n > 0 else g[:-1, :-1]
    return g


def vif_from_gram(g: np.ndarray) -> np.ndarray:
    """VIF of each column of a Gram matrix; NaN stands for infinite (a singular direction)."""
    p = g.shape[0]
    out = np.full(p, np.nan)
    if p == 0:
        return out
    d = np.sqrt(np.clip(np.diag(g), 0, None))
    live = d > 0
    scale = np.where(live, d, 1.0)
    c = g / np.outer(scale, scale)
    c[~live, :] = 0.0
    c[:, ~live] = 0.0
    w, v = np.linalg.eigh(c)
    null = np.abs(w) <= SINGULAR_TOL * max(np.max(np.abs(w)), 1.0)
    in_null = (np.abs(v[:, null]) > 1e-6).any(axis=1) if null.any() else np.zeros(p, dtype=bool)
    in_null |= ~live
    for i in range(p):
        if in_null[i]:
            continue
        if p == 1:
            out[i] = 1.0
            continue
        rest = [k for k in range(p) if k != i]
        gi = c[rest, i]
        resid = c[i, i] - gi @ np.linalg.pinv(c[np.ix_(rest, rest)]) @ gi
        out[i] = c[i, i] / resid if resid > SINGULAR_TOL else np.nan
    return out


def vif_table(spark: SparkSession, features: list[str], vif: np.ndarray) -> DataFrame:
    rows = [(f, None if np.isnan(v) else float(v)) for f, v in zip(features, vif)]
    return spark.createDataFrame(rows, "feature string, vif double")


def vif_scores(df: DataFrame, features: list[str], centered: bool = False) -> DataFrame:
    """One row per feature with its VIF against all the others (null = infinite)."""
    g = gram_matrix(df, features, centered)
    return vif_table(df.sparkSession, features, vif_from_gram(g))


def prune_order(g: np.ndarray, features: list[str], threshold: float = 5.0, max_drops: int = 15,
                protected=()) -> list[tuple[str, bool, int | None, float | None]]:
    """Drop the worst unprotected feature above the threshold, recompute, repeat.

    Returns (feature, dropped, drop_step, vif_at_drop or final vif) per starting feature.
    Infinite VIF (NaN) ranks above every finite value; ties go to the smallest name.
    """
    keep = list(range(len(features)))
    result: dict[str, tuple[bool, int | None, float | None]] = {}
    step = 0
    while True:
        sub = g[np.ix_(keep, keep)]
        v = vif_from_gram(sub)
        cands = [(k, v[n]) for n, k in enumerate(keep) if features[k] not in protected]
        if not cands or step >= max_drops:
            break
        worst = min(cands, key=lambda kv: (-np.inf if np.isnan(kv[1]) else -kv[1], features[kv[0]]))
        worst_v = np.inf if np.isnan(worst[1]) else worst[1]
        if not worst_v > threshold:
            break
        step += 1
        result[features[worst[0]]] = (True, step, None if np.isnan(worst[1]) else float(worst[1]))
        keep.remove(worst[0])
    final = vif_from_gram(g[np.ix_(keep, keep)]) if keep else np.array([])
    for n, k in enumerate(keep):
        result[features[k]] = (False, None, None if np.isnan(final[n]) else float(final[n]))
    return [(f, *result[f]) for f in features]


def vif_prune(df: DataFrame, features: list[str], threshold: float = 5.0, max_drops: int = 15,
              protected=(), centered: bool = False) -> DataFrame:
    """Per starting feature: dropped, drop_step and its VIF at the drop (or in the final set)."""
    g = gram_matrix(df, features, centered)
    rows = prune_order(g, features, threshold, max_drops, protected)
    return df.sparkSession.createDataFrame(
        rows, "feature string, dropped boolean, drop_step int, vif_at_drop double")


def top_vif(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k highest VIFs, worst first; a null (infinite) VIF ranks first, ties by name."""
    ranked = scores.orderBy(F.col("vif").isNotNull(), F.col("vif").desc(), F.col("feature")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("vif").isNotNull(), F.col("vif").desc(), F.col("feature"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "vif")
