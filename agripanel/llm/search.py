"""Exact top-k search by inner product, one term at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 2048
# Query rows scored together against a block.
BLOCK_QUERIES = 64


def whole_terms(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def term_matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones lack the last terms."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), "int64")
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query.

    Every term of a query adds its weight times the term's postings to a dense array of
    scores; a partial selection then finds the best, with ties to the smaller id.
    """
    block = block.sort_values("vec_id")
    ids, vectors = block["vec_id"].to_numpy(), term_matrix(block["terms"])
    n, out = len(ids), []
    postings = {}
    for term in range(vectors.shape[1]):
        where = np.flatnonzero(vectors[:, term])
        where = slice(None) if 2 * len(where) > n else where
        postings[term] = where, np.ascontiguousarray(vectors[where, term])
    place = np.arange(n)[::-1]
    for start in range(0, len(queries), BLOCK_QUERIES):
        part = queries.iloc[start:start + BLOCK_QUERIES]
        weights = term_matrix(part["terms"])
        scores = np.zeros((len(part), n), "int64")
        for row, line in enumerate(weights):
            for term in np.flatnonzero(line[:vectors.shape[1]]):
                where, values = postings[term]
                scores[row, where] += line[term] * values
        own = ids[None, :] == part["vec_id"].to_numpy()[:, None]
        rank = np.where(own, -np.iinfo("int64").max, scores * n + place)
        top = np.argpartition(-rank, k - 1, axis=1)[:, :k] if n > k else np.tile(np.arange(n), (len(part), 1))
        rows = np.arange(len(part))[:, None]
        frame = pd.DataFrame({"query_id": np.repeat(part["vec_id"].to_numpy(), top.shape[1]),
                              "vec_id": ids[top].ravel(), "score": scores[rows, top].ravel()})
        out.append(frame[~own[rows, top].ravel()])
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query vector.

    ``vectors`` has ``vec_id`` and whole-number ``terms``, see ``whole_terms``.  All vectors
    but the query itself are candidates.  Candidates lie in blocks of about 2048, and so do the
    queries.  Every pair of blocks is a task of its own, and only its ``k`` best are merged.  Rows with a null id or null
    terms take no part, and rows repeated under one id count once.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    vectors = vectors.where("vec_id is not null and terms is not null").groupBy("vec_id").agg(F.min("terms").alias("terms"))
    sizes = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, parts = (max(1, -(-n // block_vectors)) for n in sizes)
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    queries = vectors.where(is_query).withColumn("part", dealt(parts, 1)).withColumn("block", each(blocks))
    block = vectors.withColumn("block", dealt(blocks, 0)).withColumn("part", each(parts))
    found = queries.groupBy("block", "part").cogroup(block.groupBy("block", "part")).applyInPandas(
        lambda q, b: best_in_block(q, b, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
