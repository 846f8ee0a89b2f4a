"""Exact search for the vectors with the highest inner product, over KD-trees built per shard.

Every task packs its rows into shards, and each shard into a tree: the widest
dimension is split at its median until few vectors are left, and every node
keeps the tight box around its vectors. No vector in a box can score higher
than the sum of q * high or q * low over the dimensions, whichever is larger.
A search opens the node with the highest such bound first and ends when no open
node can reach the k-th score so far. That score travels: from a first shard to
all tasks, and within a task from shard to shard.

Queries come in blocks of fixed size, each sent to all shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.flat import checkpointed

SHARD_ROWS = 16384
LEAF_ROWS = 256
QUERY_BLOCK = 4096

#: Below this, sums of products are exact in double precision.
EXACT = 2.0**53


def build_tree(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order of the rows by leaf; per node its first and last row, its left child (-1: a leaf) and its box.

    The right child of a node follows its left child.
    """
    order = np.arange(len(vectors))
    nodes, low, high, at = [[0, len(vectors), -1]], [], [], 0
    while at < len(nodes):
        start, stop, _ = nodes[at]
        own = vectors[order[start:stop]]
        low.append(own.min(0))
        high.append(own.max(0))
        wide = int(np.argmax(high[-1] - low[-1])) if own.shape[1] else 0
        if stop - start > leaf_rows and own.shape[1] and high[-1][wide] > low[-1][wide]:
            middle = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(own[:, wide], middle)]
            nodes[at][2] = len(nodes)
            nodes += [[start, start + middle, -1], [start + middle, stop, -1]]
        at += 1
    return order, np.array(nodes, np.int64), np.stack(low), np.stack(high)


def _as_matrix(rows: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, x in enumerate(rows):
        out[i, : min(len(x), width)] = x[:width]
    return out


def _search(ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, low: np.ndarray, high: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(query's index, id, score) of the best k of one tree; least: each query's k-th score so far, raised in place."""
    largest = float(max(np.abs(vectors).max(initial=0), 1)) * float(max(np.abs(queries).max(initial=0), 1)) * max(1, vectors.shape[1])
    if largest < EXACT:
        vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
        bounds = np.maximum(queries, 0) @ high.T.astype(np.float64) + np.minimum(queries, 0) @ low.T.astype(np.float64)
    else:  # too large for exact bounds: look at every leaf, in whole numbers
        bounds = np.full((len(queries), len(nodes)), np.inf)
    for q, (own, query, bound) in enumerate(zip(query_ids.tolist(), queries, bounds, strict=True)):
        best_ids, best, kth = np.zeros(0, np.int64), np.zeros(0, vectors.dtype), least[q]
        waiting = [(-bound[0], 0)]
        while waiting and -waiting[0][0] >= kth:
            start, stop, child = nodes[heapq.heappop(waiting)[1]].tolist()
            if child >= 0:
                for c in (child, child + 1):
                    heapq.heappush(waiting, (-bound[c], c))
                continue
            scores = vectors[start:stop] @ query
            keep = np.flatnonzero((scores >= kth) & (ids[start:stop] != own))
            if len(keep):
                best, best_ids = np.concatenate([best, scores[keep]]), np.concatenate([best_ids, ids[start:stop][keep]])
                first = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[first], best_ids[first]
                if len(best) == k:
                    kth = max(kth, float(best[-1]))
        least[q] = kth
        for i, score in zip(best_ids.tolist(), best.tolist(), strict=True):
            yield q, i, int(score)


def build_shards(vectors: DataFrame, shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """One row per shard with its tree, from (id long, vector array<long>) without nulls."""

    def pack(ids: list[np.ndarray], rows: list[np.ndarray]) -> pd.DataFrame:
        matrix = _as_matrix(rows, max(map(len, rows)))
        order, nodes, low, high = build_tree(matrix, leaf_rows)
        parts = (np.concatenate(ids)[order], matrix[order], nodes, low, high)
        return pd.DataFrame({"width": [matrix.shape[1]], **{n: [x.astype("<i8").tobytes()] for n, x in zip(("ids", "vectors", "nodes", "low", "high"), parts, strict=True)}})

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rows = [], []
        for frame in frames:
            for a in range(0, len(frame), shard_rows):
                ids.append(frame["id"].to_numpy()[a : a + shard_rows])
                rows += frame["vector"].tolist()[a : a + shard_rows]
                if len(rows) >= shard_rows:
                    yield pack(ids, rows)
                    ids, rows = [], []
        if rows:
            yield pack(ids, rows)

    return vectors.mapInPandas(build, "width int, ids binary, vectors binary, nodes binary, low binary, high binary")


def search_shards(shards: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> DataFrame:
    """Each shard's candidates for one block of queries: query_id, id, score."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kth = least.copy()
        for frame in frames:
            for row in frame.itertuples():
                read = lambda raw, width: np.frombuffer(raw, "<i8").reshape(-1, width)
                width = row.width
                own = np.zeros((len(queries), width), np.int64)
                own[:, : queries.shape[1]] = queries[:, :width]
                n = len(row.ids) // 8
                boxes = [np.frombuffer(x, "<i8").reshape(len(row.nodes) // 24, width) for x in (row.low, row.high)]
                found = list(_search(read(row.ids, 1)[:, 0], np.frombuffer(row.vectors, "<i8").reshape(n, width), read(row.nodes, 3), *boxes, query_ids, own, k, kth))
                q, ids, scores = (np.array(x, np.int64) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
                yield pd.DataFrame({"query_id": query_ids[q], "id": ids, "score": scores})

    return shards.mapInPandas(search, "query_id long, id long, score long")


def top_k_inner_product(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows with the highest inner product for every query row: query_id, rank, id, score.

    `vectors` has id and vector; `is_query` is a condition on id. Components
    count as floor(scale * x). Ties go to the smaller id. Rows with a null id or
    vector, or with a null or non-finite component, take no part; where lengths
    differ, missing components count as zero. A query's own id is no candidate.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where("id is not null and vector is not null").where(~bad)
    whole = whole.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    shards = checkpointed(build_shards(whole))
    queries = checkpointed(whole.where(is_query).dropDuplicates(["id"]))
    found, after = None, None
    while True:
        block = (queries if after is None else queries.where(F.col("id") > after)).orderBy("id").limit(QUERY_BLOCK).collect()
        if not block and found is not None:
            break
        ids = np.array([r["id"] for r in block], np.int64)
        matrix = _as_matrix([np.array(r["vector"], np.int64) for r in block], max([1, *(len(r["vector"]) for r in block)]))
        least = np.full(len(block), -np.inf)
        near = search_shards(shards.limit(1), ids, matrix, k, least).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
        place = {q: i for i, q in enumerate(ids.tolist())}
        for r in near.where(F.col("n") >= k).collect():
            least[place[r["query_id"]]] = r["score"]
        part = search_shards(shards, ids, matrix, k, least)
        found = part if found is None else found.unionByName(part)
        if len(block) < QUERY_BLOCK:
            break
        after = int(ids[-1])
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "id", "score"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "b")).select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("b.id").alias("id"), F.col("b.score").alias("score"))
