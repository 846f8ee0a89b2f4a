"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents by n-grams are a sparse matrix; its product with its own transpose has
the overlap of every two documents. Bounds keep that product small without
losing a link. Two sets of sizes a <= b can only link at threshold t if they
share t * b n-grams, so of a linked document's n-grams at most a share 1 - t
occur nowhere else.

1. Documents with equal sets form one class. All that follows is about classes.
2. Of a fixed fraction of all n-grams, those of a single class are counted. A class
   with more of them than its bound allows has no links.
3. For what is left, n-grams are ordered from rare to common. Linked sets share
   one of the first (1 - t) * size + 1. Classes that share such an n-gram go to
   the same block. Blocks hold all that is connected in this way, as long as that is
   little; as a corpus grows, ever more of it is, and then each n-gram's classes have their own.
4. In each block the product is computed in tiles, and overlaps are compared with
   the sizes. A tile returns links that keep its connected classes connected, not
   all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.flat import BYTE_VALUES, MIX, checkpointed, lower_bytes, own_columns, running_sum, runs, slices, span_hash, utf8
from claimlens.operators.graph import connected_components

#: One in so many n-grams is counted in the whole corpus first.
COUNTED = 4
#: Documents in a tile of the product.
TILE = 1024
#: N-grams multiplied at a time.
COLUMNS = 4096
#: N-grams that so many documents of a tile hold, or fewer, aren't multiplied.
FEW_HOLDERS = 16

_WORD = np.ones(256, bool)
_WORD[[0x20, *range(9, 14)]] = False
_FACTORS = np.random.default_rng(5).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every row's word n-grams, sorted within the row, and len + 1 offsets.

    A row with fewer words has one: all of them.
    """
    data, offsets = utf8(column)
    starts, ends = runs(_WORD[data], offsets)
    words = span_hash(running_sum(BYTE_VALUES[lower_bytes(data)]), starts, ends)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    grams = np.zeros(len(words), np.uint64)
    inside = np.arange(len(words)) + n <= bounds[row + 1] if len(words) else np.zeros(0, bool)
    for k in range(n):
        grams[: len(words) - k] += words[k:] * _FACTORS[k]
    short = (counts > 0) & (counts < n)
    for i in np.flatnonzero(short):
        own = slice(bounds[i], bounds[i + 1])
        grams[bounds[i]] = (words[own] * _FACTORS[: counts[i]]).sum(dtype=np.uint64) + np.uint64(counts[i])
        inside[bounds[i]] = True
    grams, row = grams[inside], row[inside]
    grams ^= grams >> np.uint64(32)
    grams *= MIX
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[new], row[new]
    return grams, np.searchsorted(row, np.arange(len(counts) + 1))


def _signatures(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for an empty one."""
    sums = running_sum(grams ^ (grams >> np.uint64(29)))
    return np.where(np.diff(offsets) > 0, span_hash(sums, offsets[:-1], offsets[1:]), 0).astype(np.uint64)


def _each_slice(docs: DataFrame, make, schema: str) -> DataFrame:
    """Applies make(part, grams, offsets) to slices of (doc_id, text, ...)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                yield make(batch.slice(a, b - a))

    return docs.mapInArrow(run, schema)


def connected_in_tile(sizes: np.ndarray, row: np.ndarray, gram: np.ndarray, percent: int) -> np.ndarray:
    """For each document the first one that it is connected with; row and gram are the incidences."""
    n = len(sizes)
    _, column = np.unique(gram, return_inverse=True)
    # rows that share a doc_id may list an n-gram more than once
    column, row = np.divmod(np.unique(column * n + row), n)
    holders = np.bincount(column)
    overlap = np.zeros((n, n), np.float32)
    few = holders[column] <= FEW_HOLDERS
    # most n-grams of a large group are in few of its documents, whose pairs are counted one by one
    some, own = row[few], column[few]
    for k in range(1, FEW_HOLDERS):
        pair = np.flatnonzero(own[k:] == own[:-k])
        np.add.at(overlap, (some[pair], some[pair + k]), np.float32(1))
    overlap += overlap.T
    # the common ones are multiplied as a matrix, without gaps between their numbers
    row, column = row[~few], (np.cumsum(holders > FEW_HOLDERS) - 1)[column[~few]]
    for c in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [c, c + COLUMNS])
        part = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - c)), np.float32)
        part[row[a:b], column[a:b] - c] = 1
        overlap += part @ part.T
    overlap = overlap.astype(np.float64)
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        new = np.where(linked, label[None, :], n).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links_in_blocks(incidences: DataFrame, percent: int) -> DataFrame:
    """a, b: links from (block, id, size, grams)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(rows: pd.DataFrame) -> pd.DataFrame:
            ids, sizes = rows["id"].to_numpy(), rows["size"].to_numpy().astype(np.float64)
            order = np.argsort(ids)
            ids, sizes, grams = ids[order], sizes[order], [rows["grams"].iloc[i] for i in order]
            row = np.repeat(np.arange(len(ids)), [len(g) for g in grams])
            label = connected_in_tile(sizes, row, np.concatenate(grams), percent)
            own = label != np.arange(len(ids))
            return pd.DataFrame({"a": ids[own], "b": ids[label[own]]})

        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame])
            key = held["block"].to_numpy()
            last = np.searchsorted(key, key[-1])  # sorted by block; the last one may go on
            done, held = held.iloc[:last], held.iloc[last:]
            for _, rows in done.groupby("block", sort=False):
                yield solve(rows)
        if held is not None and len(held):
            yield solve(held)

    # few rows can be much work, so their tasks aren't put together by size
    tasks = int(incidences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return incidences.repartition(tasks, "block").sortWithinPartitions("block").mapInPandas(run, "a long, b long")


def jaccard_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links of `percent` or more reach.

    Words are runs of anything but white space, A-Z in lower case. A document
    without words has no n-grams and no links, like a null text. Rows without a
    doc_id are left out; rows that share one count as one document each, with
    one component.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, offsets = ngram_sets(part.column(1), n)
        return pa.record_batch([part.column(0), pa.array(np.diff(offsets)), pa.array(_signatures(grams, offsets).view(np.int64))], names=["doc_id", "size", "set"])

    def counted(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, offsets = ngram_sets(part.column(1), n)
        own = np.repeat(_signatures(grams, offsets), np.diff(offsets))
        some = grams % np.uint64(COUNTED) == 0
        # shorter hashes do: two n-grams that look alike only let a class stay for the next step
        return pa.record_batch([pa.array((grams[some] >> np.uint64(16)).view(np.int64)), pa.array(own[some].view(np.int64))], names=["gram", "set"])

    sets = checkpointed(_each_slice(texts, describe, "doc_id long, size long, set long"))
    classes = sets.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("id"), F.first("size").alias("size"))
    # of a set's n-grams, at most this many may be missing from a set that it links with
    spare = F.col("size") - F.ceil(F.col("size") * percent / 100)
    single = _each_slice(texts, counted, "gram long, set long").groupBy("gram").agg(F.min("set").alias("set"), F.max("set").alias("other")).where("set = other")
    alone = single.groupBy("set").agg(F.count("*").alias("alone"))
    left = checkpointed(classes.join(alone, "set", "left").where(F.coalesce("alone", F.lit(0)) <= spare).select("id", "size"))

    def listed(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, offsets = ngram_sets(part.column(1), n)
        arrays = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(grams.view(np.int64)))
        return pa.record_batch([part.column(0), part.column(2), arrays], names=["id", "size", "grams"])

    kept = texts.join(left.withColumnRenamed("id", "doc_id"), "doc_id")
    kept = checkpointed(_each_slice(kept.select("doc_id", "text", "size"), listed, "id long, size long, grams array<long>"))
    each = kept.select("id", "size", F.explode("grams").alias("gram"))
    spread = each.groupBy("gram").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    shared = each.join(spread, "gram").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "gram", "first"))).alias("shared"))
    # n-grams of a single document come first in the order, and use up part of what may be missing
    rare = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.size("shared"))
    shared = checkpointed(shared.where(rare > 0).withColumn("rare", F.slice("shared", 1, rare.cast("int"))).select("id", "size", F.col("shared.gram").alias("grams"), F.array_distinct("rare.first").alias("firsts")))
    blocks = connected_components(shared.select(F.col("id").alias("a"), F.explode("firsts").alias("b"))).withColumnRenamed("node", "id")
    placed = shared.join(blocks, "id")

    # Most classes of a block beyond one tile share n-grams with few of the others. They go by
    # the first class that has such an n-gram, unless that makes more copies than pairs of tiles do.
    kinds = placed.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"), F.avg(F.size("firsts")).alias("copies"))
    groups = F.when(F.col("copies") < F.col("tiles"), F.col("firsts")).otherwise(F.array("component"))
    placed = placed.join(kinds, "component").select("id", "size", "grams", F.explode(groups).alias("component"))

    # blocks of more than one tile: every pair of tiles is a block of its own
    tiles = placed.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = placed.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    other = F.explode(F.when(F.col("tiles") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    placed = placed.withColumn("other", other)
    placed = placed.withColumn("block", F.xxhash64("component", F.least("tile", "other"), F.greatest("tile", "other")))
    links = _links_in_blocks(placed.select("block", "id", "size", "grams"), percent)
    found = connected_components(links).withColumnRenamed("node", "id")
    named = classes.join(found, "id", "left").select("set", F.coalesce("component", "id").alias("component_id"))
    return sets.join(named, "set", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents that are the first of their component, as they are; those without a doc_id stay.

    Of rows with the same doc_id and text, one stays. Rows that share a doc_id but
    not the text go only if all of them are copies of others.
    """
    ids = jaccard_components(docs, n, percent).groupBy("doc_id").agg(F.max("component_id").alias("component_id"), F.count("*").alias("n_rows"))
    ids = checkpointed(ids.where("component_id < doc_id or n_rows > 1"))
    repeated = ids.where("component_id = doc_id").select("doc_id")
    kept = docs.join(ids.select("doc_id"), "doc_id", "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*own_columns(docs))
