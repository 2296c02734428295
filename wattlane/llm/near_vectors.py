"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere; a vector falls into it if it points closely enough that way. Two vectors with a
high cosine share some of their filters with near certainty, others hardly ever, so only vectors that share a filter are
compared. Directions are product codes: one of ``CODES`` random directions for either half of the dimensions. That gives
CODES x CODES filters, of which the matching ones can be listed from 2 x ``CODES`` products, without trying them all.
All vectors are first turned by one fixed random rotation, which changes no cosine but spreads the length of any vector
evenly over both halves, also where its dimensions are sorted by variance or mostly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.components import connected_components

CODES = 4096
#: Shorter vectors are turned into a space of so many dimensions.
LEAST_DIMENSION = 32
#: Each vector's threshold is set so that it exceeds this many filters; none ends up with too few to meet its neighbours.
FILTERS_PER_VECTOR = 64
#: Vectors of one filter are compared in blocks of at most about so many.
BLOCK_VECTORS = 512


@lru_cache(maxsize=8)
def _codes(dimension: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rotation and the directions for both halves of the turned dimensions."""
    size = max(dimension, LEAST_DIMENSION)
    chance = np.random.default_rng(dimension)
    rotation = np.linalg.qr(chance.standard_normal((size, size)))[0][:dimension]
    codes = [chance.standard_normal((part, CODES)) for part in (size - size // 2, size // 2)]
    return rotation, [half / np.linalg.norm(half, axis=0) for half in codes]


def matching_filters(vector: np.ndarray) -> np.ndarray:
    """The numbers of the filters that a unit vector falls into, in ascending order."""
    rotation, codes = _codes(len(vector))
    products = [half @ code for half, code in zip(np.split(vector @ rotation, [len(codes[0])]), codes)]
    # A filter among the first n has both of its directions among the first n of their half.
    one, two = (np.argpartition(-p, FILTERS_PER_VECTOR)[:FILTERS_PER_VECTOR] for p in products)
    sums = (products[0][one][:, None] + products[1][two]).ravel()
    best = np.argpartition(-sums, FILTERS_PER_VECTOR)[:FILTERS_PER_VECTOR]
    return np.sort(one[best // len(two)] * CODES + two[best % len(two)]).astype(np.int32)


def _unit_vectors(column: pa.Array) -> list[np.ndarray]:
    """Each embedding scaled to length one in double precision."""
    vectors = [np.asarray(v.values.to_numpy(zero_copy_only=False), float) for v in column]
    scaled = [v / np.abs(v).max() for v in vectors]
    return [v / np.sqrt(v @ v) for v in scaled]


def _compare(bucket: int, own: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in the bucket that are linked and share no filter of a smaller number."""
    vectors = np.stack(_unit_vectors(own.column("embedding").combine_chunks()))
    sides = own.column("side").to_numpy()
    split = sides.min() < sides.max()
    left = np.flatnonzero(sides == sides.min())
    right = np.flatnonzero(sides == sides.max())
    close = vectors[left] @ vectors[right].T >= least
    a, b = np.nonzero(close if split else np.triu(close, 1))
    if len(a):
        lists = [f[f < bucket] for f in (np.asarray(x.values) for x in own.column("filters").combine_chunks())]
        lower, place = np.unique(np.concatenate(lists), return_inverse=True)
        member = np.zeros((len(own), len(lower) + 1), np.float32)
        member[np.repeat(np.arange(len(own)), [len(f) for f in lists]), place] = 1
        fresh = (member[left] @ member[right].T)[a, b] == 0
        a, b = a[fresh], b[fresh]
    return left[a], right[b]


def _spanning(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows the smallest row that the pairs connect it with."""
    lowest = np.arange(count)
    while len(a):
        before = lowest.copy()
        np.minimum.at(lowest, a, lowest[b])
        np.minimum.at(lowest, b, lowest[a])
        lowest = lowest[lowest]
        if (before == lowest).all():
            break
    return lowest


def near_vectors(vectors: DataFrame, key: str = "vec_id", group: str = "label", min_cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal, non-null ``group`` whose cosine is at least ``min_cosine``.

    One row per input row: ``key``, ``n_links`` (vectors linked directly), ``component`` (the smallest key that links
    reach, the own one included). Vectors that are null, empty or zero, or hold a null or non-finite number, link with
    nothing, as do vectors of different length. Every reported link is verified in double precision; a link is missed
    only if no filter holds both vectors, which is rare. Equal vectors are compared once for all of them.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(group).alias("part"), "embedding")
    usable = F.col("part").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    same = (
        rows.where(usable).groupBy("part", "embedding").agg(F.min("key").alias("first"), F.count("*").alias("copies")).checkpoint()
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filters = [matching_filters(v) for v in _unit_vectors(batch.column("embedding"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(filters, pa.list_(pa.int32()))], [*batch.schema.names, "filters"]
            )

    kind = vectors.schema["embedding"].dataType.simpleString()
    part = vectors.schema[group].dataType.simpleString()
    decoded = same.mapInArrow(
        decode, f"part {part}, embedding {kind}, first long, copies long, filters array<int>"
    ).checkpoint()
    member = decoded.select("part", F.size("embedding").alias("dimension"), "first", F.explode("filters").alias("filter"))
    bucket = ["part", "dimension", "filter"]
    full = member.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    # A filter with many vectors is cut into blocks, and each pair of blocks is compared on its own.
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")
    side = F.pmod(F.xxhash64("first"), blocks).cast("int")
    dealt = member.join(full, bucket).select(
        *bucket, "first", side.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    ).withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
    dealt = dealt.drop("other").join(decoded.select("first", "embedding", "copies", "filters"), "first")

    def compare(name: tuple, own: pa.Table) -> pa.Table:
        a, b = _compare(name[2].as_py(), own, min_cosine)
        first, copies = own.column("first").to_numpy(), own.column("copies").to_numpy()
        links = np.bincount(a, copies[b], len(own)) + np.bincount(b, copies[a], len(own))
        at = np.flatnonzero(links)
        return pa.table({"node": first[at], "links": links[at].astype(np.int64), "near": first[_spanning(a, b, len(own))[at]]})

    found = dealt.groupBy(*bucket, "low", "high").applyInArrow(compare, "node long, links long, near long").checkpoint()
    roots = connected_components(found.select("node", "near"))
    linked = (
        same.join(found.groupBy("node").agg(F.sum("links").alias("links")), F.col("first") == F.col("node"), "left").drop("node")
        .join(roots, F.col("first") == F.col("node"), "left")
        .select("part", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component"))
    )
    alone = rows.where(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").cast("long").alias("component"))
    return (
        rows.where(usable).join(linked, ["part", "embedding"]).select("key", "n_links", "component").union(alone)
        .withColumnRenamed("key", key)
    )
