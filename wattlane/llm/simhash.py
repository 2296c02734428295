"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most r bits (r even) share a number that differs from either in at most r / 2 bits.
So every fingerprint stands for all its variants within half the radius, and fingerprints that meet on a variant are
linked. Fingerprints that share one variant are all within the radius of each other, so linking them in a chain is
enough and a group of copies never expands into all its pairs.

A variant's bucket holds one parity for each group of its bits. Which groups the flipped bits belong to therefore tells
which variants of a fingerprint fall into which bucket. With two flips at most two parities change, so the shuffle carries
a fingerprint to few buckets (22 of 64, 154 of 131,072) and the receiving task makes the variants of its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.components import connected_components

SEED = 42
#: A task holds at most about so many variants at once.
VARIANTS_PER_BUCKET = 1 << 23
#: The fingerprints of one group of near copies are named in so many parts.
PARTS_PER_GROUP = 32


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash of a text's lower-case word shingles, repeats included; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    pieces = [joined[a:b] for a, b in zip(starts, ends[size - 1 :].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(pieces))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(pieces), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", shingle: int = 4) -> DataFrame:
    """One row per input row: ``key`` and ``fingerprint`` (as a signed long). A null text has no words."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0 for t in batch.column("text")),
                np.uint64, batch.num_rows,
            )
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    chosen = documents.select(F.col(key).alias("key"), "text")
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(make, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def _code(values: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of each value: bit j is the parity of every ``bits``-th bit of the value, from bit j on."""
    found = np.zeros(len(values), np.int64)
    for j in range(bits):
        mask = np.uint64(sum(1 << k for k in range(j, 64, bits)))
        found |= (np.bitwise_count(values & mask) & 1).astype(np.int64) << j
    return found


def _flips(radius: int) -> np.ndarray:
    """Every mask with at most ``radius`` set bits."""
    return np.array([sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)], np.uint64)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """The links that join something new; the others add nothing to the components."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in np.unique(np.stack([a, b], 1), axis=0).tolist():
        if (p := root(x)) != (q := root(y)):
            parent[p] = q
            kept.append((x, y))
    return kept


def link_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` (even) differing bits.

    Links are complete for components: any two fingerprints within the distance are joined, directly or by a chain of
    links that are within the distance themselves.
    """
    if max_distance % 2 or not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be even and at most 8")
    prints = prints.select(F.col("fingerprint").alias("fp")).distinct().checkpoint()
    flips = _flips(max_distance // 2)
    bits = max(6, int(np.ceil(np.log2(max(prints.count(), 1) * len(flips) / VARIANTS_PER_BUCKET))))
    codes = _code(flips, bits)
    order = np.argsort(codes, kind="stable")
    present, first = np.unique(codes[order], return_index=True)
    by_code = dict(zip(present.tolist(), np.split(flips[order], first[1:])))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fp").to_numpy(zero_copy_only=False)
            buckets = _code(own.view(np.uint64), bits)[:, None] ^ present[None, :]
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.ravel()), pa.array(np.repeat(own, len(present)))], ["bucket", "fp"]
            )

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        own = table.column("fp").to_numpy().view(np.uint64)
        needed = _code(own, bits) ^ key[0].as_py()
        variants, owners = [], []
        for code in np.unique(needed):
            mine, masks = own[needed == code], by_code[int(code)]
            variants.append((mine[:, None] ^ masks[None, :]).ravel())
            owners.append((mine, len(masks)))
        variants = np.concatenate(variants)
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        links: list[tuple[int, int]] = []
        if len(shared):
            at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
            met = np.flatnonzero(shared[at] == variants)
            own = np.concatenate([np.repeat(mine, count) for mine, count in owners])[met]
            order = np.argsort(variants[met], kind="stable")
            own, variants = own[order], variants[met][order]
            close = (variants[1:] == variants[:-1]) & (np.bitwise_count(own[1:] ^ own[:-1]) <= max_distance)
            links = _forest(own[1:][close].view(np.int64), own[:-1][close].view(np.int64))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return prints.mapInArrow(deal, "bucket long, fp long").groupBy("bucket").applyInArrow(meet, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked: ``key`` (a number), ``fingerprint`` and ``component``.

    ``component`` is the smallest key in the group, the document's own if it has no near copy. Documents without words
    share the fingerprint zero and are linked like any others. One row per input row; other columns are ignored.
    """
    prints = fingerprints(documents, key, shingle).checkpoint()
    roots = connected_components(link_fingerprints(prints, max_distance))
    smallest = prints.groupBy("fingerprint").agg(F.min(key).alias("low"))
    rooted = smallest.join(roots, smallest.fingerprint == roots.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("root"), F.col("node").isNotNull().alias("linked"),
        F.pmod("fingerprint", F.lit(PARTS_PER_GROUP)).cast("int").alias("part"),
    )
    groups = rooted.where("linked").groupBy("root").agg(F.min("low").alias("component"))
    groups = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS_PER_GROUP - 1))))
    named = rooted.join(groups, ["root", "part"], "left").select("fingerprint", F.coalesce("component", "low").alias("component"))
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without those that have a near copy of smaller ``doc_id``; columns stay as they are.

    Rows that repeat a ``doc_id`` are one document: they stay or go together. Rows without ``doc_id`` stay.
    """
    copies = near_duplicates(documents, "doc_id", shingle, max_distance).where("doc_id > component")
    return documents.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
