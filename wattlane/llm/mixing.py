"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. Its documents are all taken as often as the whole part of target / size,
and the fractional part becomes every document's inclusion probability. The cube method turns the probabilities into
yes or no while two totals of the source stay fixed, the words taken and the documents taken: it picks three documents
that are still open and moves their probabilities along the direction in which neither total changes, until one of them
reaches 0 or 1. Blocks of documents do this side by side. Each leaves at most two open documents, which meet in the next
pass; the last two of a source are decided by chance.
"""

from __future__ import annotations

import random
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.words import find_words, text_blocks

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_DOCUMENTS = 1000


class Source(NamedTuple):
    number: int
    source: str | None
    size: int
    documents: int
    target: float


def word_counts(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per input row ``key``, ``source`` and ``size``, the number of words in the text (none in a null text)."""

    def count(batches):
        for batch in batches:
            sizes = [
                size for block in text_blocks(batch.column("text"))
                for size in pd.Series(find_words(block).rows).value_counts().reindex(range(block.stop - block.first), fill_value=0)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("source"), pa.array(sizes, pa.int64())], ["key", "source", "size"]
            )

    chosen = documents.select(F.col(key).alias("key"), "source", "text")
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(count, f"key {kind}, source string, size long").withColumnRenamed("key", key)


def set_targets(totals: list[tuple[str | None, int, int]], weights: tuple[float, ...] = WEIGHTS,
                most: float = MOST_COPIES) -> list[Source]:
    """Share all words among the sources by weight.

    ``totals`` lists source, words and documents. Sources take the weights in order of code points, null last,
    repeating them. No target exceeds ``most`` times the source's words; the excess goes to the others by weight.
    """
    ordered = sorted(totals, key=lambda t: (t[0] is None, t[0] or ""))
    weight = [weights[k % len(weights)] for k in range(len(ordered))]
    targets = [0.0] * len(ordered)
    left, rest = set(range(len(ordered))), float(sum(t[1] for t in ordered))
    while left:
        share = rest / sum(weight[k] for k in left)
        full = {k for k in left if share * weight[k] > most * ordered[k][1]}
        for k in full or left:
            targets[k] = float(most * ordered[k][1]) if full else share * weight[k]
        if not full:
            break
        rest -= sum(targets[k] for k in full)
        left -= full
    return [Source(k, *ordered[k], targets[k]) for k in range(len(ordered))]


def balance(sizes: list[int], shares: list[float], chance: random.Random, finish: bool) -> list[float]:
    """Move fractional shares to 0 or 1, keeping the sum of shares and of share times size.

    At most two stay fractional; with ``finish``, these are decided by chance, keeping the sum of shares if possible.
    """
    shares = list(shares)
    open_: list[int] = []

    def move(chosen: list[int], direction: list[float]) -> None:
        ahead = min((1 - shares[k] if d > 0 else shares[k]) / abs(d) for k, d in zip(chosen, direction) if d)
        back = min((shares[k] if d > 0 else 1 - shares[k]) / abs(d) for k, d in zip(chosen, direction) if d)
        step = ahead if chance.random() * (ahead + back) < back else -back
        for k, d in zip(chosen, direction):
            moved = shares[k] + step * d
            shares[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_[:] = [k for k in chosen if 0 < shares[k] < 1]

    for k, share in enumerate(shares):
        if 0 < share < 1:
            open_.append(k)
        if len(open_) == 3:
            a, b, c = (sizes[j] for j in open_)
            move(open_[:], [b - c, c - a, a - b] if not a == b == c else [1, -1, 0])
    if finish:
        if len(open_) == 2:
            move(open_[:], [1, -1])
        if open_:
            shares[open_[0]] = float(chance.random() < shares[open_[0]])
    return shares


def mix_sources(documents: DataFrame, key: str = "doc_id", weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """Decide how often each document goes into the mix: one row per input row.

    Columns are ``key``, ``size``, ``source_size``, ``target`` (of the source) and ``copies`` (0 to 3). Equal input
    gives equal results, in whatever order rows arrive. Documents without words may be taken but add nothing. The
    sources are named data sets, so their totals, one row each, are listed on the driver.
    """
    sized = word_counts(documents, key).withColumnRenamed(key, "key").checkpoint()
    spark = documents.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources = set_targets([tuple(row) for row in totals], weights)
    table = spark.createDataFrame(
        [(s.number, s.source, s.size, s.target, s.target / max(s.size, 1)) for s in sources],
        "number int, name string, source_size long, target double, rate double",
    )
    units = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).select(
        "key", "size", "number", "source_size", "target", F.floor("rate").cast("int").alias("copies"),
        (F.col("rate") - F.floor("rate")).alias("share"),
    )
    done = None
    counts = {s.number: s.documents for s in sources}
    while counts:
        blocks = {number: -(-n // BLOCK_DOCUMENTS) for number, n in counts.items()}
        last = max(blocks.values()) == 1
        count = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("number")]

        def settle(group: pd.DataFrame) -> pd.DataFrame:
            # Long documents first: those that stay open until the end are short and hardly matter.
            group = group.sort_values(["size", "order", "key"], ascending=[False, True, True], ignore_index=True)
            chance = random.Random(f"{seed} {group.number[0]} {group.block[0]}")
            group["share"] = balance(group["size"].tolist(), group.share.tolist(), chance, last)
            return group.drop(columns=["order", "block"])

        units = units.withColumn("order", F.xxhash64("key", "size", F.lit(seed)))
        units = units.withColumn("block", F.pmod(F.col("order"), count).cast("int"))
        schema = units.drop("order", "block").schema
        units = units.groupBy("number", "block").applyInPandas(settle, schema).checkpoint()
        whole = units.where("share in (0, 1)")
        done = whole if done is None else done.union(whole)
        units = units.where("share not in (0, 1)")
        counts = {row.number: row["count"] for row in units.groupBy("number").count().collect()}
    if done is None:
        done = units
    return done.select(F.col("key").alias(key), "size", "source_size", "target",
                       (F.col("copies") + F.col("share")).cast("int").alias("copies"))


def take_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """The mixed documents with their columns: each one repeated as often as the mix takes it.

    Rows that repeat a ``doc_id`` share the largest count decided for one of them.
    """
    copies = mix_sources(documents, "doc_id", weights, seed).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = copies.where("copies > 0").select(F.col("doc_id").alias("_taken"), F.sequence(F.lit(1), "copies").alias("_copies"))
    joined = documents.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken")))
    return joined.withColumn("_copy", F.explode("_copies")).select(documents.columns)
