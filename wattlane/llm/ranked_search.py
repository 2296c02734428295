"""Ranked search: the best documents for each test item, by grouping documents on the terms that they match.

Each task keeps a bitmap per term over a block of documents. For one item, the bitmaps of its terms give every document a
presence mask. Documents of equal mask form a group, and the best score that a group could reach follows from its mask:
every term at the highest value that it has in the block. Groups are scored from the highest such bound down, until no
bound reaches the worst of the best scores found so far, which stand from block to block. The result is exact.

A term's share of a score is its weight times a whole number that grows with its occurrences and falls with the length
of the document; all but the weight's logarithm is integer arithmetic, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlane.llm.words import LOWER, TERM_BYTE, find_words, mix, span_hashes, text_blocks

SCALE = 1_000_000_000
#: Terms of the items that one pass over the documents serves; more items take further passes.
TERMS_AT_ONCE = 1 << 16
BLOCK_BYTES = 1 << 23
#: The best rows of an item are first chosen within so many shares.
SHARES = 64


class Queries(NamedTuple):
    """``names`` of the items, the distinct ``terms`` of all of them (sorted hashes), and each item's places in these."""

    names: list
    terms: np.ndarray
    items: list[np.ndarray]


class Postings(NamedTuple):
    """Where the terms of the queries occur in a block: term and text numbers (sorted) with counts; all words per text."""

    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray
    words: np.ndarray


def _terms(texts: pa.Array) -> Iterator[tuple]:
    """Per block of texts: the block, the text number and the hash of every lower-case term."""
    for block in text_blocks(texts, BLOCK_BYTES):
        data = LOWER[block.data]
        words = find_words(block, TERM_BYTE)
        yield block, words.rows, span_hashes(data, words.starts, words.ends)


def _postings(texts: int, rows: np.ndarray, hashes: np.ndarray, terms: np.ndarray) -> Postings:
    """Count the queries' terms in each of a block's texts."""
    at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    known = np.flatnonzero(terms[at] == hashes) if len(terms) else np.empty(0, np.int64)
    cells, counts = np.unique(at[known] * texts + rows[known], return_counts=True)
    return Postings(cells // texts, cells % texts, counts, np.bincount(rows, minlength=texts))


def _query_blocks(items: DataFrame, key: str) -> Iterator[Queries]:
    """The items with their distinct terms, a bounded number of terms at a time."""
    names, found, held = [], [], 0

    def gathered() -> Queries:
        terms = np.unique(np.concatenate([np.empty(0, np.uint64), *found]))
        return Queries(names, terms, [np.searchsorted(terms, own) for own in found])

    for row in items.select(F.col(key).alias("key"), "text").where("text IS NOT NULL").toLocalIterator():
        own = np.unique(np.concatenate([np.empty(0, np.uint64), *(hashes for _, _, hashes in _terms(pa.array([row.text])))]))
        if names and held + len(own) > TERMS_AT_ONCE:
            yield gathered()
            names, found, held = [], [], 0
        if len(own):
            names.append(row.key)
            found.append(own)
            held += len(own)
    if names:
        yield gathered()


def term_statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of texts with a term, number of terms in all texts, and in how many texts each of ``terms`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for block, rows, hashes in _terms(batch.column("text")):
                found = _postings(block.stop - block.first, rows, hashes, terms)
                sums[:-2] += np.bincount(found.terms, minlength=len(terms))
                sums[-2:] += np.count_nonzero(found.words), len(rows)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["place", "n"])

    sums = np.zeros(len(terms) + 2, np.int64)
    for row in documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        sums[row.place] = row.n
    return int(sums[-2]), int(sums[-1]), sums[:-2]


class _Best:
    """The highest-scoring documents of one item so far; equal scores by ascending key, rows without key last."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.scores, self.keys, self.unnamed = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, keys: np.ndarray, unnamed: np.ndarray) -> None:
        scores, keys, unnamed = (np.concatenate(p) for p in ((self.scores, scores), (self.keys, keys), (self.unnamed, unnamed)))
        order = np.lexsort((keys, unnamed, -scores))[: self.size]
        self.scores, self.keys, self.unnamed = scores[order], keys[order], unnamed[order]


def _groups(present: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Presence masks of the item's terms, one row for each distinct mask, and the mask number of every text."""
    bits = np.unpackbits(present[own], axis=1, bitorder="little")
    packed = np.packbits(np.pad(bits, ((0, -len(own) % 64), (0, 0))), axis=0, bitorder="little")
    packed = np.ascontiguousarray(packed.T).view(np.uint64)
    mark = packed[:, 0]
    for column in packed.T[1:]:
        mark = mix(mark * np.uint64(3) + column)
    _, first, group = np.unique(mark, return_index=True, return_inverse=True)
    return bits.T[first].astype(bool), group


def _rank_block(found: Postings, keys: np.ndarray, unnamed: np.ndarray, queries: Queries, weights: np.ndarray,
                norms: np.ndarray, best: list[_Best]) -> None:
    """Add a block's documents to the best ones of each item."""
    texts = len(norms)
    values = weights[found.terms] * (SCALE * found.counts // (1000 * found.counts + 20 * norms[found.texts]))
    cells = found.terms * texts + found.texts
    highest = np.zeros(len(queries.terms), np.int64)
    np.maximum.at(highest, found.terms, values)
    present = np.zeros((len(queries.terms), -(-texts // 8)), np.uint8)
    np.bitwise_or.at(present, (found.terms, found.texts // 8), (1 << (found.texts % 8)).astype(np.uint8))
    for own, top in zip(queries.items, best):
        own = own[highest[own] > 0]
        if highest[own].sum() < top.least:
            continue
        masks, group = _groups(present, own)
        bounds = masks @ highest[own]
        members, order = np.argsort(group[: texts], kind="stable"), np.argsort(-bounds, kind="stable")
        sizes = np.bincount(group[:texts], minlength=len(bounds))
        begins, done = np.cumsum(sizes) - sizes, 0
        while done < len(order) and bounds[order[done]] >= top.least:
            # As many groups as hold about the wanted number of documents, so the least score rises soon.
            stop = done + 1 + int(np.searchsorted(np.cumsum(sizes[order[done:]]), top.size))
            chosen = [g for g in order[done:stop].tolist() if bounds[g] >= top.least]
            rows = np.concatenate([members[begins[g] : begins[g] + sizes[g]] for g in chosen])
            wanted = (own * texts)[:, None] + rows
            at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
            scores = np.where(cells[at] == wanted, values[at], 0).sum(0)
            good = scores >= top.least
            top.add(scores[good], keys[rows[good]], unnamed[rows[good]])
            done = stop


def search(documents: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", best: int = 50) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: ``item_key``, ``rank`` (from 1), ``key`` and ``score``.

    All documents compete with their whole texts; documents that share no term with an item never appear. Equal scores
    are ordered by ascending ``key`` (a number), rows without key last. A null text has no terms, in documents and items
    alike. Repeated documents are ranked one after another; items of equal key count as one, by their joint terms.
    Other columns are ignored.
    """
    joint = items.groupBy(F.col(item_key)).agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    kind = items.schema[item_key].dataType.simpleString()
    schema = "place int, key long, score long"
    chosen, parts = documents.select(F.col(key).cast("long").alias("key"), "text"), []
    for queries in _query_blocks(joint, item_key):
        texts, words, holding = term_statistics(chosen, queries.terms)
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

        def rank(batches: Iterator[pa.RecordBatch], queries=queries, texts=texts, words=words, weights=weights) -> Iterator[pa.RecordBatch]:
            tops = [_Best(best) for _ in queries.items]
            for batch in batches:
                for block, rows, hashes in _terms(batch.column("text")):
                    own = batch.column("key")[block.first : block.stop]
                    found = _postings(block.stop - block.first, rows, hashes, queries.terms)
                    if len(found.terms):
                        norms = 50 + 50 * found.words * texts // words
                        unnamed = np.asarray(own.is_null())
                        _rank_block(found, np.asarray(own.fill_null(0)), unnamed, queries, weights, norms, tops)
            places = np.repeat(np.arange(len(tops), dtype=np.int32), [len(top.keys) for top in tops])
            keys, unnamed, scores = (np.concatenate([getattr(top, part) for top in tops]) for part in ("keys", "unnamed", "scores"))
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(keys, mask=unnamed), pa.array(scores)], ["place", "key", "score"])

        names = documents.sparkSession.createDataFrame(list(enumerate(queries.names)), f"place int, item {kind}")
        parts.append(chosen.mapInArrow(rank, schema).join(F.broadcast(names), "place").drop("place"))
    if not parts:
        return documents.sparkSession.createDataFrame([], f"{item_key} {kind}, rank int, {key} long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = [F.desc("score"), F.asc_nulls_last("key")]
    share = F.pmod(F.xxhash64("key"), F.lit(SHARES))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", share).orderBy(*order))).where(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= best)
    return found.select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")
