"""Passages of test items in documents, by Wu-Manber search for many patterns at once.

Patterns are windows of consecutive item words; the search moves over words, not bytes. A shift table tells for every
block of three words how far the end of the nearest pattern that holds it lies ahead, so most positions are never looked
at. Where a block ends a pattern, the bucket of that suffix lists the patterns to compare, word by word. Texts are
searched from many places at once: one numpy step moves a cursor in each stretch of every text of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.words import LOWER, TERM_BYTE, find_words, mix, span_hashes, text_blocks

WINDOW = 10
BLOCK_WORDS = 3
#: One cursor moves over so many words of a text.
STRETCH = 256
#: Patterns that one pass over the documents searches for; more take further passes.
PATTERNS_AT_ONCE = 1 << 18


class Patterns(NamedTuple):
    """Patterns of equal length: their words and suffix hashes, sorted by the latter, the shift table, and their items.

    The items of pattern k are ``items[bounds[k]:bounds[k + 1]]``.
    """

    words: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray
    items: np.ndarray
    bounds: np.ndarray


def _block_hash(words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """One hash for the ``size`` words up to and including each of ``ends``."""
    found = words[..., ends]
    for back in range(1, size):
        found = mix(found * np.uint64(3) + words[..., ends - back])
    return found


def compile_patterns(windows: np.ndarray, items: np.ndarray) -> Patterns:
    """Tables for windows of equal length, given as rows of word hashes, and the number of the item each is from."""
    length = windows.shape[1]
    size = min(BLOCK_WORDS, length)
    words, place = np.unique(windows, axis=0, return_inverse=True)
    suffixes = _block_hash(words, np.array([length - 1]), size)[:, 0]
    order = np.argsort(suffixes, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    pairs = np.unique(np.stack([rank[place.ravel()], items], 1), axis=0)
    blocks = _block_hash(words, np.arange(size - 1, length), size).ravel()
    shifts = np.full(1 << int(8 * blocks.size).bit_length(), length - size + 1, np.int64)
    np.minimum.at(shifts, blocks % np.uint64(len(shifts)), np.tile(np.arange(length - size, -1, -1), len(words)))
    return Patterns(words[order], suffixes[order], shifts, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(words) + 1)))


def search(words: np.ndarray, bounds: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a pattern in texts whose words lie between ``bounds``: first word and number of the pattern."""
    length = patterns.words.shape[1]
    size = min(BLOCK_WORDS, length)
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    stretches = -(-counts // STRETCH)
    part = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    at = np.repeat(bounds[:-1], stretches) + length - 1 + part * STRETCH
    stop = np.minimum(at + STRETCH, np.repeat(bounds[1:], stretches))
    starts, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(at):
        suffix = _block_hash(words, at, size)
        shift = patterns.shifts[suffix % np.uint64(len(patterns.shifts))]
        ending = np.flatnonzero(shift == 0)
        if len(ending):
            low = np.searchsorted(patterns.suffixes, suffix[ending])
            many = np.searchsorted(patterns.suffixes, suffix[ending], "right") - low
            number = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            start = np.repeat(at[ending], many) - length + 1
            equal = np.ones(len(start), bool)
            for k in range(length):
                equal[equal] = words[start[equal] + k] == patterns.words[number[equal], k]
            starts.append(start[equal])
            numbers.append(number[equal])
        at = at + np.maximum(shift, 1)
        inside = at < stop
        at, stop = at[inside], stop[inside]
    return np.concatenate(starts), np.concatenate(numbers)


def _hashed_words(texts: pa.Array) -> Iterator[tuple]:
    """Per block of texts: the block, the hashes of its lower-case words, and where the words of each text begin and end."""
    for block in text_blocks(texts):
        data = LOWER[block.data]
        words = find_words(block, TERM_BYTE)
        yield block, span_hashes(data, words.starts, words.ends), np.searchsorted(words.rows, np.arange(block.stop - block.first + 1))


def _pattern_blocks(items: DataFrame, key: str, window: int) -> Iterator[tuple[list[Patterns], list]]:
    """The items' windows as compiled patterns, a bounded number at a time, each with the names of its items."""
    windows: dict[int, list] = {}
    names, held = [], 0

    def compiled() -> tuple[list[Patterns], list]:
        return [compile_patterns(np.concatenate([w for w, _ in part]), np.concatenate([i for _, i in part])) for part in windows.values()], names

    for row in items.select(F.col(key).cast("string").alias("key"), "text").where("key IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        for _, words, _ in _hashed_words(pa.array([row.text])):
            length = min(window, len(words))
            for a in range(0, len(words) - length + 1 if length else 0, PATTERNS_AT_ONCE):
                part = np.lib.stride_tricks.sliding_window_view(words[a : a + PATTERNS_AT_ONCE + length - 1], length)
                if held and held + len(part) > PATTERNS_AT_ONCE:
                    yield compiled()
                    windows, names, held = {}, [], 0
                windows.setdefault(length, []).append((part, np.full(len(part), len(names))))
                names.append(row.key)
                held += len(part)
    yield compiled()


def _add_passages(block: tuple, batch: pa.RecordBatch, groups: list[Patterns], names: list[str]) -> tuple[list, list]:
    """Per text of a block its hit spans and items, those that the batch already lists included."""
    texts, words, bounds = block
    own = slice(texts.first, texts.stop)
    ends, pairs = np.zeros(len(words) + 1, np.int64), [np.empty((0, 2), np.int64)]
    known: list[set] = [set() for _ in range(texts.stop - texts.first)]
    if "spans" in batch.schema.names:
        known = [set(i) for i in batch.column("items")[own].to_pylist()]
        for text, spans in enumerate(batch.column("spans")[own].to_pylist()):
            for span in spans:
                ends[bounds[text] + span["start"]] += 1
                ends[bounds[text] + span["stop"]] -= 1
    for patterns in groups:
        starts, numbers = search(words, bounds, patterns)
        np.add.at(ends, starts, 1)
        np.add.at(ends, starts + patterns.words.shape[1], -1)
        many = patterns.bounds[numbers + 1] - patterns.bounds[numbers]
        item = patterns.items[np.arange(many.sum()) + np.repeat(patterns.bounds[numbers] - np.cumsum(many) + many, many)]
        pairs.append(np.unique(np.stack([np.repeat(np.searchsorted(bounds, starts, "right") - 1, many), item], 1), axis=0))
    for text, item in np.concatenate(pairs).tolist():
        known[text].add(names[item])
    hit = np.cumsum(ends[:-1]) > 0
    spans = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        edges = np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False)).tolist() if hit[a:b].any() else []
        spans.append([{"start": start, "stop": stop} for start, stop in zip(edges[::2], edges[1::2])])
    return spans, [sorted(i) for i in known]


def find_passages(documents: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                  window: int = WINDOW) -> DataFrame:
    """Which words of every whole text lie in a passage of a test item, and which items those are.

    A passage is ``window`` consecutive words of an item's text; an item of fewer words is one passage, one without words
    none. One row per document: ``key``, ``n_words``, ``spans`` (array of first word and the one after the last, apart and
    in order) and ``items`` (their distinct keys as sorted texts). A null text has no words. Rows that repeat are treated
    alike; items without key are left out; other columns are ignored.
    """
    found = documents.select(F.col(key).alias("key"), "text")
    kind = found.schema["key"].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def scanner(groups: list[Patterns], names: list[str], last: bool):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _hashed_words(batch.column("text")):
                    spans, known = _add_passages(block, batch, groups, names)
                    own = slice(block[0].first, block[0].stop)
                    made = {"key": batch.column("key")[own], "n_words": pa.array(np.diff(block[2])),
                            "spans": pa.array(spans, pa.list_(span)), "items": pa.array(known, pa.list_(pa.string()))}
                    yield pa.RecordBatch.from_pydict(made if last else made | {"text": batch.column("text")[own]})

        return scan

    schema = f"key {kind}, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"
    blocks = _pattern_blocks(items, item_key, window)
    block = next(blocks)
    while (following := next(blocks, None)) is not None:
        found = found.mapInArrow(scanner(*block, False), f"{schema}, text string").checkpoint()
        block = following
    return found.mapInArrow(scanner(*block, True), schema).withColumnRenamed("key", key)
