"""Periodic runs: stretches of a text that repeat the same group of words over and over.

For every word the latest earlier occurrence is looked up, and the lag to it lengthens the match on that diagonal. A
diagonal that ends after enough matches is a run. One word alone recurs at many lags, so occurrences are told apart by
their context: the last 1, 2, 4, ... words up to and including the word. A context that is at least as long as the
period has its latest occurrence exactly one period back throughout a run. So one lag for each context length is
enough, no run is missed, and a word has at most log2(n) lags, however often it occurs. Contexts that occur once in the
text are dropped before the next length, which leaves little work in ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.words import find_words, mix, span_hashes, text_blocks

RUN = "struct<start: long, length: long, period: long>"


def _latest_lags(contexts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place the distance to the latest earlier one of equal context (0: none), and whether any is equal."""
    order = np.argsort(contexts, kind="stable")
    same = np.flatnonzero(np.diff(contexts[order]) == 0)
    lags, repeated = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
    later, earlier = order[same + 1], order[same]
    lags[later] = places[later] - places[earlier]
    repeated[later] = repeated[earlier] = True
    return lags, repeated


def periodic_runs(words: np.ndarray, texts: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> np.ndarray:
    """All runs in a series of word hashes, ``texts`` naming the text of each word in ascending order.

    Returns rows of (first word, number of words, period), by first word and then period. A run is a stretch with smallest
    period q and at least ``min_words`` and ``min_repeats`` * q words that no neighbouring word of its text extends.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    contexts = mix(words * np.uint64(3) + texts.astype(np.uint64))
    places, width, found = np.arange(len(words)), 1, []
    while len(places):
        lags, repeated = _latest_lags(contexts[places], places)
        # Diagonals: neighbouring words with the same lag. Shorter and longer periods belong to other context lengths.
        active = np.flatnonzero((2 * lags > width) & (lags <= width))
        if len(active):
            new = (np.diff(places[active]) != 1) | (np.diff(lags[active]) != 0)
            first = np.concatenate([[0], np.flatnonzero(new) + 1])
            last = np.concatenate([first[1:] - 1, [len(active) - 1]])
            period, begin, end = lags[active[first]], places[active[first]], places[active[last]]
            start = begin - width + 1 - period
            length = end + 1 - start
            enough = length >= np.maximum(min_words, min_repeats * period)
            found.append(np.stack([start, length, period], 1)[enough])
        # A context of twice the length recurs only where both of its halves do.
        recurs = np.zeros(len(words), bool)
        recurs[places[repeated]] = True
        places = np.flatnonzero(recurs[width:] & recurs[:-width] & (texts[width:] == texts[:-width])) + width
        doubled = mix(contexts[places] * np.uint64(3) + contexts[places - width])
        contexts = contexts.copy()
        contexts[places] = doubled
        width *= 2
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(documents: DataFrame, key: str = "doc_id", min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """The periodic runs of every whole text, and the text with each run cut down to its first period.

    One row per input row: ``key``; ``runs``, an array of (start, length, period) counted in words from 0, by start and
    then period; ``collapsed``, the words that are left, joined by one space. A null or empty text has no runs and an empty
    ``collapsed``. Rows that repeat are treated alike, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, texts = find_words(block), block.stop - block.first
                hashes = span_hashes(block.data, words.starts, words.ends)
                runs = periodic_runs(hashes, words.rows, min_words, min_repeats)
                counts = np.concatenate([[0], np.cumsum(np.bincount(words.rows, minlength=texts))])
                owners = words.rows[runs[:, 0]]
                split = np.searchsorted(owners, np.arange(texts + 1))
                collapsed = []
                for text in range(texts):
                    own = block.data[block.offsets[text] : block.offsets[text + 1]].tobytes().split()
                    mine = runs[split[text] : split[text + 1]] - [counts[text], 0, 0]
                    if len(mine):
                        ends = np.zeros(len(own) + 1, np.int64)
                        np.add.at(ends, mine[:, 0] + mine[:, 2], 1)
                        np.add.at(ends, mine[:, 0] + mine[:, 1], -1)
                        own = [own[k] for k in np.flatnonzero(np.cumsum(ends[:-1]) == 0)]
                    collapsed.append(b" ".join(own))
                parts = [runs[:, 0] - counts[owners], runs[:, 1], runs[:, 2]]
                structs = pa.StructArray.from_arrays([pa.array(p) for p in parts], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[block.first : block.stop],
                     pa.ListArray.from_arrays(pa.array(split, pa.int32()), structs), pa.array(collapsed, pa.string())],
                    ["key", "runs", "collapsed"],
                )

    chosen = documents.select(F.col(key).alias("key"), "text")
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(scan, f"key {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("key", key)
