"""License scans: short license notices in running text, also with small misspellings.

Texts and notices are compared as lower-case words joined by single spaces. A notice with at most k edits is cut
into k + 1 pieces: however the edits fall, one piece stays exact (pigeonhole). Finding the pieces is a plain
substring search; only around a piece that was found does the ``regex`` library match the notice with bounded errors.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    label: str
    words: str
    edits: int


#: Phrases that count wherever their words stand one after another.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICES = (
    Notice("mit-notice", "released under the mit license", 3),
    Notice("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software", 6),
    Notice("apache-notice", "licensed under the apache license version 2 0", 3),
    Notice("gpl-notice", "licensed under the gnu general public license", 3),
    Notice("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of", 6),
    Notice("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted", 6),
    Notice("cc-notice", "licensed under cc by", 1),
    Notice("cc-notice", "licensed under a creative commons attribution", 3),
    Notice("mpl-notice", "subject to the terms of the mozilla public license", 4),
)

_BYTES = np.arange(256)
_IN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
#: Lower-cases A-Z and turns every byte outside words into a space.
_NORMAL = np.where(_IN_WORD[_LOWER], _LOWER, 32).astype(np.uint8).tobytes()


class Match(NamedTuple):
    """A notice found in the normal text, from byte ``start`` to ``end``, with its number of edits."""

    start: int
    end: int
    label: str
    edits: int
    similarity: float


class NoticeFinder:
    """Finds notices with bounded errors in normal text."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES) -> None:
        self.notices = []
        for label, words, edits in notices:
            text = words.encode()
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            seeds = [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]
            pattern = regex.compile(rb"(?b)(?:" + regex.escape(text, literal_spaces=True) + rb"){e<=%d}" % edits)
            self.notices.append((label, text, edits, seeds, pattern))

    def find(self, normal: bytes) -> list[Match]:
        """The matches of every notice; overlapping matches of one notice count once, the closest one."""
        found = []
        for label, text, edits, seeds, pattern in self.notices:
            windows = []
            for seed, offset in seeds:
                place = normal.find(seed)
                while place >= 0:
                    begin = place - offset - edits
                    windows.append((max(begin, 0), begin + len(text) + 2 * edits))
                    place = normal.find(seed, place + 1)
            # The closest match of a window comes first; others may stand before and after it.
            unread = _joined(windows)
            while unread:
                begin, end = unread.pop()
                if end - begin >= len(text) - edits and (match := pattern.search(normal, begin, end)):
                    wrong = sum(match.fuzzy_counts)
                    found.append(Match(match.start(), match.end(), label, wrong, 1 - wrong / len(text)))
                    unread += [(begin, match.start()), (match.end(), end)]
        return sorted(found)


def _joined(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The windows in order, overlapping ones joined."""
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(set(windows)):
        if joined and begin <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((begin, end))
    return joined


def phrase_places(normal: bytes, phrases: dict[str, str] = PHRASES) -> list[tuple[int, str]]:
    """Where the phrases' words stand one after another in normal text: first byte and label."""
    found = []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        place = normal.find(wanted)
        while place >= 0:
            found.append((place + 1, label))
            place = normal.find(wanted, place + 1)
    return sorted(found)


def scan_licenses(documents: DataFrame, key: str = "doc_id", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Report the license phrases and notices of every document: one row per input row.

    ``n_base`` counts the phrases' places, ``first_word`` and ``last_word`` are the smallest and largest number of a
    place's first word (null without any), ``base_labels`` and ``labels`` the distinct labels of the phrases and of
    everything found. ``score`` is 1 for a phrase, else the similarity of the closest notice, 0 without any;
    ``notice_spans`` lists notices as label:first word:end:edits. A null text has no words; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = text.as_buffer().to_pybytes().translate(_NORMAL).split() if text.is_valid else []
                normal = b" %s " % b" ".join(words)
                phrases, matches = phrase_places(normal), finder.find(normal)
                labels = {label for _, label in phrases}
                row = {
                    "n_words": len(words), "n_base": len(phrases), "first_word": None, "last_word": None,
                    "base_labels": ",".join(sorted(labels)),
                    "labels": ",".join(sorted(labels | {m.label for m in matches})),
                    "score": 1.0 if phrases else max((m.similarity for m in matches), default=0.0), "notice_spans": "",
                }
                if phrases or matches:
                    starts = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)[:-1] + 1
                    if phrases:
                        row["first_word"] = bisect_left(starts, phrases[0][0])
                        row["last_word"] = bisect_left(starts, phrases[-1][0])
                    row["notice_spans"] = ",".join(
                        f"{m.label}:{max(bisect_left(starts, m.start + 1) - 1, 0)}:{bisect_left(starts, m.end)}:{m.edits}"
                        for m in matches
                    )
                rows.append(row)
            found = pa.RecordBatch.from_pylist(rows, schema=report)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *found.columns], ["key", *report.names])

    report = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                        ("score", pa.float64()), ("notice_spans", pa.string())])
    chosen = documents.select(F.col(key).alias("key"), "text")
    kind = chosen.schema["key"].dataType.simpleString()
    schema = (f"key {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, notice_spans string")
    return chosen.mapInArrow(scan, schema).withColumnRenamed("key", key)
