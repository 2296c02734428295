"""Secret scans: passwords, access keys and tokens in whole texts, found by one automaton for all rules.

The automaton (:mod:`wattlane.llm.automaton`) marks where matches begin; the rule's own expression then reads each
match from its leftmost free beginning, so the spans are those of a leftmost, non-overlapping search per rule.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.automaton import Scanner, compile_scanner


class Rule(NamedTuple):
    """A kind of secret. The secret itself is ``group`` of the match and has at least ``shortest`` characters.

    ``tail`` reads on where ``expression`` ends and always matches, if only nothing. It says how far a match goes, not
    where one begins, so the automaton does without it.
    """

    kind: str
    expression: bytes
    group: int
    shortest: int
    tail: bytes = b""


#: What follows the first line of a private key: all up to its last line or, where that is missing, header fields and
#: base64 lines. Lines may be quoted, indented, joined by blanks or parted by a written-out backslash and n.
_KEY_BODY = rb"""(?x:
    (?: [^-] | -(?!----) )*+ -----END\ [A-Z\ ]*PRIVATE\ KEY-----
    | (?: (?: [\s"'>\#*|,+] | \\[nr]? )*+ [A-Za-z-]+:\ *[\w,-]+ )*
      (?: (?: [\s"'>\#*|,+] | \\[nr]? )*+ [A-Za-z0-9+/]{20,}={0,2} )+
      (?: (?: [\s"'>\#*|,+] | \\[nr]? )*+ [A-Za-z0-9+/]+ (?: ={1,2} | (?= [\ \t"',+]* (?: [\r\n\\] | \Z ) ) ) )?
    |
)"""

#: The first three make up the digest column, in this order.
RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", rb"[0-9a-f]{24,}", 0, 24),
    Rule("code_host", rb"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("cloud_api", rb"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("chat", rb"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("payment", rb"[rs]k_live_[A-Za-z0-9]+", 0, 24),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, _KEY_BODY),
)
DIGEST_KINDS = 3
PLACEHOLDER = b"[removed]"


class Span(NamedTuple):
    """A secret's bytes from ``start`` to ``end``; ``value`` is where the part to hide begins."""

    start: int
    rule: int
    end: int
    value: int


class SecretFinder:
    """Finds the spans of all rules in a text's UTF-8 bytes."""

    def __init__(self, scanner: Scanner, rules: tuple[Rule, ...]) -> None:
        self.scanner, self.rules = scanner, rules
        self.expressions = [re.compile(rule.expression + rule.tail) for rule in rules]

    def find(self, data: bytes) -> list[Span]:
        spans = []
        for number, starts in self.scanner.match_starts(data).items():
            rule, free = self.rules[number], 0
            for start in reversed(starts):
                if start >= free:
                    match = self.expressions[number].match(data, start)
                    free = match.end()
                    if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                        spans.append(Span(start, number, free, match.start(rule.group)))
        return sorted(spans)


def in_characters(data: bytes, spans: list[Span]) -> list[tuple[int, int, int]]:
    """Start, rule and end of each span, counted in code points."""
    at, characters, places = 0, 0, {}
    for place in sorted({p for span in spans for p in (span.start, span.end)}):
        characters += len(data[at:place].decode())
        at, places[place] = place, characters
    return [(places[span.start], span.rule, places[span.end]) for span in spans]


def redact(data: bytes, spans: list[Span]) -> bytes:
    """The text with every secret value replaced by a placeholder; overlapping values count as one."""
    parts, at = [], 0
    for start, end in sorted((span.value, span.end) for span in spans):
        if start >= at:
            parts += [data[at:start], PLACEHOLDER]
        at = max(at, end)
    return b"".join([*parts, data[at:]])


def scan_secrets(documents: DataFrame, key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Report the secrets of every document: one row per input row.

    ``n_<kind>`` counts the spans of each of the first three kinds and ``spans`` lists all spans as kind:start:end by
    start, then in the order of the rules; ``base_sha256`` is the digest of that list for the first three kinds.
    Positions are code points, ends exclusive. A null text is an empty one. Other columns are ignored.
    """
    scanner = compile_scanner([rule.expression for rule in rules])
    counts = [f"n_{rule.kind}" for rule in rules[:DIGEST_KINDS]]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(scanner, rules)
        for batch in batches:
            columns: list[list] = [[] for _ in range(len(counts) + 2)]
            for text in batch.column("text"):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                spans = in_characters(data, finder.find(data))
                listed = [(rule, f"{rules[rule].kind}:{start}:{end}") for start, rule, end in spans]
                for k in range(len(counts)):
                    columns[k].append(sum(rule == k for rule, _ in listed))
                digest = ",".join(span for rule, span in listed if rule < DIGEST_KINDS)
                columns[-2].append(hashlib.sha256(digest.encode()).hexdigest())
                columns[-1].append(",".join(span for _, span in listed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(c, pa.int64()) for c in columns[:-2]),
                 *(pa.array(c, pa.string()) for c in columns[-2:])],
                ["key", *counts, "base_sha256", "spans"],
            )

    chosen = documents.select(F.col(key).alias("key"), "text")
    kind = chosen.schema["key"].dataType.simpleString()
    schema = f"key {kind}, {''.join(f'{c} long, ' for c in counts)}base_sha256 string, spans string"
    return chosen.mapInArrow(scan, schema).withColumnRenamed("key", key)


def remove_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All documents with their columns, secrets in ``text`` replaced by a placeholder; a null text stays null."""
    scanner = compile_scanner([rule.expression for rule in rules])
    place = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(scanner, rules)
        for batch in batches:
            texts = []
            for text in batch.column(place):
                if text.is_valid:
                    data = text.as_buffer().to_pybytes()
                    texts.append(redact(data, finder.find(data)).decode())
                else:
                    texts.append(None)
            yield batch.set_column(place, "text", pa.array(texts, batch.column(place).type))

    return documents.mapInArrow(clean, documents.schema)
