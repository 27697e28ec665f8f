"""Secret scans: fixed patterns, and probabilistic automata inferred from what they find.

The patterns find assignments, access keys and long hexadecimal values.  Up to
``MOST_LABELLED`` distinct values of each kind, from all texts, are the labelled set
from which one automaton per kind is inferred with ALERGIA (Carrasco and Oncina, 1994): the strings' prefix tree,
with states merged where a Hoeffding bound finds their continuations alike.
Every other run of 16 or more key characters with a letter and a digit is scored
by the automata; a run as likely as the labelled values is a secret too.

Defined cases: a null or empty text has no secrets; without labelled values only
the patterns find any; equal texts get equal findings.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import with_columns
from adlens.sources.storage import checkpoint_dir

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
MOST_LABELLED = 600
FINDINGS = "array<struct<kind: string, start: int, end: int>>"

#: Letters count as hexadecimal or other digits in their case.
SYMBOLS = str.maketrans(
    {c: s for s, group in {"h": "abcdef", "w": "ghijklmnopqrstuvwxyz", "H": "ABCDEF", "W": "GHIJKLMNOPQRSTUVWXYZ", "0": "0123456789"}.items() for c in group}
)


def by_patterns(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, secret value), by start."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for run in RUN.finditer(text):
        found += [
            ("access", run.start() + m.start(), run.start() + m.end(), m[0])
            for m in ACCESS.finditer(run[0])
            if len(m[0]) >= 16
        ]
        found += [("hex", run.start() + m.start(), run.start() + m.end(), m[0]) for m in HEX.finditer(run[0])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


class Automaton:
    """States with their visits, ends, and visits and target by symbol; state 0 is the start."""

    def __init__(self, strings: list[str]):
        self.visits, self.ends, self.moves = [0], [0], [{}]
        for string in strings:
            state = 0
            self.visits[0] += 1
            for symbol in string.translate(SYMBOLS):
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [0, len(self.visits)]
                    self.visits.append(0)
                    self.ends.append(0)
                    self.moves.append({})
                self.moves[state][symbol][0] += 1
                state = self.moves[state][symbol][1]
                self.visits[state] += 1
            self.ends[state] += 1
        self._generalise()

    def _alike(self, a: int, b: int, depth: int = 6) -> bool:
        """Whether two states' ends and moves agree within Hoeffding bounds, down to ``depth``."""
        n, m = self.visits[a], self.visits[b]
        if not n or not m:
            return True
        bound = 0.9 * (n**-0.5 + m**-0.5)
        if abs(self.ends[a] / n - self.ends[b] / m) > bound:
            return False
        for symbol in self.moves[a].keys() | self.moves[b].keys():
            x, y = self.moves[a].get(symbol), self.moves[b].get(symbol)
            if abs((x[0] if x else 0) / n - (y[0] if y else 0) / m) > bound:
                return False
            if x and y and depth and not self._alike(x[1], y[1], depth - 1):
                return False
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to a state and its successors."""
        waiting = [(into, state)]
        while waiting:
            a, b = waiting.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (n, target) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][0] += n
                    waiting.append((self.moves[a][symbol][1], target))
                else:
                    self.moves[a][symbol] = [n, target]

    def _generalise(self) -> None:
        """Merge each state next to the kept ones into the first kept state like it, or keep it."""
        kept, edge = [0], deque((0, s) for s in self.moves[0])
        while edge:
            source, symbol = edge.popleft()
            state = self.moves[source][symbol][1]
            if state in kept:
                continue
            for other in kept:
                if self._alike(other, state):
                    self.moves[source][symbol][1] = other
                    self._fold(other, state)
                    edge.extend((other, s) for s, (_, t) in self.moves[other].items() if t not in kept)
                    break
            else:
                kept.append(state)
                edge.extend((state, s) for s in self.moves[state])

    def likelihood(self, string: str) -> float:
        """Mean log2 probability of a symbol; an unknown move costs 10 bits and starts again."""
        state, total = 0, 0.0
        for symbol in string.translate(SYMBOLS):
            move = self.moves[state].get(symbol)
            total += np.log2(move[0] / self.visits[state]) if move else -10
            state = move[1] if move else 0
        return total / max(len(string), 1)


def infer(docs: DataFrame, text: str = "text") -> list[tuple[Automaton, float]]:
    """An automaton for each kind with labelled values, and the likelihood that 95% of such values reach.

    The fewer the values, the less their lowest likelihoods tell, and the higher the share left below.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, value) for row in batch.column(0).to_pylist() for kind, _, _, value in by_patterns(row)}
            kinds, values = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], names=["kind", "value"])

    checkpoint_dir(docs.sparkSession)
    marked = docs.where(F.col(text).rlike(r"(?i)passw|secret|token|api_?key|AKIA|[0-9a-f]{32}")).select(text)
    values = marked.mapInArrow(run, "kind string, value string").distinct().checkpoint()
    found = []
    for kind in KINDS:
        own = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(MOST_LABELLED)
        strings = sorted(row.value for row in own.collect())
        if strings:
            automaton = Automaton(strings)
            below = (0.05 * len(strings) + 1) / (len(strings) + 1)
            found.append((automaton, float(np.quantile([automaton.likelihood(s) for s in strings], below))))
    return found


def scan(docs: DataFrame, automata: list[tuple[Automaton, float]], text: str = "text", redact: str | None = None) -> DataFrame:
    """``docs`` with their ``secrets``: kind, start and end in code points, by start.

    With ``redact``, the text has that word in place of each secret instead.
    """

    def findings(value: str) -> list[tuple[str, int, int]]:
        found = [x[:3] for x in by_patterns(value)]
        taken = list(found)
        for m in CANDIDATE.finditer(value):
            if not (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])):
                continue
            if any(start < m.end() and m.start() < end for _, start, end in taken):
                continue
            if any(automaton.likelihood(m[0]) >= least for automaton, least in automata):
                found.append(("format", m.start(), m.end()))
        return sorted(found, key=lambda x: (x[1], (*KINDS, "format").index(x[0])))

    def redacted(value: str | None) -> str | None:
        done, end = [], 0
        for _, start, stop in findings(value or ""):
            if start >= end:
                done += [value[end:start], redact]
            end = max(end, stop)
        return "".join([*done, value[end:]]) if done else value

    def prepare():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            values = batch.column(text).to_pylist()
            if redact is not None:
                return [pa.array([redacted(x) for x in values], pa.string())]
            rows = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in findings(v or "")] for v in values]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            return [pa.array(rows, pa.list_(kind))]

        return compute

    if redact is None:
        return with_columns(docs, text, f"secrets {FINDINGS}", prepare)
    return with_columns(docs, text, f"`{text}` string", prepare).select(*docs.columns)


def joined(secrets: Column) -> Column:
    """kind:start:end of all findings, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def reported(docs: DataFrame) -> DataFrame:
    """Per document the pattern findings by kind, their digest, and the spans of all findings."""
    found = scan(docs.select("doc_id", "text"), infer(docs))
    counts = [
        F.size(F.array_remove(F.transform("secrets", lambda x: x["kind"] == kind), False)).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    base = F.filter("secrets", lambda x: x["kind"] != "format")
    return found.select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
