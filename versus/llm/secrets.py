"""Secret scanning: fixed patterns, extended by automata inferred from what the patterns find.

The patterns label credentials of three kinds. Per kind, a prefix tree of labelled
values is folded into a probabilistic automaton by merging states whose outgoing
frequencies do not differ significantly. Every other credential-like run of
characters is then scored by its likelihood under each format, and added if it
is as likely as the labelled values are and likelier than under an automaton of
ordinary runs. That one must not learn from credentials without a label, so it learns again from
those runs alone that it explains at least as well as the formats do, until these stay the same.
"""

from __future__ import annotations

import hashlib
import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versus.llm.tables import materialize, slices

KINDS = ("assign", "access", "hex")
ORDINARY = len(KINDS)
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RUN = r"[A-Za-z0-9+/_.=-]{12,}"

SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from example strings.

    Starts as a prefix tree with counts. States are visited outward from the
    root; each is merged into the first kept state whose stop and symbol
    frequencies, and those of all states below, agree within the Hoeffding bound
    at level ``alpha``, or is kept. Merging folds the two subtrees together.
    """

    SIZES = {"0": 10, "f": 6, "z": 20, "A": 26}

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]
        self.stops = [0]
        for example in examples:
            state = 0
            for symbol in self.symbols(example):
                self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.uses.append({})
                    self.stops.append(0)
                state = self.next[state][symbol]
            self.stops[state] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    @staticmethod
    def symbols(text: str) -> str:
        """Digits, hexadecimal letters, other small letters and capitals as one symbol each."""
        return re.sub("[A-Z]", "A", re.sub("[g-z]", "z", re.sub("[a-f]", "f", re.sub("[0-9]", "0", text))))

    def _total(self, state: int) -> int:
        return self.stops[state] + sum(self.uses[state].values())

    def _merge_states(self) -> None:
        kept, open_ = [0], [(0, s) for s in sorted(self.next[0])]
        while open_:
            source, symbol = open_.pop(0)
            state = self.next[source][symbol]
            if state in kept:
                continue
            match = next((k for k in kept if self._compatible(k, state)), None)
            if match is None:
                kept.append(state)
                open_ += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[source][symbol] = match
                self._fold(match, state)
                open_ += [(k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s] not in kept and (k, s) not in open_]

    def _compatible(self, one: int, two: int) -> bool:
        pairs = [(one, two)]
        while pairs:
            a, b = pairs.pop()
            m, n = self._total(a), self._total(b)
            limit = self.bound * (1 / math.sqrt(max(m, 1)) + 1 / math.sqrt(max(n, 1)))
            if limit >= 1:
                continue
            shares = [(self.stops[a], self.stops[b])]
            shares += [(self.uses[a].get(s, 0), self.uses[b].get(s, 0)) for s in self.uses[a].keys() | self.uses[b].keys()]
            if any(abs(x / m - y / n) > limit for x, y in shares):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, one: int, two: int) -> None:
        pairs = [(one, two)]
        while pairs:
            a, b = pairs.pop()
            self.stops[a] += self.stops[b]
            for symbol, n in self.uses[b].items():
                self.uses[a][symbol] = self.uses[a].get(symbol, 0) + n
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def score(self, text: str) -> float:
        """Mean log2 likelihood of a character of ``text``, its end counted as one."""
        state, total = 0, 0.0
        symbols = self.symbols(text)
        for symbol in symbols:
            seen = self.uses[state].get(symbol, 0) + 0.01
            total += math.log2(seen / (self._total(state) + 0.1) / self.SIZES.get(symbol, 1))
            state = self.next[state].get(symbol, 0)
        total += math.log2((self.stops[state] + 0.01) / (self._total(state) + 0.1))
        return total / (len(symbols) + 1)


def _scan(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and ``found``, its labelled credentials and all other runs."""
    assign, access, hexes, run = re.compile(ASSIGN, re.I | re.A), re.compile(ACCESS), re.compile(HEX), re.compile(RUN)

    def spans(text: str | None, *likely: bool) -> list[tuple]:
        if not text:
            return []
        base = [(0, *m.span(), m[2]) for m in assign.finditer(text) if len(m[2]) >= 12] if likely[0] else []
        base += [(1, *m.span(), m[0]) for m in access.finditer(text)] if likely[1] else []
        base += [(2, *m.span(), m[0]) for m in hexes.finditer(text)] if likely[2] else []
        covered = bytearray(len(text)) if base else b""
        for _, start, end, _ in base:
            covered[start:end] = b"x" * (end - start)
        return base + [(ORDINARY, *m.span(), m[0]) for m in run.finditer(text) if not any(covered[m.start() : m.end()])]

    def scan(batches):
        for batch in slices(batches):
            texts = batch.column("text")
            # A fast test of whole columns finds the few texts worth a closer look for each pattern.
            likely = [pc.match_substring_regex(texts, pattern).to_pylist() for pattern in (f"(?i){ASSIGN}", ACCESS, HEX)]
            found = list(map(spans, texts.to_pylist(), *likely))
            rows = [[dict(zip(("kind", "start", "end", "value"), s)) for s in x] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(SPAN))], names=["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, found array<struct<kind:int,start:int,end:int,value:string>>")


Format = tuple[FormatAutomaton, float]


def fitting_kind(value: str, formats: dict[int, Format], ordinary: FormatAutomaton | None, margin: float) -> int | None:
    """The kind whose format fits ``value`` best; None if none fits, or the ordinary automaton does within ``margin``."""
    scores = {kind: automaton.score(value) for kind, (automaton, _) in formats.items()}
    fits = [(score, kind) for kind, score in scores.items() if score >= formats[kind][1]]
    if not fits or ordinary and max(fits)[0] < ordinary.score(value) + margin:
        return None
    return max(fits)[1]


def learn_formats(found: DataFrame, lessons: int = 2000, longest: int = 512, margin: float = 0.5) -> tuple[dict[int, Format], FormatAutomaton | None]:
    """Per kind, its automaton and the score that 99% of its labelled values reach; and the automaton of ordinary runs.

    Learns from at most ``lessons`` distinct values a kind and as many ordinary runs, picked by hash, of up
    to ``longest`` characters. Longer ones are scored all the same.
    """
    values = found.select(F.explode("found").alias("s")).select("s.kind", "s.value", "s.start").where(F.length("value") <= longest)

    def picked(rows: DataFrame, *order: str) -> list[str]:
        return [r["value"] for r in rows.orderBy(F.xxhash64(*order), *order).limit(lessons).select("value").toLocalIterator()]

    formats = {}
    for kind in range(len(KINDS)):
        if examples := picked(values.where(F.col("kind") == kind).select("value").distinct(), "value"):
            automaton = FormatAutomaton(examples)
            formats[kind] = automaton, float(np.quantile([automaton.score(x) for x in examples], 0.01))
    # Ordinary runs count as often as they occur.
    runs, learned = picked(values.where(F.col("kind") == ORDINARY), "value", "start") if formats else [], None
    credible = {x: max(automaton.score(x) for automaton, _ in formats.values()) for x in set(runs)}
    ordinary = None
    while runs and runs != learned:
        ordinary, learned = FormatAutomaton(runs), runs
        runs = [x for x in runs if ordinary.score(x) >= credible[x]]
    return formats, ordinary


def find_secrets(docs: DataFrame, lessons: int = 2000, longest: int = 512, margin: float = 0.5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts of pattern matches by kind (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` of those matches, ``spans`` with the inferred ones added, and ``n_inferred``.

    A span is written ``kind:start:end`` in code points, end exclusive; an
    inferred one carries the kind whose format fits best. A run is added if its
    mean log2 likelihood a character reaches that of the labelled values and
    exceeds that of ordinary runs by ``margin``. The automata learn as :func:`learn_formats` says. A null text counts as empty; repeated
    rows each get their row. With no labelled credential nothing is inferred.
    """
    found = materialize(_scan(docs), "credentials")
    formats, ordinary = learn_formats(found, lessons, longest, margin)

    def report(batches):
        written = lambda spans: ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))
        judge = lru_cache(1 << 16)(lambda value: fitting_kind(value, formats, ordinary, margin))
        for batch in batches:
            rows = []
            for doc_id, spans in zip(batch.column("doc_id").to_pylist(), batch.column("found").to_pylist()):
                base = [(s["start"], s["kind"], s["end"]) for s in spans if s["kind"] != ORDINARY]
                judged = [(s["start"], judge(s["value"]), s["end"]) for s in spans if s["kind"] == ORDINARY]
                added = [s for s in judged if s[1] is not None]
                counts = [sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))]
                rows.append((doc_id, *counts, hashlib.sha256(written(base).encode()).hexdigest(), written(base + added), len(added)))
            columns = list(zip(*rows)) or [[]] * 7
            types = [batch.schema.field("doc_id").type, *[pa.int64()] * 3, pa.string(), pa.string(), pa.int64()]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_inferred"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(report, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_inferred long")
