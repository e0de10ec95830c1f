"""License detection with ordered signature rules.

Rules are regular expressions over a text's words in lower case, joined by single spaces. A rule is
tried only where its keyword occurs. Where detections overlap, the rule listed first wins: any
detection inside a span that an earlier rule holds is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.license_rules import RULES

ROWS = 500
#: Phrases that always count, wherever their words stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def compiled_rules() -> dict[str, list[tuple[int, str, re.Pattern]]]:
    """By keyword: (rank, label, expression that matches whole words)."""
    rules: dict[str, list[tuple[int, str, re.Pattern]]] = {}
    for rank, line in enumerate(RULES.strip().splitlines()):
        label, keyword, expression = (x.strip() for x in line.split("|", 2))
        rules.setdefault(keyword, []).append((rank, label, re.compile(f" (?:{expression})(?= )")))
    return rules


def resolve(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Drop detections (rank, start, end, label) inside the span of one with a smaller rank, or of
    a longer one of the same rank."""
    kept: list[tuple[int, int, int, str]] = []
    # Kept spans that lie in no other kept span: both their starts and their ends ascend, so the
    # last one that starts at or before a detection is the one that reaches furthest.
    starts: list[int] = []
    ends: list[int] = []
    for one in sorted(found, key=lambda x: (x[0], x[1] - x[2], x[1])):
        _, start, end, _ = one
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append(one)
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:last] = [start]
        ends[first:last] = [end]
    return sorted(kept, key=lambda x: x[1:3])


def word_places(joined: str, at: list[int]) -> dict[int, int]:
    """The number of spaces before each character position, counted in one pass over the text."""
    places, last, n = {}, 0, 0
    for position in sorted(set(at)):
        n += joined.count(" ", last, position)
        places[position] = n
        last = position
    return places


def detect(text: str, rules: dict[str, list[tuple[int, str, re.Pattern]]]) -> dict:
    """The counts, labels and detected spans (word positions, end exclusive) of one text."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    joined = (b" " + b" ".join(words) + b" ").decode("utf-8", "replace")
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        at = joined.find(f" {phrase} ")
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = joined.find(f" {phrase} ", at + 1)
    found = [(rank, m.start(), m.end(), label) for keyword, group in rules.items() if keyword in joined
             for rank, label, expression in group for m in expression.finditer(joined)]
    detected = resolve(found)
    places = word_places(joined, starts + [x for _, a, b, _ in detected for x in (a, b)])
    starts = [places[at] for at in starts]
    spans = [{"label": label, "first": places[a], "end": places[b]} for _, a, b, label in detected]
    labels = base | {s["label"] for s in spans}
    covered = len({w for s in spans for w in range(s["first"], s["end"])})
    # Long wording is stronger evidence than a name: ten matched words count as certain.
    score = min(1.0, max(covered, 2 * len(starts)) / 10) if labels else 0.0
    return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)), "score": score, "spans": spans}


SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, spans array<struct<label: string, first: long, end: long>>")
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))
_KINDS = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _SPANS]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every row's whole text: doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score and the detected spans. A NULL or empty text has no words, no labels
    and score 0."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = compiled_rules()
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
                found = [detect(t or "", rules) for t in batch["text"].to_pylist()]
                names = list(found[0])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array([f[n] for f in found], k) for n, k in zip(names, _KINDS))],
                    names=["doc_id", *names])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {SCHEMA}")
