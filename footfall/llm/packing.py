"""Packing documents into fixed-length training sequences by length patterns.

The plan depends only on the histogram of lengths, so its size does not grow with the corpus:
patterns of few lengths that fill a sequence exactly are enumerated, non-negative least squares
fits how often each repeats, and what rounding leaves is packed by best fit, largest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored
from footfall.llm.tokens import word_tokenizer

END_ID = 1
ROWS = 200
SALTS = 256
COMMON_LENGTHS = 48


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of every document's tokens with the end id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
                rows = []
                for i, ids in enumerate(tokenizer.encode(batch["text"].to_pylist())):
                    ids += END_ID.to_bytes(4, "little")
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                row, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()),
                     *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def length_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of two and three present lengths that sum to the capacity; rows of (a, b, c) with
    c = 0 for pairs. Triples hold at least one of the most common lengths."""
    capacity = len(counts) - 1
    present = np.flatnonzero(counts)
    common = present[np.argsort(-counts[present], kind="stable")[:COMMON_LENGTHS]]
    a, b = np.meshgrid(np.append(common, 0), present, indexing="ij")
    c = capacity - a - b
    fits = c > 0
    found = np.sort(np.stack([a[fits], b[fits], c[fits]], axis=1), axis=1)[:, ::-1]
    return np.unique(found[counts[found[:, 1]] > 0][:, :], axis=0) if len(found) else found.reshape(0, 3)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram (least squares, by
    accelerated projected gradient steps)."""
    size = len(counts)
    target = counts.astype(float)
    used = patterns > 0

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), size)

    def gradient(error: np.ndarray) -> np.ndarray:
        return (error[patterns] * used).sum(axis=1)

    # The largest row sum of the Gram matrix bounds its largest eigenvalue.
    bound = gradient(lengths(np.ones(len(patterns)))).max()
    x = last = np.zeros(len(patterns))
    for k in range(steps):
        y = x + (k / (k + 3)) * (x - last)
        last, x = x, np.maximum(0.0, y - gradient(lengths(y) - target) / bound)
    return x


def plan_packing(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, number of such sequences), using every counted length.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last index is the capacity.
    """
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(pattern: tuple[int, ...], repeats: int) -> None:
        each = {n: pattern.count(n) for n in pattern}
        repeats = min([repeats, *(int(left[n]) // k for n, k in each.items())])
        if repeats > 0:
            plan.append((pattern, repeats))
            for n, k in each.items():
                left[n] -= k * repeats

    take((capacity,), int(left[capacity]))
    patterns = length_patterns(left)
    if len(patterns):
        repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] == 0:
                break
            take(tuple(int(n) for n in patterns[i] if n), int(repeats[i]))

    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    has_room = np.zeros(capacity + 1, dtype=bool)

    def put(free: int, pattern: tuple[int, ...], repeats: int) -> None:
        room.setdefault(free, []).append((pattern, repeats))
        has_room[free] = True

    for n in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[n])
        while rest:
            ahead = has_room[n:]
            free = n + int(ahead.argmax())
            if not has_room[free]:
                each = min(capacity // n, rest)
                put(capacity - each * n, (n,) * each, rest // each)
                rest %= each
                continue
            pattern, repeats = room[free].pop()
            each = min(free // n, max(1, rest // repeats))
            now = min(repeats, rest // each)
            if repeats > now:
                room[free].append((pattern, repeats - now))
            has_room[free] = bool(room[free])
            put(free - each * n, pattern + (n,) * each, now)
            rest -= each * now
    return plan + [entry for entries in room.values() for entry in entries]


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): piece ``rank`` of a length belongs to the
    last row at or before it, one sequence further for each rank."""
    rows, used, sequence = [], {}, 0
    for pattern, repeats in plan:
        offset = 0
        for n in pattern:
            rows.append((n, used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + repeats
            offset += n
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Only longer documents are cut, into pieces of ``capacity`` tokens and a shorter last one.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A NULL
    or empty text is the end id alone; rows that repeat a doc_id are packed one by one.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity), "token-pieces") \
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    # A common length is ranked in salted parts, each starting where the earlier ones end.
    parts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = places(plan_packing(counts))
    # One sorted key for (length, rank): ranks stay below 2**44.
    keys = (table[:, 0] << 44) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch["length"].to_numpy() << 44) + batch["rank"].to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(table[at, 2] + key - keys[at]), pa.array(table[at, 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("place", F.row_number().over(order)).join(parts, ["length", "salt"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("first") + F.col("place") - 1).alias("rank"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
