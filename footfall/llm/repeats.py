"""Removal of long repeated byte strings with suffix arrays.

Every window of ``WINDOW`` bytes has an anchor: the position of the smallest hash of its short
substrings. Equal windows have equal anchors, so windows are compared only where their anchors'
hashes meet. Runs of windows with equal surroundings are settled by counting; the surroundings of
the others are sorted in suffix arrays, where equal windows become neighbours. Where too many
surroundings share an anchor, they are first cut into shorter pieces that share more than it. A suffix array is
built in two stages: suffixes smaller than their successors are sorted directly, the others are
induced from them by one scan over the buckets of first bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored
from footfall.llm.words import byte_sums, mix, substring_hashes, text_blocks

WINDOW = 200
GRAM = 32
#: Low bits that hold an anchor's position within a block, and so the longest text in bytes.
PLACE_BITS = 30
ARRAY_BYTES = 1 << 18
#: Surroundings of one anchor that are sorted together; more are cut into pieces.
TOGETHER = 512
#: Windows in a piece, from one cut to the next.
PIECES = (64, 16, 4, 1)


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one anchor: (text, first window, number of windows, the
    anchor's place after it, hash of the anchor, hash of all the run's bytes and that place)."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < WINDOW:
        return none, none, none, none, none, none
    if len(data) >> PLACE_BITS:
        raise ValueError(f"a text is longer than {1 << PLACE_BITS} bytes")
    sums = byte_sums(data)
    grams = substring_hashes(sums, np.arange(len(data) - GRAM + 1), GRAM)
    place = np.uint64((1 << PLACE_BITS) - 1)
    low = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    span, width = WINDOW - GRAM + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
    inside = np.flatnonzero(np.arange(len(low)) + WINDOW <= offsets[1:][text])
    if not len(inside):
        return none, none, none, none, none, none
    anchor, text = (low[inside] & place).astype(np.int64), text[inside]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(inside)))
    first, anchor, text = inside[start], anchor[start], text[start]
    whole = substring_hashes(sums, first, count + WINDOW - 1)
    whole = mix(whole + (anchor - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return text, first - offsets[text], count, anchor - first, grams[anchor].view(np.int64), whole.view(np.int64)


def suffix_array(text: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Positions of ``text`` ordered by their suffixes' first ``depth`` bytes. The last byte must
    be 0."""
    n = len(text)
    # A suffix is smaller than its successor if its first byte that differs from the next is.
    step = np.sign(text[1:].astype(np.int16) - text[:-1])
    following = np.where(step != 0, np.arange(n - 1), n)
    following = np.minimum.accumulate(following[::-1])[::-1]
    smaller = np.append(step[np.minimum(following, n - 2)] > 0, True)
    direct = np.flatnonzero(smaller)
    padded = np.append(text, np.zeros(depth, dtype=np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        parts = induced[byte]
        newest = np.concatenate(parts) if parts else direct[:0]
        parts = [newest]
        while len(newest):
            before = newest[newest > 0] - 1
            newest = before[(text[before] == byte) & ~smaller[before]]
            parts.append(newest)
        bucket = np.concatenate([*parts, direct[bounds[byte]:bounds[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            first = text[before]
            by_byte = np.argsort(first, kind="stable")
            values, start = np.unique(first[by_byte], return_index=True)
            for value, part in zip(values.tolist(), np.split(before[by_byte], start[1:])):
                induced[value].append(part)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it, up to ``depth``."""
    views = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)
    out = np.zeros(len(order), dtype=np.int64)
    for a in range(1, len(order), 4096):
        part = order[a:a + 4096]
        differs = views[part] != views[order[a - 1:a - 1 + len(part)]]
        out[a:a + 4096] = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    return out


def window_classes(surroundings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(surrounding, place, class) of every window; windows are equal if their classes are."""
    # Bytes move up by one, so that 0 separates; UTF-8 never uses 255.
    text = np.frombuffer(b"\xff".join(surroundings) + b"\xff", dtype=np.uint8) + np.uint8(1)
    begin = np.cumsum([0, *(len(s) + 1 for s in surroundings)])
    owner = np.repeat(np.arange(len(surroundings)), np.diff(begin))
    order = suffix_array(text)
    order = order[order + WINDOW < begin[1:][owner[order]]]
    same = common_prefixes(text, order) >= WINDOW
    kinds = np.cumsum(~same)
    # Windows of one repeated byte can be sorted in two places, before and after longer runs.
    change = np.append(np.flatnonzero(np.diff(text)), len(text) - 1)
    uniform = change[np.searchsorted(change, order)] >= order + WINDOW - 1
    kinds[uniform] = -text[order[uniform]].astype(np.int64)
    return owner[order], order - begin[owner[order]], kinds


def sorted_windows(rows: list[dict]) -> pa.RecordBatch:
    """Runs of windows that occur more than once among whole groups of surroundings."""
    owner, place, kinds = window_classes([r["bytes"] for r in rows])
    by_place = np.lexsort((place, owner))
    owner, place, kinds = owner[by_place], place[by_place], kinds[by_place]
    _, of, n = np.unique(kinds, return_inverse=True, return_counts=True)
    found = np.flatnonzero(n[of] > 1)
    new = np.ones(len(found), dtype=bool)
    new[1:] = (np.diff(found) > 1) | (np.diff(owner[found]) != 0)
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(found)))
    at = found[start]
    return pa.RecordBatch.from_arrays(
        [pa.array([rows[o][c] for o in owner[at]], pa.int64()) for c in ("anchor", "whole")]
        + [pa.array(place[at].astype(np.int32)), pa.array(length.astype(np.int32))], names=["anchor", "whole", "place", "n"])


def sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill suffix arrays of about ``ARRAY_BYTES`` with whole groups."""
    rows, size, last = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if size > ARRAY_BYTES and row["anchor"] != last:
                yield sorted_windows(rows)
                rows, size = [], 0
            rows.append(row)
            size, last = size + len(row["bytes"]), row["anchor"]
    if rows:
        yield sorted_windows(rows)


def _hash(*parts: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(b"".join(parts), digest_size=8).digest(), "little", signed=True)


def cut_pieces(data: bytes, at: int, width: int) -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """Pieces of a surrounding that each hold the windows which start up to ``width`` places apart,
    counted from the anchor: (hash of what all such windows share, hash of the piece, first window,
    number of windows, the anchor's place after it, bytes)."""
    nearest = at - (len(data) - WINDOW)
    for r in range(nearest // width, at // width + 1):
        low, high = max(nearest, r * width), min(at, r * width + width - 1)
        first = at - high
        piece = data[first:at - low + WINDOW]
        shared = data[at - r * width:at - r * width - width + 1 + WINDOW]
        yield _hash(b"%d %d " % (width, r), shared), _hash(b"%d " % high, piece), first, high - low + 1, high, piece


def repeated_windows(surroundings: DataFrame, pieces: tuple[int, ...] = PIECES) -> DataFrame:
    """(anchor, whole, place, n): runs of ``n`` windows from ``place`` on that each occur more than
    once among the distinct surroundings of equal anchors. ``surroundings`` has anchor, whole, at
    (the anchor's place) and bytes.

    Up to ``TOGETHER`` surroundings of an anchor are sorted together. More are cut into pieces.
    Equal pieces count once, so what a common passage repeats becomes one piece, and only the
    pieces at its ends are cut again.
    """
    sizes = surroundings.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1")
    dealt = surroundings.join(sizes, "anchor")
    few = dealt.where(F.col("c") <= TOGETHER).select("anchor", "whole", "bytes") \
        .repartition("anchor").sortWithinPartitions("anchor")
    found = stored(few.mapInArrow(sort_groups, "anchor long, whole long, place int, n int"), "suffix-windows")
    many = dealt.where(F.col("c") > TOGETHER).select("anchor", "whole", "at", "bytes")
    if sizes.where(F.col("c") > TOGETHER).isEmpty():
        return found

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                rows = [(r["anchor"], r["whole"], *piece) for r in part.to_pylist()
                        for piece in cut_pieces(r["bytes"], r["at"], pieces[0])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.int32()] * 3 + [pa.binary()])],
                    names=["of_anchor", "of_whole", "anchor", "whole", "first", "n", "at", "bytes"])

    parts = stored(many.mapInArrow(cut, "of_anchor long, of_whole long, anchor long, whole long, first int, n int, at int, "
                                        "bytes binary"), "pieces")
    counts = stored(parts.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.first("n").alias("n"),
                                                         F.first("at").alias("at"), F.first("bytes").alias("bytes")), "equal-pieces")
    repeated = counts.where("copies > 1").select("anchor", "whole", F.lit(0).alias("place"), F.col("n").alias("length"))
    if len(pieces) > 1:
        inner = repeated_windows(counts.select("anchor", "whole", "at", "bytes"), pieces[1:])
        single = counts.where("copies = 1").select("anchor", "whole")
        repeated = repeated.union(inner.join(single, ["anchor", "whole"], "left_semi")
                                  .select("anchor", "whole", "place", F.col("n").alias("length")))
    return found.union(parts.drop("bytes").join(repeated, ["anchor", "whole"]).select(
        F.col("of_anchor").alias("anchor"), F.col("of_whole").alias("whole"), F.col("first") + F.col("place"), "length"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else in the corpus.

    Texts are their UTF-8 bytes, NULL is empty, and strings never cross texts. Returns one row per
    input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the
    remaining bytes) and spans (start and end of each run).
    """
    # Equal texts lose the same bytes, so positions belong to a text's hash, not to a document.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_a", F.xxhash64("text")).withColumn("text_b", F.xxhash64(F.lit(1), "text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_blocks(batch["text"]):
                text, first, count, at, anchor, whole = anchor_runs(data, offsets)
                of = pa.array(text + begin)
                yield pa.RecordBatch.from_arrays(
                    [batch["text_a"].take(of), batch["text_b"].take(of), pa.array(first.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(at.astype(np.int16)), pa.array(anchor), pa.array(whole)],
                    names=["text_a", "text_b", "first", "n", "at", "anchor", "whole"])

    found = texts.select("text", "text_a", "text_b").mapInArrow(
        runs, "text_a long, text_b long, first int, n int, at short, anchor long, whole long")
    met = found.groupBy("anchor").agg(F.count("*").alias("c"), F.min("whole").alias("x"), F.max("whole").alias("y")) \
        .where("c > 1").select("anchor", (F.col("x") < F.col("y")).alias("differ"))
    met = stored(found.join(met, "anchor"), "anchor-runs")
    groups = stored(met.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.first("differ").alias("differ"),
        F.min(F.struct("text_a", "text_b", "first", "n", "at")).alias("sample")), "equal-runs")

    # One sample of each distinct surrounding is cut from its text.
    cuts = groups.where("differ").groupBy("sample.text_a", "sample.text_b").agg(
        F.collect_list(F.struct("anchor", "whole", "sample.first", "sample.n", "sample.at")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch["text"], batch["cuts"]):
                data = text.as_buffer().to_pybytes()
                parts = parts.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[k] for p in parts], pa.int64()) for k in ("anchor", "whole")]
                    + [pa.array([p["at"] for p in parts], pa.int32()), pa.array([data[p["first"]:p["first"] + p["n"] + WINDOW - 1] for p in parts], pa.binary())],
                    names=["anchor", "whole", "at", "bytes"])

    surroundings = texts.select("text", "text_a", "text_b").join(cuts, ["text_a", "text_b"]).select("text", "cuts") \
        .mapInArrow(cut, "anchor long, whole long, at int, bytes binary").dropDuplicates(["anchor", "whole"])
    partly = repeated_windows(stored(surroundings, "surroundings"))

    full = groups.where("copies > 1").select("anchor", "whole", F.lit(0).alias("place"), F.col("sample.n").alias("length"))
    single = partly.join(groups.where("copies = 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    start = F.col("first") + F.col("place")
    spans = met.join(full.union(single.select("anchor", "whole", "place", F.col("n").alias("length"))), ["anchor", "whole"]) \
        .select("text_a", "text_b", start.alias("start"), (start + F.col("length") + (WINDOW - 1)).alias("end")).distinct() \
        .groupBy("text_a", "text_b").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if starts.is_valid:
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, ends.values.to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
                rows.append((len(data), int(gone.sum()), len(edges), hashlib.sha256(data[~gone].tobytes()).hexdigest(),
                             edges.tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())))))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["text_a", "text_b"], "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>")
