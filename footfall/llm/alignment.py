"""How two tokenizers cut the same texts: aligned groups, and which tokens end together how often.

A byte-level vocabulary (A) and a piece vocabulary with byte fallback (B) read the same bytes. The
offsets where tokens of both end cut a text into groups. Most groups are one token of each side
with the same bytes: these are counted in one vector over A's vocabulary, whose partners an array
made beforehand names. Only the last tokens of the other groups are counted as pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

#: Characters that the byte-level vocabulary takes as white space.
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                         0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: Neither vocabulary joins what stands before and after the blank that ends a word.
WORD_BORDER = re.compile(f"(?<=[^{WHITE}])(?= )")
ENDS_WHITE = re.compile(f"[{WHITE}]$")
BLANK = "\u2581"
KNOWN_CHUNKS = 300_000
TOGETHER = 5_000
ROWS = 64
COUNTED_ROWS = 1000


def byte_level_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves,
    the others for code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, and the alignment of every chunk of text met so far.

    A chunk is a word with the blank before it. Tokens of neither side cross its borders, so each
    distinct chunk is encoded and aligned once.
    """

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        letters = byte_level_letters()
        special = {t["content"] for t in json.loads(self.a.to_str())["added_tokens"]}
        names = {i: t for t, i in self.a.get_vocab().items()}
        self.bytes_a = [t.encode() if t in special else bytes(letters[c] for c in t)
                        for t in (names.get(i, "") for i in range(max(names) + 1))]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
            raise ValueError("the piece vocabulary joins words")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        plain = [i for i in range(len(pieces)) if not self.b.is_control(i) and not self.b.is_unknown(i)]
        place = {self.bytes_b[i]: i for i in sorted(plain, key=lambda i: not self.b.is_byte(i))}
        #: B's token with the same bytes as each of A's, or -1.
        self.same = np.array([place.get(t, -1) for t in self.bytes_a], dtype=np.int64)
        self.exact_names = [f"{i}|{j}" for i, j in enumerate(self.same.tolist())]
        #: For each chunk: its tokens of A and of B, groups, tokens in exact groups, other last pairs.
        self.known: dict[str, tuple[int, int, str | None, bytes, bytes]] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Align chunks that follow each other as one text; all but the last end with a word."""
        text = "".join(chunks)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # B adds the first blank itself, except before nothing.
        b = self.b.encode(text[1:], num_threads=1) or [self.b.piece_to_id(BLANK)]
        data = text.encode()
        if not (b"".join(map(self.bytes_a.__getitem__, a)) == data == b"".join(map(self.bytes_b.__getitem__, b))):
            if len(chunks) == 1:
                self.known[text] = 0, 0, None, b"", b""
            else:
                for chunk in chunks:
                    self._learn([chunk])
            return
        ids_a, ids_b = np.array(a), np.array(b)
        ends, at_a, at_b = np.intersect1d(np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b]),
                                          assume_unique=True, return_indices=True)
        last_a, last_b = ids_a[at_a], ids_b[at_b]
        from_a, from_b = (np.append(0, at[:-1] + 1) for at in (at_a, at_b))
        exact = (from_a == at_a) & (from_b == at_b) & (self.same[last_a] == last_b)
        names = list(map(self.exact_names.__getitem__, last_a.tolist()))
        rest = np.flatnonzero(~exact)
        for i, *(w, x, y, z) in zip(rest.tolist(), *(c[rest].tolist() for c in (from_a, at_a + 1, from_b, at_b + 1))):
            names[i] = f"{','.join(map(str, a[w:x]))}|{','.join(map(str, b[y:z]))}"
        # Where each chunk's part ends in every one of these lists.
        stops = np.searchsorted(ends, np.cumsum([len(c.encode()) for c in chunks])) + 1
        n_exact = np.append(0, np.cumsum(exact))[stops]
        singles = last_a[exact].astype(np.int32).tobytes()
        pairs = (last_a << 32 | last_b)[rest].tobytes()
        before = 0, 0, 0, 0, 0
        for chunk, *stop in zip(chunks, *(c.tolist() for c in (
                at_a[stops - 1] + 1, at_b[stops - 1] + 1, stops, n_exact * 4, (stops - n_exact) * 8))):
            self.known[chunk] = (stop[0] - before[0], stop[1] - before[1], ";".join(names[before[2]:stop[2]]),
                                 singles[before[3]:stop[3]], pairs[before[4]:stop[4]])
            before = stop

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes, bytes]]:
        """(tokens of A, tokens of B, groups as text, A's tokens in exact groups, last pairs of the
        others) of each text."""
        if len(self.known) > KNOWN_CHUNKS:
            # The chunks met first are the common ones.
            self.known = dict(islice(self.known.items(), KNOWN_CHUNKS // 8))
        split = [WORD_BORDER.split(" " + t) if t else [] for t in texts]
        fresh = sorted(set().union(*split).difference(self.known))
        inner = [c for c in fresh if not ENDS_WHITE.search(c)]
        for i in range(0, len(inner), TOGETHER):
            self._learn(inner[i:i + TOGETHER])
        for chunk in fresh:
            if chunk not in self.known:
                self._learn([chunk])
        for chunks in split:
            n_a, n_b, groups, exact, others = zip(*map(self.known.__getitem__, chunks)) if chunks else [(None,)] * 5
            if None in groups:
                yield 0, 0, "", b"", b""
            else:
                yield sum(n_a), sum(n_b), ";".join(groups), b"".join(exact), b"".join(others)


_LOADED: dict[tuple[str, str], Aligner] = {}


def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two vocabularies, kept for the later tasks of a Python worker."""
    if (byte_file, piece_file) not in _LOADED:
        _LOADED[byte_file, piece_file] = Aligner(byte_file, piece_file)
    return _LOADED[byte_file, piece_file]


def exact_partners(byte_file: str, piece_file: str) -> np.ndarray:
    """B's token with the same bytes as each of A's, or -1. Frees the chunks that this worker's
    alignments have left."""
    both = aligner(byte_file, piece_file)
    both.known.clear()
    return both.same


def pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of ``rows`` rows at most, so that working memory follows a slice."""
    for whole in batches:
        for i in range(0, whole.num_rows, rows):
            yield whole.slice(i, rows)


def lists(parts: list[bytes], kind: type) -> pa.Array:
    """A list column of numbers from their bytes."""
    width = np.dtype(kind).itemsize
    offsets = np.cumsum([0, *(len(p) // width for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype=kind)))


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row begins and the last one ends."""
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(int)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Aligned documents, and how often each pair of tokens is linked in all of them.

    Two tokens are linked where they end together. The first table has one row per input row:
    doc_id, n_a, n_b, n_groups, groups_sha256 (of ``a1,a2|b1;a3|b2,b3``), exact and others (the
    links); a text that is NULL, empty or not reproduced byte by byte by both sides has no tokens.
    The second has a, b and n.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for batch in pieces(batches, ROWS):
            n_a, n_b, digests, exact, others = [], [], [], [], []
            for a, b, groups, same, rest in both.align(batch["text"].to_pylist()):
                n_a.append(a)
                n_b.append(b)
                digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                exact.append(same)
                others.append(rest)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(digests, pa.string()),
                 lists(exact, np.int32), lists(others, np.int64)],
                names=["doc_id", "n_a", "n_b", "groups_sha256", "exact", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {kind}, n_a long, n_b long, groups_sha256 string, exact array<int>, others array<long>"), "aligned")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = exact_partners(byte_file, piece_file)
        exact = np.zeros(len(same), dtype=np.int64)

        def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (a, b, n)], names=["a", "b", "n"])

        for batch in pieces(batches, COUNTED_ROWS):
            exact += np.bincount(flat(batch["exact"])[0], minlength=len(exact))
            pairs, n = np.unique(flat(batch["others"])[0], return_counts=True)
            yield rows(pairs >> 32, pairs & 0xFFFFFFFF, n)
        used = np.flatnonzero(exact)
        yield rows(used, same[used], exact[used])

    links = found.select("exact", "others").mapInArrow(count, "a long, b long, n long") \
        .groupBy("a", "b").agg(F.sum("n").alias("n"))
    return found.withColumn("n_groups", F.size("exact") + F.size("others")), stored(links, "links")


def score_links(found: DataFrame, links: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document: n_links, n_best (links whose pair is the most frequent of its B token, ties
    included) and count_sum (of the pairs' counts over the links), beside the other columns.

    The pairs go to every task: of two linked tokens one ends with the other, so there are no more
    of them than the two vocabularies have token endings, however large the corpus is.
    """
    table = links.select((F.col("a") * 2**32 + F.col("b")).alias("pair"), "b", "n").toArrow()
    pair, b, n = (table[c].to_numpy().astype(np.int64) for c in ("pair", "b", "n"))
    order = np.argsort(pair)
    pair, b, n = pair[order], b[order], n[order]
    most = np.zeros(int(b.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, b, n)
    shared = found.sparkSession.sparkContext.broadcast((pair, n, n == most[b]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        same = exact_partners(byte_file, piece_file)
        by_a = np.zeros(len(same), dtype=np.int64)
        hit = np.flatnonzero(same >= 0)
        keys = hit << 32 | same[hit]
        at = np.minimum(np.searchsorted(pair, keys), max(len(pair) - 1, 0))
        if len(pair):
            by_a[hit] = at
        for batch in pieces(batches, COUNTED_ROWS):
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            for name in ("exact", "others"):
                values, begin = flat(batch[name])
                if len(values):
                    at = by_a[values] if name == "exact" else np.searchsorted(pair, values)
                    for i, measure in enumerate((best, n)):
                        total = np.concatenate([[0], np.cumsum(measure[at].astype(np.int64))])
                        sums[i] += total[begin[1:]] - total[begin[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups")), batch["n_groups"], pa.array(sums[0]),
                 pa.array(sums[1]), batch["groups_sha256"]],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.withColumn("n_groups", F.col("n_groups").cast("long")).mapInArrow(
        score, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")
