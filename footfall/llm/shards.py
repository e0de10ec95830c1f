"""Token sequences in training order, in shards of fixed-size records.

A keyed permutation gives every sequence its place in the training order. Shards hold consecutive
places, each record takes the same number of bytes, and so a reader finds any place by arithmetic
and resumes anywhere with a sequential read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored
from footfall.llm.tokens import word_tokenizer
from footfall.llm.words import mix

END_ID = 1
PAD_ID = 0
ROWS = 200
ROUNDS = 6


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..n-1: a Feistel network over the next power of four, walked along
    its cycle until the value is below ``n``."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for r in range(ROUNDS):
            seed = np.uint64((key * 1_000_003 + r * 0x9E3779B97F4A7C15) % 2**64)
            left, right = right, left ^ (mix(right + seed) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def unpacked(record: bytes) -> bytes:
    """The ids of a packed record."""
    with pa.input_stream(pa.py_buffer(record), compression="zstd") as stream:
        return stream.read()


def token_sequences(docs: DataFrame, tokenizer_file: str, length: int) -> DataFrame:
    """The tokens of each input partition's documents, each followed by the end id, as sequences
    of ``length`` 16-bit ids; the last one of a partition is padded.

    Returns part, place (within the part), n_tokens and packed (the little-endian ids, compressed by
    zstd: storing and shuffling them takes about two thirds of the room).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        tokenizer, part = word_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        end, place, rest = END_ID.to_bytes(4, "little"), 0, np.zeros(0, dtype="<u2")

        def rows(sizes: list[int], data: np.ndarray) -> pa.RecordBatch:
            packed = [codec.compress(record.tobytes(), asbytes=True) for record in data.reshape(-1, length)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(sizes), pa.int32()),
                 pa.array(np.arange(place, place + len(sizes), dtype=np.int64)), pa.array(sizes, pa.int32()),
                 pa.array(packed, pa.binary())], names=["part", "place", "n_tokens", "packed"])

        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
                ids = np.frombuffer(b"".join(x + end for x in tokenizer.encode(batch["text"].to_pylist())), "<u4")
                if len(ids) and ids.max() > 65535:
                    raise ValueError("the vocabulary has ids beyond 16 bits")
                rest = np.concatenate([rest, ids.astype("<u2")])
                full = len(rest) // length
                if full:
                    yield rows([length] * full, rest[:full * length])
                    place, rest = place + full, rest[full * length:]
        if len(rest):
            yield rows([len(rest)], np.concatenate([rest, np.full(length - len(rest), PAD_ID, "<u2")]))
    return docs.select("text").mapInArrow(cut, "part int, place long, n_tokens int, packed binary")


def training_order(docs: DataFrame, tokenizer_file: str, length: int = 2048, key: int = 17,
                   per_shard: int = 4096, packed: bool = False) -> DataFrame:
    """Every token sequence at its place in the training order.

    Returns slot (0 to n-1, each once), shard, byte_offset (within the shard), n_tokens and tokens;
    each partition holds a range of whole shards in slot order, with ``spark.sql.shuffle.partitions``
    ranges at most. NULL and empty texts are the end id alone. With ``packed``, the column packed
    holds the tokens as :func:`token_sequences` compressed them, which :func:`write_shards` reads too.
    """
    cut = stored(token_sequences(docs, tokenizer_file, length), "token-sequences")
    parts = cut.groupBy("part").agg(F.count("*").alias("n"))
    n = parts.agg(F.sum("n")).first()[0] or 0
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), n, key))

    @F.pandas_udf("binary")
    def tokens(records: pd.Series) -> pd.Series:
        return records.map(unpacked)

    record, n_shards = 2 * length, max(1, -(-n // per_shard))
    ranges = min(n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # One row for each input partition: sent to the tasks, so that the tokens are shuffled only once.
    ordered = cut.join(F.broadcast(first), "part") \
        .select(slot(F.col("first") + F.col("place")).alias("slot"), "n_tokens", "packed") \
        .select("slot", F.floor(F.col("slot") / per_shard).alias("shard"),
                (F.col("slot") % per_shard * record).alias("byte_offset"), "n_tokens", "packed") \
        .repartitionById(ranges, F.floor(F.col("shard") * ranges / n_shards).cast("int")).sortWithinPartitions("slot")
    if packed:
        return ordered
    return ordered.select("slot", "shard", "byte_offset", "n_tokens", tokens("packed").alias("tokens"))


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path there."""
    if re.match(r"[A-Za-z][\w+.-]*:/", folder):
        return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", re.sub(r"^file:/(?!/)", "file:///", folder)))
    return fs.LocalFileSystem(), folder


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write each shard of :func:`training_order` as one file of fixed-size records.

    ``folder`` is a path or URI that every executor reaches. A shard appears under its name only
    when complete, so a repeated task replaces it whole. Returns shard, path, n_sequences, n_tokens
    (without padding) and n_bytes.
    """
    column = "packed" if "packed" in ordered.columns else "tokens"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        out, draft, current, rows, ids, size = None, "", None, 0, 0, 0

        def finish() -> pa.RecordBatch:
            out.close()
            system.move(draft, f"{root}/{shard_name(current)}")
            return pa.RecordBatch.from_pydict({
                "shard": [current], "path": [f"{folder}/{shard_name(current)}"], "n_sequences": [rows],
                "n_tokens": [ids], "n_bytes": [size]})

        for batch in batches:
            for shard, n, tokens in zip(*(batch[c].to_pylist() for c in ("shard", "n_tokens", column))):
                if shard != current:
                    if out is not None:
                        yield finish()
                    draft, current, rows, ids, size = f"{root}/.{uuid.uuid4().hex}", shard, 0, 0, 0
                    out = system.open_output_stream(draft)
                if column == "packed":
                    tokens = unpacked(tokens)
                out.write(tokens)
                rows, ids, size = rows + 1, ids + n, size + len(tokens)
        if out is not None:
            yield finish()
    return stored(ordered.select("shard", "n_tokens", column).mapInArrow(
        write, "shard long, path string, n_sequences long, n_tokens long, n_bytes long"), "shard-manifest")


def read_sequences(folder: str, first_slot: int, n: int, length: int = 2048, per_shard: int = 4096) -> np.ndarray:
    """Up to ``n`` sequences from ``first_slot`` on, in training order, as rows of ids."""
    system, root = file_system(folder)
    found, record = [], 2 * length
    while n > 0:
        shard, place = divmod(first_slot, per_shard)
        path = f"{root}/{shard_name(shard)}"
        if system.get_file_info(path).type == fs.FileType.NotFound:
            break
        with system.open_input_file(path) as file:
            file.seek(place * record)
            data = file.read(min(n, per_shard - place) * record)
        if not data:
            break
        found.append(np.frombuffer(data, "<u2").reshape(-1, length))
        first_slot, n = first_slot + len(found[-1]), n - len(found[-1])
    return np.concatenate(found) if found else np.zeros((0, length), "<u2")
