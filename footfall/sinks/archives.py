"""Single-member ZIP archives of CSV, one per product and quarter, written and read on executors.

Spark has no ZIP codec, so archives are produced by tasks: rows are shuffled by quarter and
sorted within each task, and ``mapInArrow`` streams each quarter's rows, batch by batch, into its
archive. A task holds one Arrow batch at a time, never a whole quarter. Reading lists the archive
paths (without their content) and lets each task stream its archives' CSV back as Arrow batches.
The destination is a folder every executor can write: a shared mount, or a filesystem URI
(``s3://``, ``hdfs://``, ``file://``) opened through ``pyarrow.fs`` on the executors.

Parquet or gzip CSV (``footfall.sinks.publish``) stays the scalable default; an archive is one
file per quarter and so is written by one task.
"""

from __future__ import annotations

import io
import os
import re
import zipfile

import pyarrow as pa
import pyarrow.csv as pacsv
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT = T.StructType([T.StructField("quarter", T.StringType()),
                       T.StructField("path", T.StringType()),
                       T.StructField("rows", T.LongType())])


def archive_name(folder: str, product: str, quarter: str) -> str:
    return f"{folder.rstrip('/')}/{product}_{quarter}.csv.zip"


def _filesystem(uri: str):
    """A pyarrow filesystem and path for a URI (``s3a://`` is read as ``s3://``)."""
    return pafs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", uri))


def _open_output(path: str, attempt: str):
    """(binary stream, finish) for writing an archive so that it appears only when complete.

    A plain path is written to an attempt-specific temporary file and renamed on finish; a URI
    (``s3://``, ``hdfs://``, ``file://``) is written through its filesystem, whose upload
    becomes visible when the stream closes.
    """
    if "://" in path:
        fs, key = _filesystem(path)
        fs.create_dir(key.rsplit("/", 1)[0], recursive=True)
        stream = fs.open_output_stream(key)
        return stream, stream.close
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = f"{path}.{attempt}.tmp"
    fh = open(tmp, "wb")

    def finish() -> None:
        fh.close()
        os.replace(tmp, path)

    return fh, finish


def _open_input(path: str):
    """A seekable binary file for an archive listed by Spark (``file:`` or another scheme)."""
    if path.startswith("file:"):
        return open(re.sub(r"^file:(//)?", "", path), "rb")
    fs, key = _filesystem(path)
    return fs.open_input_file(key)


def export_archives(df: DataFrame, folder: str, product: str, sort_by: list[str],
                    column: str = "quarter") -> DataFrame:
    """Write ``<folder>/<product>_<quarter>.csv.zip`` per quarter; returns (quarter, path, rows).

    Lazy: the archives are written when the returned DataFrame is evaluated.
    """
    data_cols = [c for c in df.columns if c != column]
    arranged = df.repartition(F.col(column)) \
        .sortWithinPartitions(F.col(column), *[F.asc_nulls_last(k) for k in sort_by]) \
        .select(column, *[F.col(c).cast("string").alias(c) for c in data_cols])

    def write(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else "local"
        current, zf, member, count, finish = None, None, None, 0, None
        results = []

        def close():
            if zf is not None:
                member.close()
                zf.close()
                # The archive appears under its name only once complete; a retried or
                # speculative attempt writes its own temporary file or upload.
                finish()
                results.append((current, archive_name(folder, product, current), count))

        for batch in batches:
            quarters = batch.column(0).to_pylist()
            start = 0
            while start < batch.num_rows:
                q = quarters[start]
                end = start
                while end < batch.num_rows and quarters[end] == q:
                    end += 1
                if q != current:
                    close()
                    current, count = q, 0
                    stream, finish = _open_output(archive_name(folder, product, q), attempt)
                    zf = zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_DEFLATED,
                                         compresslevel=9)
                    member = zf.open(f"{product}_{q}.csv", "w", force_zip64=True)
                    header = ",".join(data_cols) + "\n"
                    member.write(header.encode("utf-8"))
                part = batch.slice(start, end - start).drop_columns([column])
                buf = io.BytesIO()
                pacsv.write_csv(part, buf, pacsv.WriteOptions(include_header=False))
                member.write(buf.getvalue())
                count += end - start
                start = end
        close()
        if results:
            yield pa.RecordBatch.from_pylist(
                [{"quarter": q, "path": p, "rows": n} for q, p, n in results],
                schema=pa.schema([("quarter", pa.string()), ("path", pa.string()),
                                  ("rows", pa.int64())]))

    return arranged.mapInArrow(write, RESULT)


def read_archives(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Read every archive matching a path glob into one table with the given schema.

    Each member is parsed as text and then cast to the schema on the JVM side.
    """
    paths = spark.read.format("binaryFile").load(pattern).select("path")
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    names = [f.name for f in schema.fields]

    def read(batches):
        for batch in batches:
            for p in batch.column(0).to_pylist():
                with _open_input(p) as fh, zipfile.ZipFile(fh) as zf:
                    for member in zf.namelist():
                        with zf.open(member) as text_file:
                            reader = pacsv.open_csv(text_file, convert_options=pacsv.ConvertOptions(
                                column_types={n: pa.string() for n in names},
                                strings_can_be_null=True, quoted_strings_can_be_null=False))
                            for b in reader:
                                yield b.select(names)

    text = paths.repartition(F.col("path")).mapInArrow(read, text_schema)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
