"""Feature rows from many stored ``.npy`` matrices.

Files are listed by Spark's ``binaryFile`` source, so they are spread over tasks. Small files are read by it,
too, and decoded with NumPy inside a task (``allow_pickle=False``). A file over ``range_bytes`` is cut into ranges of
rows, each a task of its own: the task reads the header and its own bytes only, so a matrix may be far larger than
the memory of a task. Ranges are read through a local or mounted path, or a store that ``pyarrow`` can open. Every
matrix row becomes one row. Zero-length files are skipped by Spark's file listing and yield no rows.
"""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARSED_SCHEMA = "file string, row_index bigint, features array<double>, nan_at array<boolean>, reason string"
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
MAGIC = b"\x93NUMPY"
#: Bytes of a file that one task reads, and rows that it holds at once.
RANGE_BYTES, RANGE_ROWS = 128 * 1024 * 1024, 10_000


def _decode(name: str, content: bytes) -> tuple[np.ndarray | None, str | None]:
    if content is None or len(content) == 0:
        return None, "empty_file"
    if not bytes(content[:6]) == MAGIC:
        return None, "not_npy"
    try:
        arr = np.load(io.BytesIO(content), allow_pickle=False)
    except ValueError as err:
        return None, "pickled_array" if "pickle" in str(err).lower() else "not_npy"
    except Exception:
        return None, "not_npy"
    if not isinstance(arr, np.ndarray):
        return None, "not_npy"
    if arr.dtype.kind not in "iuf":
        return None, "not_numeric"
    if arr.ndim != 2:
        return None, "not_two_dimensional"
    return arr.astype("float64", copy=False), None


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = posixpath.basename(path)
            arr, reason = _decode(name, content)
            if reason is not None:
                yield pd.DataFrame({"file": [name], "row_index": [None], "features": [None], "nan_at": [None],
                                    "reason": [reason]})
                continue
            yield pd.DataFrame({"file": name, "row_index": np.arange(arr.shape[0], dtype="int64"),
                                "features": list(arr), "nan_at": list(np.isnan(arr)), "reason": None})


def _open(path: str):
    """A file that can be read from any position."""
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return open("/" + rest.lstrip("/") if separator else path, "rb")
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def _header(file, length: int) -> tuple[np.dtype | None, tuple[int, ...], bool, int, str | None]:
    """Type, shape, column order and place of the numbers of a ``.npy`` file, or the reason to reject it."""
    try:
        version = np.lib.format.read_magic(file)
        read = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        shape, by_column, kind = read(file)
    except ValueError:
        return None, (), False, 0, "not_npy"
    reason = ("pickled_array" if kind.hasobject else "not_numeric" if kind.kind not in "iuf"
              else "not_two_dimensional" if len(shape) != 2 else None)
    if reason is None and file.tell() + shape[0] * shape[1] * kind.itemsize > length:
        reason = "not_npy"
    return kind, shape, by_column, file.tell(), reason


def _read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decode one range of rows of a large file, some thousand rows at a time."""
    for batch in batches:
        for path, length, piece, pieces in batch.itertuples(index=False):
            with _open(path) as file:
                kind, shape, by_column, begin, reason = _header(file, length)
                name = posixpath.basename(path)
                if reason is not None:
                    if piece == 0:
                        yield pd.DataFrame({"file": [name], "row_index": [None], "features": [None], "nan_at": [None], "reason": [reason]})
                    continue
                rows, width = shape
                first, last = rows * piece // pieces, rows * (piece + 1) // pieces
                for start in range(first, last, RANGE_ROWS):
                    count = min(RANGE_ROWS, last - start)
                    # the numbers of a row lie together, or those of a column
                    spans = [(column * rows + start, count) for column in range(width)] if by_column else [(start * width, count * width)]
                    parts = []
                    for place, size in spans:
                        file.seek(begin + place * kind.itemsize)
                        parts.append(np.frombuffer(file.read(size * kind.itemsize), kind))
                    part = np.stack(parts, axis=1) if by_column else parts[0].reshape(count, width)
                    part = part.astype("float64")
                    yield pd.DataFrame({"file": name, "row_index": np.arange(start, start + count, dtype="int64"),
                                        "features": list(part), "nan_at": list(np.isnan(part)), "reason": None})


def parse_npy_files(spark: SparkSession, folder: str, pattern: str = "*.npy", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(file, row_index, features, reason)``: one row per matrix row of each readable file, and
    one row with a reason (and NULL features) per rejected file."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    parsed = files.where(F.col("length") <= range_bytes).select("path", "content").mapInPandas(_parse, PARSED_SCHEMA)
    large = files.where(F.col("length") > range_bytes).select("path", "length", F.ceil(F.col("length") / range_bytes).cast("int").alias("pieces"))
    ranges = large.agg(F.sum("pieces")).first()[0]
    if ranges:
        pieces = large.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), "pieces")
        parsed = parsed.unionAll(pieces.repartition(ranges).mapInPandas(_read_ranges, PARSED_SCHEMA))
    # Arrow reads NaN inside returned arrays as missing, so NaN slots travel as a mask
    restored = F.transform("features", lambda x, i: F.when(F.get(F.col("nan_at"), i), F.lit(float("nan"))).otherwise(x))
    return parsed.select("file", "row_index", restored.alias("features"), "reason")


def ingest_npy(spark: SparkSession, folder: str, out: str, files_per_batch: int = 16,
               range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Decode every ``.npy`` file under ``folder`` in one pass, writing accepted rows and rejected
    files (with their reason) as two partitions of ``out``; returns the accepted rows.

    Arrow batches are capped at ``files_per_batch`` files while the pass runs, so a batch never
    holds more than that many file contents.
    """
    previous = spark.conf.get(BATCH_SETTING, None)
    spark.conf.set(BATCH_SETTING, str(files_per_batch))
    try:
        parsed = parse_npy_files(spark, folder, range_bytes=range_bytes)
        (parsed.withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
         .write.partitionBy("outcome").parquet(out))
    finally:
        if previous is None:
            spark.conf.unset(BATCH_SETTING)
        else:
            spark.conf.set(BATCH_SETTING, previous)
    return _read_outcome(spark, out, "accepted").select("file", "row_index", "features")


def _read_outcome(spark: SparkSession, out: str, outcome: str) -> DataFrame:
    return spark.read.schema(f"{PARSED_SCHEMA}, outcome string").parquet(out).where(F.col("outcome") == outcome)


def rejected_files(spark: SparkSession, out: str) -> DataFrame:
    return _read_outcome(spark, out, "rejected").select("file", "reason")
