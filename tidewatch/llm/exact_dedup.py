"""Exact duplicate detection through content-defined chunk recipes.

White space is deleted from each text and the rest is cut where a rolling hash
of its content says so.  Chunks are deduplicated in a dictionary that checks
that every identifier stands for one content only.  A document is then the
ordered list of its chunk identifiers, and equal lists mean equal texts: long
texts move once, as chunks, and never again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.groups import join_groups
from tidewatch.llm.hashing import to_bytes
from tidewatch.llm.store import materialize

WHITE_SPACE = b" \t\n\v\f\r"
MIN_CHUNK, MEAN_BITS, MAX_CHUNK = 2048, 12, 65536
_WINDOW = 16
_BYTE_CODES = np.frombuffer(b"".join(blake2b(bytes([b]), digest_size=4).digest() for b in range(256)), np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end: a cut depends only on the bytes just before it."""
    if len(data) <= MIN_CHUNK:
        return [len(data)] if data else []
    ends, last = [], 0
    for start in range(0, len(data), 1 << 20):
        codes = _BYTE_CODES[np.frombuffer(data[start:start + (1 << 20) + _WINDOW - 1], np.uint8)]
        size = 1
        while size < _WINDOW:
            codes = codes[:-size] * np.uint32(0x9E3779B1 + 2 * size) + codes[size:] if len(codes) > size else codes[:0]
            size *= 2
        for cut in np.flatnonzero(codes >> np.uint32(32 - MEAN_BITS) == 0) + (start + _WINDOW):
            while cut - last > MAX_CHUNK:
                last += MAX_CHUNK
                ends.append(last)
            if cut - last >= MIN_CHUNK and cut < len(data):
                last = int(cut)
                ends.append(last)
    while len(data) - last > MAX_CHUNK:
        last += MAX_CHUNK
        ends.append(last)
    return [*ends, len(data)]


def chunks_of(text: str | None) -> tuple[bytes, list[bytes]]:
    """The text without white space, and its chunks."""
    data = to_bytes(text).translate(None, WHITE_SPACE)
    ends = chunk_ends(data)
    return data, [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def chunk_dictionary(docs: DataFrame, text: str, id_bytes: int) -> DataFrame:
    """Distinct (chunk identifier, chunk content) pairs; repeats are removed in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, bytes] = {}
            for value in batch.column(0):
                for chunk in chunks_of(value.as_py())[1]:
                    seen[chunk] = blake2b(chunk, digest_size=id_bytes).digest()
            yield pa.RecordBatch.from_pydict({"chunk_id": pa.array(seen.values(), pa.binary()),
                                              "chunk": pa.array(seen, pa.binary())})

    return docs.select(text).mapInArrow(run, "chunk_id binary, chunk binary").distinct()


def verified_id_bytes(docs: DataFrame, text: str = "text", id_bytes: int = 16) -> int:
    """The shortest identifier length, from ``id_bytes`` on, at which no two chunks share an identifier."""
    while id_bytes < 64:
        shared = chunk_dictionary(docs, text, id_bytes).groupBy("chunk_id").count().where("count > 1")
        if shared.isEmpty():
            break
        id_bytes = min(64, id_bytes * 2)
    return id_bytes


def recipes(docs: DataFrame, key: str, text: str, id_bytes: int) -> DataFrame:
    """One narrow row per document: length, digest of the whole text, and the ordered chunk identifiers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, digests, lists = [], [], []
            for value in batch.column(1):
                value = value.as_py()
                data, chunks = chunks_of(value)
                points.append(len(value or ""))
                digests.append(sha256(data).hexdigest())
                lists.append([blake2b(chunk, digest_size=id_bytes).digest() for chunk in chunks])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(points, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(lists, pa.list_(pa.binary()))], ["key", "n_points", "text_sha256", "recipe"])

    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("n_points", T.LongType()),
        T.StructField("text_sha256", T.StringType()), T.StructField("recipe", T.ArrayType(T.BinaryType()))])
    return docs.select(F.col(key).alias("key"), text).mapInArrow(run, schema)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", id_bytes: int = 16) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Returns one row per input row: ``key``, ``keep_key`` (the row that stays:
    most characters, then the smallest key, a null key last), ``group_size``,
    ``kept`` and ``text_sha256``.  Of rows that repeat the kept key, one is
    kept.  Null texts count as empty, and all empty texts are one group.
    """
    table = materialize(
        recipes(docs, key, text, verified_id_bytes(docs, text, id_bytes))
        .withColumn("row", F.monotonically_increasing_id()), "recipes")
    order = F.struct((-F.col("n_points")).alias("n"), F.col("key").isNull().alias("no_key"), F.col("key").alias("key"),
                     F.col("row").alias("row"))
    groups = table.groupBy("recipe").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.withColumn("members", F.col("group_size"))
    return join_groups(table, groups, ["recipe"], table.count()).select(
        F.col("key").alias(key), F.col("best.key").alias("keep_key"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
