"""Pack tokenised documents into sequences of a fixed length.

Only documents longer than a sequence are cut.  The plan is made on the counts
of piece lengths, so its size depends on the sequence length and not on the
corpus: first combinations of one, two or three lengths that fill a gap exactly
are used up as often as pieces are available, then best fit places the rest.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.store import materialize

# The split pattern published with the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary's control token and its id: recognised inside texts, as the vocabulary's own library does.
SPECIAL = ("<|endoftext|>", 50256)
_SPACE_IN_SPACE = re.compile(r"\s \s")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes.

    No token crosses a space between two words, so texts are encoded word by
    word and the ids of known words are remembered.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.model = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        name, number = SPECIAL
        return np.array([number], "<u4").tobytes().join(map(self.ordinary, text.split(name)))

    def ordinary(self, text: str) -> bytes:
        if _SPACE_IN_SPACE.search(text):
            words = _WORD_START.split(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + word for word in rest]]
        known, out = self.known, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= 300_000:
                    known.clear()
                ids = np.array(self.model.encode_ordinary(word), "<u4").tobytes()
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    """One row per piece: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and the writing ``task``.

    ``ranks`` is the content of a vocabulary file in rank format.  The first
    piece of a long document takes the remainder, all others are full.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for batch in batches:
            rows, columns = [], defaultdict(list)
            for row, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    for name, item in (("piece", piece), ("start", a), ("length", b - a),
                                       ("ids_crc32", crc32(ids[4 * a:4 * b]))):
                        columns[name].append(item)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns["piece"], pa.int32()),
                 *[pa.array(columns[name], pa.int64()) for name in ("start", "length", "ids_crc32")]],
                ["key", "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
        *[T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")]])
    pieces = docs.select(F.col(key).alias("key"), text).mapInArrow(run, schema)
    return materialize(pieces.withColumn("task", F.spark_partition_id()), "pieces")


def exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``; fewest and longest first."""
    if gap == 0:
        return ()
    if counts[gap]:
        return (gap,)
    there = counts[:gap + 1] > 0
    pairs = np.flatnonzero(there & there[::-1])
    for first in pairs[::-1]:
        if 2 * first != gap or counts[first] > 1:
            return int(first), int(gap - first)
    for first in np.flatnonzero(there)[::-1]:
        rest = gap - int(first)
        both = there[:rest + 1] & there[:rest + 1][::-1]
        for second in np.flatnonzero(both)[::-1]:
            found = (int(first), int(second), rest - int(second))
            if all(counts[n] >= found.count(n) for n in found):
                return found
    return None


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences use each; every piece is used once."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    left: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            fill = exact_fill(counts, capacity - length)
            counts[length] += 1
            if fill is None:
                left[length] = int(counts[length])
                counts[length] = 0
                break
            pattern = (length, *fill)
            times = min(int(counts[n]) // pattern.count(n) for n in set(pattern))
            for n in pattern:
                counts[n] -= times
            plan.append((pattern, times))
    open_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, count in left.items():
        while count:
            space = min((s for s, found in open_by_space.items() if s >= length and found), default=None)
            if space is None:
                each = min(capacity // length, count)
                pattern, times = (length,) * each, count // each
                used = times * each
            else:
                pattern, times = open_by_space[space].pop()
                used = min(times, count)
                if times > used:
                    open_by_space[space].append((pattern, times - used))
                pattern, times = (*pattern, length), used
            open_by_space[capacity - sum(pattern)].append((pattern, times))
            count -= used
    return plan + [found for group in open_by_space.values() for found in group]


def slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: runs of consecutive ranks to runs of consecutive sequences."""
    rows, used, sequence = [], defaultdict(int), 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Assign every piece of every document a place in a sequence of at most ``capacity`` tokens.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  A null text is an empty document: just the
    end token.  The control token's string in a text becomes the control token.
    """
    pieces = token_pieces(docs, ranks, capacity, end_id, key, text)
    per_task = pieces.groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = slots(packing_plan(histogram, capacity))
    codes = (places["length"].to_numpy(np.int64) << 44) + places["rank"].to_numpy(np.int64)
    sequences, offsets, firsts = (places[c].to_numpy(np.int64) for c in ("sequence", "offset", "rank"))
    ahead = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "task").orderBy("key", "start", "ids_crc32")
    ranked = (pieces.join(first, ["length", "task"])
              .withColumn("rank", F.col("first") + F.row_number().over(within) - 1)
              .select("key", "piece", "start", "length", "ids_crc32", "rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("rank").to_numpy(np.int64)
            slot = np.searchsorted(codes, (batch["length"].to_numpy(np.int64) << 44) + rank, "right") - 1
            yield batch.assign(sequence_id=sequences[slot] + rank - firsts[slot], offset=offsets[slot])

    schema = T.StructType([*ranked.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInPandas(place, schema).withColumnRenamed("key", key)
