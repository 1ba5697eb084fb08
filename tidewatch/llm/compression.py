"""Compress vectors to short codes with one small codebook for each part.

Vectors are cut into equal parts, and each part becomes the number of the
nearest entry in its codebook.  Codebooks are learned in rounds: assign every
part, then move every entry to the mean of its parts.

Most parts keep their entry from round to round, and a bound shows it without a
search.  When all entries are compared with a part, the distance to the
second nearest is kept as a lower bound for all others, with the round it was
found in.  Later, the other entries can have come closer by no more than their
net displacement since that round: the norm of the sum of their moves, read
from the codebooks of both rounds, which is less than the sum of the moves'
norms.  Only parts whose own entry isn't nearer than that are compared again.
All distances are exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.store import discard, materialize
from tidewatch.llm.vectors import lists, matrix, scaled_vectors

# Squared distances of larger components would not be exact in double precision.
LARGEST = 1 << 23
ROWS = 2048


@dataclass(frozen=True)
class Compressed:
    """``codes`` has one row per vector; ``codebooks`` has the final entries by part, entry and position."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        return sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def squared_distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Of every row to every entry."""
    a, b = part.astype(np.float64), entries.astype(np.float64)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def displacement(history: np.ndarray, position: int) -> np.ndarray:
    """How far the entries of one codebook have moved since each earlier round, by round and entry."""
    moved = history[-1, position] - history[:, position]
    return np.sqrt((moved.astype(np.float64) ** 2).sum(axis=2))


def farthest_other(moved: np.ndarray) -> np.ndarray:
    """For each round and entry, the largest displacement among all other entries."""
    if moved.shape[1] == 1:
        return np.zeros_like(moved)
    order = np.argsort(moved, axis=1)
    top, second = order[:, -1:], order[:, -2:-1]
    out = np.repeat(np.take_along_axis(moved, top, axis=1), moved.shape[1], axis=1)
    np.put_along_axis(out, top, np.take_along_axis(moved, second, axis=1), axis=1)
    return out


def assign(x: np.ndarray, history: np.ndarray, code: np.ndarray, bound: np.ndarray,
           stamp: np.ndarray) -> tuple[np.ndarray, int]:
    """Bring ``code``, ``bound`` and ``stamp`` (rows by parts) up to the latest codebooks, in place.

    Returns the squared distances and how many parts were compared with all
    entries.  A negative ``stamp`` marks a part that never was.
    """
    now, parts = len(history) - 1, history.shape[1]
    x = x.reshape(len(x), parts, -1)
    error, compared = np.empty((len(x), parts), np.int64), 0
    for position in range(parts):
        part, entries = x[:, position], history[now, position]
        own, since = code[:, position], stamp[:, position]
        distance = ((part - entries[own]) ** 2).sum(axis=1)
        near = bound[:, position] - farthest_other(displacement(history, position))[since, own]
        # The margin covers rounding, and ties are always compared.
        again = np.flatnonzero((since < 0) | (np.sqrt(distance) >= near - 1e-6 * (1 + np.abs(near))))
        compared += len(again)
        if len(again):
            found = squared_distances(part[again], entries)
            nearest = np.argmin(found, axis=1)
            rows = np.arange(len(again))
            distance[again] = found[rows, nearest]
            found[rows, nearest] = np.inf
            code[again, position], stamp[again, position] = nearest, now
            bound[again, position] = np.sqrt(found.min(axis=1))
        error[:, position] = distance
    return error, compared


def assigned(table: DataFrame, history: np.ndarray) -> DataFrame:
    """The vectors with their codes, bounds and stamps after one more round."""
    parts = history.shape[1]
    known = "code" in table.columns
    state = {"code": T.ShortType(), "bound": T.DoubleType(), "stamp": T.ShortType()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                x = matrix(batch.column("x"))
                if known:
                    code, bound, stamp = (matrix(batch.column(name)).copy() for name in state)
                else:
                    code, bound, stamp = (np.full((len(x), parts), fill, kind) for fill, kind in (
                        (0, np.int16), (0.0, np.float64), (-1, np.int16)))
                error, compared = assign(x, history, code, bound, stamp)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("x"), lists(code), lists(bound), lists(stamp),
                     pa.array(error.sum(axis=1)), pa.array([compared] + [0] * (len(x) - 1), pa.int64())],
                    ["row", "x", *state, "error", "compared"])

    schema = T.StructType([table.schema["row"], table.schema["x"], *[T.StructField(name, T.ArrayType(kind)) for name, kind in state.items()],
                           T.StructField("error", T.LongType()), T.StructField("compared", T.LongType())])
    return table.select("row", "x", *(state if known else ())).mapInArrow(run, schema)


def moved_entries(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; entries without parts stay.

    Each task adds up its own parts first, so what is shuffled has the size of the codebooks.
    """
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column("x")).reshape(-1, width)
            slot = (matrix(batch.column("code")).astype(np.int64) + np.arange(parts) * entries).ravel()
            order = np.argsort(slot, kind="stable")
            slots, first = np.unique(slot[order], return_index=True)
            counted = np.column_stack((x, np.ones(len(x), np.int64)))
            total[slots] += np.add.reduceat(counted[order], first, axis=0)
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), lists(total[used])], ["slot", "sums"])

    sums = table.select("x", "code").mapInArrow(run, "slot long, sums array<long>").groupBy("slot").agg(
        *[F.sum(F.col("sums")[at]).alias(f"s{at}") for at in range(width + 1)])
    out = codebooks.reshape(-1, width).copy()
    for slot, *total, count in sums.collect():
        out[slot] = [value // count for value in total]
    return out.reshape(codebooks.shape)


def compress_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", keep: tuple[str, ...] = (),
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> Compressed:
    """Learn codebooks from all vectors and give every vector its code.

    Components count as whole numbers: times 256, rounded down.  The codebooks
    start as the parts of the vectors with the ``entries`` smallest keys.
    ``codes`` has ``key``, the columns ``keep``, ``code`` (entry numbers by
    part), ``error`` (squared distance between the vector and its code) and
    ``compared`` (searches that the last round needed, noted on one row for each block).  Of equally near
    entries the first counts.  Rows that repeat a vector or a key count as often as they are there.

    Rows whose vector is null, empty, not finite or of another length than most
    are left out.  Columns in ``keep`` that are named like a new one are replaced.  Vectors that can't be cut into equal parts, or with
    components beyond 32768, are an error.
    """
    table = materialize(scaled_vectors(rows, vector, [key, *keep]), "vectors")
    order = F.col("row")[key].asc_nulls_last()
    first = [row["x"] for row in table.orderBy(order, "x").limit(entries).select("x").collect()]
    if first and len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    if table.where(F.exists("x", lambda x: F.abs(x) > LARGEST)).limit(1).count():
        raise ValueError("components beyond 32768 can't be compared exactly")
    history = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)[None]
    for _ in range(rounds if first else 0):
        done = materialize(assigned(table, history), "assigned")
        discard(table)
        table = done
        history = np.concatenate((history, moved_entries(table, history[-1])[None]))
    new = ["code", "error", "compared"]
    codes = materialize(assigned(table, history).select("row", *new), "codes")
    discard(table)
    return Compressed(codes.select(*[F.col("row")[name].alias(name) for name in [key, *keep] if name not in new], *new),
                      history[-1])
