"""Vectors as exact whole numbers, shared by the operators that add them up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def scaled_vectors(rows: DataFrame, vector: str, keep: list[str]) -> DataFrame:
    """Rows with a whole vector as ``row``, which holds the columns ``keep``, and ``x``: the components times 256, rounded down.

    Vectors that are null, empty or hold null or non-finite components are left
    out, and so are vectors of another length than most have.
    """
    whole = rows.where(is_whole(F.col(vector)))
    lengths = whole.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    scaled = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    return whole.where(F.size(vector) == (usual["length"] if usual else 0)).select(
        F.struct(*keep).alias("row"), scaled.alias("x"))


def matrix(lists: pa.Array) -> np.ndarray:
    """A column of lists of one length as a two-dimensional array."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 0)


def lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.ascontiguousarray(rows).ravel()))
