"""Join rows with facts about their group when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group above this share of all rows is large, so there are fewer large groups than this.
LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per value of ``on`` and the number of its rows as ``members``.

    ``total`` is the number of rows, or more.  Large groups are broadcast, so
    their rows stay where they are; the number of large groups is bounded
    whatever the input.  All other rows are shuffled by ``on``, where no value
    has more than a thousandth of them.  ``groups`` must cover every value that
    is common among the rows: filter the result instead.  ``how`` is ``inner`` or ``left``.
    """
    large = groups.where(F.col("members") > total // LARGE_GROUPS)
    others = rows.join(F.broadcast(large.select(*on)), on, "left_anti")
    return (rows.join(F.broadcast(large), on).drop("members")
            .unionByName(others.join(groups, on, how).drop("members")))
