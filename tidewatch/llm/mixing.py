"""Mix sources to target weights.

Every document gets a hash-random key.  Within a source, documents are ordered
by that key; prefix sums of their sizes, taken over key ranges first and inside
each range then, show where the source's budget ends.  A budget above the
source's size repeats whole epochs in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.store import materialize, unit_hash

ROWS_PER_RANGE = 4096


def count_words(text: str) -> F.Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The budget is ``share`` of all sizes, divided by weight.  No source gets
    more than ``max_epochs`` times its size; what it cannot take is divided
    among the others by weight until none is above.  With all caps ordered by
    cap over weight, the final budget per unit of weight is the largest of the
    levels that follow from capping the first 0, 1, 2 ... sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    rows = sources.withColumn("_cap", cap).withColumn("_fill", cap / F.col("weight"))
    order = Window.orderBy("_fill", "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    rows = rows.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return (rows.withColumn("target", F.greatest(F.lit(0.0), F.least("_cap", F.col("weight") * F.col("_level"))))
            .drop("_cap", "_fill", "_level"))


def mix_sources(docs: DataFrame, weights: list[float], share: float, key: str = "doc_id", source: str = "source",
                size: str = "size", max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of each document the mixture takes.

    ``weights`` go to the sources in code-point order, repeating, with the
    null source last.  Returns one row per document: ``key``, ``source``,
    ``size``, ``source_size``, ``target`` and ``taken``.  The taken words of a
    source add up to its target, rounded: the last document of the final epoch
    is cut.  A document of size 0 takes 0; reruns give the same mixture.
    """
    rows = materialize(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"),
        unit_hash(F.col(key), F.col(size), seed=seed).alias("place")), "mixture")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
               .withColumn("source_no", F.row_number().over(by_name)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    sources = source_targets(sources.withColumn("weight", weight), share, max_epochs)
    sources = materialize(sources.withColumnRenamed("source", "name"), "mixture-sources")
    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "range", F.floor(F.col("place") * F.ceil(F.col("rows") / F.lit(ROWS_PER_RANGE))))
    ranges = placed.groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
    ahead = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(ahead), F.lit(0)))
    inside = (Window.partitionBy("source_no", "range").orderBy("place", "key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(F.lit(0))
    left = words - F.col("epochs") * F.col("source_size")
    return (placed.join(ranges.drop("range_size"), ["source_no", "range"])
            .withColumn("start", start).withColumn("epochs", epochs)
            .withColumn("taken", F.col("epochs") * F.col("size")
                        + F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("start"))))
            .select(F.col("key").alias(key), "source", "size", "source_size", "target",
                    F.col("taken").cast("long").alias("taken")))
