"""Remove word passages that an earlier document already has.

Seed and extend: winnowing picks anchors, short word runs of which every long
enough repeat contains at least one.  Documents meet on equal anchors.  Around
an anchor the match is extended both ways: first over the whole stretch that
the anchor stands for, which settles most repeats with one comparison, and
where stretches differ, window by window.  Overlapping matches merge into
maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.groups import join_groups
from tidewatch.llm.hashing import mix, run_hashes, to_bytes, word_hashes, word_slices
from tidewatch.llm.store import discard, materialize

ANCHOR_WORDS = 16


def stretches(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First and last window of every run of windows with one anchor, the anchor, and a hash of the run's words."""
    least = run_hashes(words, anchor)
    windows = run_hashes(words, window)
    rest, size = window - anchor + 1, 1
    while 2 * size <= rest:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if rest > size:
        least = np.minimum(least[:size - rest], least[rest - size:])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.concatenate((first[1:], [len(windows)])) - 1
    whole = mix(np.add.reduceat(mix(windows), first) + windows[first] * np.uint64(3) + (last - first).astype(np.uint64))
    return first, last, least[first].view(np.int64), whole.view(np.int64)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Remove every word covered by a ``window``-word run that also starts in a document with a smaller key.

    Runs are judged on the input, not on what is left.  Returns per row
    ``key``, ``n_words``, ``n_removed``, ``repeats`` (the maximal repeats as
    word positions, end exclusive) and ``text``, the kept words joined by one
    space.  Texts with fewer words, null texts and rows with a null key keep
    everything, and a null key is not smaller than any other.
    """
    anchor = min(ANCHOR_WORDS, window)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    same = ["key", "version"]

    def seed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                parts = []
                for doc, version, value in batch.iloc[start:start + 1000].itertuples(index=False, name=None):
                    words = word_hashes(to_bytes(value))
                    if len(words) >= window:
                        first, last, anchors, whole = stretches(words, window, anchor)
                        parts.append(pd.DataFrame({"key": doc, "version": version, "first": first, "last": last,
                                                   "anchor": anchors, "stretch": whole}))
                if parts:
                    yield pd.concat(parts)

    seeds = materialize(rows.where("key is not null").mapInPandas(
        seed, f"key {kind}, version long, first int, last int, anchor long, stretch long"), "seeds")
    total = seeds.count()
    owners = seeds.groupBy("anchor", "stretch").agg(F.min("key").alias("owner"), F.count(F.lit(1)).alias("documents"))
    variants = owners.groupBy("anchor").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    owners = join_groups(owners, variants.withColumn("variants", F.col("members")), ["anchor"], total, "left")
    # What only one document has needs no comparison.
    owners = materialize(owners.where("documents > 1 or variants > 1").withColumnRenamed("documents", "members"), "owners")
    shared = join_groups(seeds, owners, ["anchor", "stretch"], total).where("owner < key or variants > 1")
    shared = materialize(shared.select(*same, "first", "last", (F.col("owner") < F.col("key")).alias("known")), "shared")
    discard(seeds)
    discard(owners)

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                parts = []
                for doc, version, value, spans in batch.iloc[start:start + 500].itertuples(index=False, name=None):
                    windows = run_hashes(word_hashes(to_bytes(value)), window).view(np.int64)
                    at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
                    parts.append(pd.DataFrame({"key": doc, "version": version, "first": at, "run": windows[at]}))
                if parts:
                    yield pd.concat(parts)

    open_spans = shared.where("not known").groupBy(*same).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    runs = materialize(rows.join(open_spans, same).select(*same, "text", "spans").mapInPandas(
        extend, f"key {kind}, version long, first int, run long"), "windows")
    earliest = runs.groupBy("run").agg(F.min("key").alias("owner"), F.count(F.lit(1)).alias("members")).where(
        "members > 1")
    repeated = (join_groups(runs, earliest, ["run"], runs.count()).where("owner < key")
                .select(*same, "first", F.col("first").alias("last")))
    covered = (shared.where("known").select(*same, "first", "last").unionByName(repeated)
               .groupBy(*same).agg(F.collect_set(F.struct("first", "last")).alias("spans")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for value, spans in zip(batch.pop("text"), batch.pop("spans"), strict=True):
                data = to_bytes(value)
                edges = merge(spans, window) if spans is not None else np.empty((0, 2), np.int64)
                total, kept = 0, []
                for words in word_slices(data):
                    keep = np.ones(len(words), bool)
                    for a, b in edges:
                        keep[max(a - total, 0):max(b - total, 0)] = False
                    kept.append(b" ".join(compress(words, keep)))
                    total += len(words)
                out.append((total, int((edges[:, 1] - edges[:, 0]).sum()),
                            [{"start": int(a), "end": int(b)} for a, b in edges],
                            b" ".join(part for part in kept if part).decode("utf-8", "surrogatepass")))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield batch.assign(**{name: pd.Series(list(values), batch.index) for name, values in zip(
                ("n_words", "n_removed", "repeats", "text"), columns, strict=True)})

    return (rows.join(covered, same, "left").select("key", "text", "spans").mapInPandas(
        cut, f"key {kind}, n_words long, n_removed long, repeats array<struct<start:long,end:long>>, text string")
        .withColumnRenamed("key", key))


def merge(spans: list[dict[str, int]], window: int) -> np.ndarray:
    """Word ranges covered by the windows that start in ``spans``: disjoint and ascending."""
    edges = np.array([(s["first"], s["last"] + window) for s in spans], np.int64)
    edges = edges[np.argsort(edges[:, 0], kind="stable")]
    ends = np.maximum.accumulate(edges[:, 1])
    new = np.concatenate(([True], edges[1:, 0] > ends[:-1]))
    starts = np.flatnonzero(new)
    return np.column_stack((edges[starts, 0], ends[np.concatenate((starts[1:], [len(edges)])) - 1]))
