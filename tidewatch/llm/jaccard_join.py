"""Find documents whose sets of word shingles have a high Jaccard similarity.

Documents with equal sets are one class.  MinHash bands bring similar classes
together into clusters, and each cluster is joined exactly through a
token-group matrix: its documents are divided into groups of similar ones, the
matrix tells for every shingle which groups hold it, and a document is compared
with the members of a group only if enough of its shingles are in the group's
union.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.hashing import distinct, mix, run_hashes, to_bytes, word_hashes
from tidewatch.llm.store import discard, materialize

# 60 bands of 5: a pair at similarity 0.75 shares no band with a probability of 1e-7, at 0.8 of 1e-10.
BANDS, BAND_ROWS = 60, 5
# Documents in a group, and groups in a cluster at most.
GROUP_DOCUMENTS, GROUPS = 8, 512
_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64))
_XOR = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32)
_TIMES = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Ascending hashes of the distinct ``words``-word shingles, A-Z in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    hashes = word_hashes(to_bytes(text).lower())
    return distinct(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def bands(shingles: np.ndarray) -> np.ndarray:
    """One key per MinHash band."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 512):
        part = short[start:start + 512]
        least = np.minimum(least, ((part[None, :] ^ _XOR[:, None]) * _TIMES[:, None]).min(axis=1))
    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, column])
    return keys.view(np.int64)


def signatures(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Set size, a 128-bit digest of the set, and the band keys of every document.

    ``mark`` is a hash of the text and tells documents with one key apart.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch.pop("text"):
                found = shingle_set(value, words)
                rows.append((len(found), int(mix(found).sum().view(np.int64)),
                             int(mix(found ^ _SEEDS[0]).sum().view(np.int64)), bands(found) if len(found) else []))
            size, high, low, keys = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield batch.assign(size=size, high=high, low=low, bands=pd.Series(keys, batch.index, object))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), F.length(text).alias("chars"),
                       F.col(text).alias("text")).mapInPandas(
        run, f"key {kind}, mark long, chars int, size long, high long, low long, bands array<long>")


class TokenGroups:
    """The token-group matrix of one cluster: which groups of similar documents hold each shingle.

    ``flat`` lists the documents' shingles one document after the other, as rows of the matrix.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        tokens, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        count = min(GROUPS, -(-len(sets) // GROUP_DOCUMENTS))
        self.edges = np.linspace(0, len(sets), count + 1).astype(int)
        self.group_of = np.repeat(np.arange(count), np.diff(self.edges))
        self.smallest = np.minimum.reduceat(self.sizes, self.edges[:-1])
        self.matrix = np.zeros((len(tokens), -(-count // 8)), np.uint8)
        group = np.repeat(self.group_of, self.sizes)
        np.bitwise_or.at(self.matrix, (self.flat, group // 8), np.uint8(1) << (group % 8).astype(np.uint8))

    def shingles(self, document: int) -> np.ndarray:
        return self.flat[self.starts[document]:self.starts[document + 1]]

    def enough(self, shared: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        """Whether so many shared shingles can link a set of ``size`` with sets of ``sizes``."""
        # 100 I >= p U and U = A + B - I give (100 + p) I >= p (A + B).
        return (100 + self.percent) * shared >= self.percent * (size + sizes)

    def qualifying(self, document: int) -> np.ndarray:
        """Groups whose union holds enough of the document's shingles for a link with its smallest member."""
        held = np.unpackbits(self.matrix[self.shingles(document)], axis=1, bitorder="little", count=len(self.smallest))
        return np.flatnonzero(self.enough(held.sum(axis=0, dtype=np.int64), self.sizes[document], self.smallest))


def link_cluster(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest key linked to each document of one cluster, directly or through others.

    Documents already known to be connected are not compared again.
    """
    order = np.lexsort(([len(s) for s in sets], [int(s[0]) for s in sets]))
    groups = TokenGroups([sets[i] for i in order], percent)
    component = np.arange(len(sets))
    marked = np.zeros(len(groups.matrix), bool)
    for at in range(1, len(sets)):
        own = groups.shingles(at)
        marked[own] = True
        for group in groups.qualifying(at):
            first, last = groups.edges[group], min(groups.edges[group + 1], at)
            if first >= last or (component[first:last] == component[at]).all():
                continue
            start = groups.starts[first]
            common = np.add.reduceat(marked[groups.flat[start:groups.starts[last]]], groups.starts[first:last] - start,
                                     dtype=np.int64)
            linked = groups.enough(common, groups.sizes[at], groups.sizes[first:last])
            for other in np.unique(component[first:last][linked]):
                component[component == other] = component[at]
        marked[own] = False
    out = np.empty(len(sets), keys.dtype)
    ordered = keys[order]
    for root in np.unique(component):
        out[order[component == root]] = ordered[component == root].min()
    return out


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75,
                      block_chars: int = 32_000_000) -> DataFrame:
    """Size of each document's shingle set and the smallest key it is linked to.

    Two documents are linked when ``100 * intersection >= percent * union``.
    Returns ``key``, ``n_shingles`` and ``component`` per row.  Rows with one key
    and different texts are documents of their own.  Documents without words are
    linked with nothing.  Rows with a null key get a null component.  A cluster with more than ``block_chars`` characters is divided
    into blocks, and every pair of blocks is joined in a task of its own.
    """
    table = materialize(signatures(docs, key, text, words), "signatures")
    same = ["high", "low", "size"]
    # A class is a node of its own, as its smallest key can also be that of another class.
    classes = materialize(table.where("size > 0 and key is not null").groupBy(*same).agg(
        F.min(F.struct("key", "mark", "chars")).alias("first"), F.any_value("bands").alias("bands"))
        .select(F.monotonically_increasing_id().alias("node"), "first.*", *same, "bands"), "classes")
    keys = classes.select("node", F.explode("bands").alias("band"))
    leaders = keys.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    near = keys.join(leaders.select("band", "a"), "band").select("a", F.col("node").alias("b")).distinct()
    clusters = materialize(connected_components(near).join(
        classes.select("node", "key", "mark", "chars"), "node"), "clusters")

    # The clusters grow with the corpus, so they are never broadcast; hashing them spares a sort of the texts.
    texts = (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
             .join(clusters.drop("chars").hint("shuffle_hash"), ["key", "mark"]))
    weights = clusters.groupBy("component").agg(
        F.ceil(F.sum("chars") / F.lit(block_chars)).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    placed = (texts.join(weights, "component").withColumn("block", block.cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", other).alias("i"), F.greatest("block", other).alias("j"),
                      "node", "text"))
    place = ["component", "i", "j"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, members, sets = None, [], []

        def finish() -> pd.DataFrame:
            return pd.DataFrame({"a": members, "b": link_cluster(np.array(members), sets, percent) if sets else []})

        for batch in batches:
            done = []
            for *at, node, value in batch.itertuples(index=False, name=None):
                if at != current:
                    if len(members) > 1:
                        done.append(finish())
                    current, members, sets = at, [], []
                found = shingle_set(value, words)
                if len(found) and (not members or members[-1] != node):
                    members.append(node)
                    sets.append(found)
            if done:
                yield pd.concat(done)
        if len(members) > 1:
            yield finish()

    links = (placed.repartition(*place).sortWithinPartitions(*place, "node")
             .mapInPandas(link, "a long, b long"))
    components = connected_components(links)
    discard(clusters)
    linked = components.join(classes.select("node", "key"), "node")
    smallest = linked.groupBy("component").agg(F.min("key").alias("smallest"))
    names = (classes.select("node", "key", *same)
             .join(linked.join(smallest, "component").select("node", "smallest"), "node", "left")
             .select(*same, F.coalesce("smallest", "key").alias("component")))
    return (table.select("key", *same).join(names, same, "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component")))
