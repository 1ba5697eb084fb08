"""The stages of the corpus pipeline on small made-up documents: odd rows, clashing columns, empty tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewatch.llm import chat, exact_dedup, jaccard_join, mixing, packing, queries, substring_dedup
from tidewatch.llm.store import materialize

RUDE = ("zzgrumpf", "xxsnarlk", "qqblortz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Beside the columns of documents, names that the operators use for columns of their own.
EXTRA = ("key", "_key", "doc", "row", "size", "taken", "_taken", "target", "copy", "epoch", "words", "component",
         "kept", "start", "length", "bands", "version", "range", "label", "score", "row.key", "record")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
    f"`{name}` string" for name in EXTRA)


def with_extra(rows):
    return [(*row, *[f"{name} {i}" for name in EXTRA]) for i, row in enumerate(rows)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents; the labelled toxic ones share a few invented words."""
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(240):
        words = rng.choices(plain, k=60)
        if i % 4 == 0:
            words[::6] = rng.choices(RUDE, k=10)
        text = " ".join(words)
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        if i < 200:
            labels.append((i, 1, int(i % 4 == 0)))
    clean = [r for r in rows if r[0] % 4]
    rows += [(1000 + r[0], r[1].replace(" ", "\n"), "en", r[3], r[4]) for r in clean[:9]]
    rows += [(2000 + r[0], f"{r[1]} more", "en", r[3], r[4] + 5) for r in clean[5:20]]
    rows += [clean[0], clean[0], (None, "no id", None, None, None), (None, None, None, None, None), (3000, "", "", "", 0),
             (3001, None, "en", "s0", None), (3002, " ".join(rng.choices(plain, k=20_000)), "en", "s1", 140_000)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(with_extra(rows), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_stages_keep_what_they_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.collect()
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tables), "stage")
        after[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    clean = after["toxicity"]
    assert sorted(map(str, clean)) == sorted(str(r) for r in before if not any(w in (r["text"] or "") for w in RUDE))
    # One document of every text without white space; whole rows stay as they were.
    texts = ["".join(WORD.findall(r["text"] or "")) for r in after["exact duplicates"]]
    assert sorted(texts) == sorted({"".join(WORD.findall(r["text"] or "")) for r in clean})
    assert set(after["exact duplicates"]) <= set(clean)
    kept = [shingles(r["text"]) for r in after["near duplicates"]]
    for r in after["exact duplicates"]:
        own = shingles(r["text"])
        alike = [k for k in kept if own == k or 100 * len(own & k) >= 75 * len(own | k) > 0]
        assert len(alike) == 1
    assert set(after["near duplicates"]) <= set(after["exact duplicates"])
    # The mixture holds each document up to twice, and only starts of documents are cut out of it.
    whole = {r["_key"]: r for r in after["near duplicates"]}
    words = sum(len(WORD.findall(r["text"] or "")) for r in whole.values())
    assert sum(len(WORD.findall(r["text"])) for r in after["mixture"]) == pytest.approx(1.5 * words, abs=3)
    for r in after["mixture"]:
        source = WORD.findall(whole[r["_key"]]["text"])
        own = WORD.findall(r["text"])
        assert own == source[:len(own)] and (len(own) == len(source) or r["n_chars"] == len(r["text"]))
    ids = [r["doc_id"] for r in after["mixture"]]
    assert max(ids.count(i) for i in ids) == 2
    assert sum(r["piece"] == 0 for r in after["packing"]) == len(after["mixture"])


def test_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_operators_ignore_clashing_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 100 or doc_id >= 1000 and doc_id < 3000")
    bare = docs.select("doc_id", "text", "source")
    sized = mixing.count_words("text")
    for run in (exact_dedup.exact_duplicates, jaccard_join.similar_documents,
                lambda d: substring_dedup.remove_repeats(d).drop("repeats"),
                lambda d: mixing.mix_sources(d.withColumn("size", sized), [2, 1], 1.2),
                lambda d: packing.pack_documents(d, queries.vocabulary()).groupBy("doc_id").agg(F.sum("length"))):
        assert sorted(map(tuple, run(docs).collect())) == sorted(map(tuple, run(bare).collect()))


def test_chats_keep_other_columns(spark):
    record = '{"prompt": "a", "response": "b"}'  # A made-up chat.
    rows = spark.createDataFrame([(record, "x", "y", "z", "old")],
                                 "record string, row string, turns string, _record string, segments string")
    got = chat.format_chats(rows).first()
    assert (got["record"], got["row"], got["turns"], got["_record"]) == (record, "x", "y", "z")
    assert [s["text"] for s in got["segments"] if s["loss"]] == ["b"]
