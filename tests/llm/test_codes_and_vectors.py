"""Token codes, vector codes and whitening against the library they must equal, brute force and NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm import bpe, compression, queries, whitening
from tidewatch.llm.vectors import scaled_vectors

ROWS = "vec_id long, embedding array<float>, label int, x string"


@pytest.fixture(scope="module")
def words() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_and_text_equal_the_tokenizer_library(spark, odd_dir, words):
    # Made-up texts: control tokens, odd white space, combining marks, repeats that merge in several ways.
    texts = [None, "", " ", "́a é ẛ̣", "a<|endoftext|>b <|STARTOFTEXT|><|startoftext|>", "ΑΣ Σ İ ẞ",
             "x\x1cy\x85z w", "can't 'S 12³ ½ --!! 日本語 👍🏽", "aaaaaaaaaaaaa ababababab", "ab" * 50_000, "the", "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(0))
    docs = docs.unionByName(spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr(
        "1000 + doc_id as doc_id", "text", "1 as ids"))
    library = Tokenizer.from_str(words)
    rows = bpe.decode_ids(bpe.encode_texts(docs, words, keep=("doc_id", "text")), words).collect()
    assert len(rows) == docs.count()
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), words), words).collect() == []


def test_encoded_documents_counts_every_row(spark, small_dir):
    rows = queries.encoded_documents(spark, small_dir).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def vectors(spark, count: int, size: int = 8):
    """Clustered made-up vectors with repeats, ties and rows that are left out."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12, size))[rng.integers(12, size=count)] + rng.normal(scale=0.2, size=(count, size))
    rows = [(i, [float(v) for v in row], i % 3 or None, "clash") for i, row in enumerate(x)]
    rows += rows[:5] + [(count + i, rows[0][1], 1, "") for i in range(20)]
    left_out = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0] * (size - 1)]
    return spark.createDataFrame(rows + [(-1 - i, v, 1, "") for i, v in enumerate(left_out)], ROWS), rows


def test_vector_codes_equal_plain_rounds(spark):
    table, rows = vectors(spark, 700)
    rows = sorted(rows, key=lambda r: (r[0], np.floor(np.array(r[1], np.float32) * 256).tolist()))
    x = np.floor(np.array([r[1] for r in rows], np.float32) * 256).astype(np.int64).reshape(len(rows), 4, 2)
    books = x[:16].transpose(1, 0, 2).copy()
    for last in (False, False, False, True):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code, error = distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)
        for part in range(0 if last else 4):
            for entry in range(16):
                own = x[code[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    found = compression.compress_vectors(table, keep=("x",), parts=4, entries=16, rounds=3)
    got = found.codes.collect()
    assert (found.codebooks == books).all()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == sorted(
        (r[0], c.tolist(), int(e)) for r, c, e in zip(rows, code, error, strict=True))
    # The bounds spare most searches once the entries have settled.
    assert 0 < sum(r["compared"] for r in got) < 0.5 * 4 * len(rows)


def test_bounds_use_the_net_displacement():
    """An entry that moves away and comes back gives its bounds back in full."""
    there, away = [[0, 0], [100, 0]], [[0, 0], [900, 0]]
    history = np.array([[there], [away], [there]])
    assert compression.displacement(history, 0)[0].tolist() == [0, 0]
    x, code = np.array([[3, 0]]), np.zeros((1, 1), np.int16)
    bound, stamp = np.full((1, 1), 97.0), np.zeros((1, 1), np.int16)
    error, compared = compression.assign(x, history, code, bound, stamp)
    assert (error.tolist(), compared, stamp.tolist()) == ([[9]], 0, [[0]])


def test_few_or_no_vectors(spark):
    table, _ = vectors(spark, 3)
    assert compression.compress_vectors(table.limit(0), parts=4).codes.collect() == []
    assert {len(r["code"]) for r in compression.compress_vectors(table, parts=4).codes.collect()} == {4}
    with pytest.raises(ValueError, match="equal parts"):
        compression.compress_vectors(table, parts=3)
    assert whitening.whiten_vectors(table.limit(0))[0].collect() == []
    same = whitening.whiten_vectors(table.where("vec_id = 0"))[0].collect()
    assert [(r["deviation"], r["whitened"]) for r in same] == [(0, [])] * 2


def test_whitening_equals_numpy(spark):
    table, rows = vectors(spark, 300)
    x = np.floor(np.array([r[1] for r in rows], np.float32) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / count) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    # A thin block, so that the filter has to do the work.
    got, fit = whitening.whiten_vectors(table, keep=("vec_id", "x"), components=3, block=4)
    got = {r["vec_id"]: r for r in got.collect()}
    assert fit.count == count and fit.residual < 1e-11 and fit.identity_error < 1e-10
    assert np.allclose(fit.values, values[::-1][:3], rtol=1e-12) and np.isclose(fit.trace, values.sum())
    sign = np.sign([a * b for a, b in zip(got[0]["whitened"], want[0], strict=True)])
    for row, expected, vector in zip(rows, want, x, strict=True):
        assert np.allclose(got[row[0]]["whitened"], expected * sign, atol=1e-8)
        assert got[row[0]]["deviation"] == int(((count * vector - sums) ** 2).sum())


def test_deviations_beyond_64_bits_are_null():
    assert whitening.deviations(np.array([[1 << 30, 0], [0, 0]]), 1 << 10, [0, 0]) == [None, 0]


def test_vectors_left_out(spark):
    table, rows = vectors(spark, 50)
    assert scaled_vectors(table, "embedding", ["vec_id"]).count() == len(rows)
