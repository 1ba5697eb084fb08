"""The corpus operators applied to the shared tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (bpe, compression, exact_dedup, html_text, jaccard_join, language, mixing, neighbours,
                           packing, substring_dedup, toxicity, whitening)
from tidewatch.llm.store import share_package


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on the labelled documents outside the held-out fifth."""
    known = labels.where((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("label"))
    return toxicity.fit_toxicity(docs, known)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the fifth marked ``held_out`` taught the model nothing."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity_model(docs, read(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; the quarter marked ``held_out`` taught the model nothing."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(fold("doc_id", 4) != 2))
    return language.predict_languages(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"), F.col("similarity").alias("score"), "accepted")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mixture of 150% of the corpus, sources weighted 5, 2, 1 in turn."""
    docs = read(spark, tables_dir, "documents").withColumn("size", mixing.count_words("text"))
    return mixing.mix_sources(docs, [5, 2, 1], 1.5).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), vocabulary())


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each group of texts that differ only in white space."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents")).withColumnRenamed("keep_key", "keep_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    return substring_dedup.remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by three quarters of their five-word shingles, grouped by the smallest id."""
    return jaccard_join.similar_documents(read(spark, tables_dir, "documents")).withColumnRenamed(
        "component", "component_id")


def encoded_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = file.read()
    encoded = bpe.encode_texts(read(spark, tables_dir, "documents"), words)
    return bpe.decode_ids(encoded, words).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every vector, with its error and the error of all vectors that share its label."""
    found = compression.compress_vectors(read(spark, tables_dir, "embeddings"), keep=("label",))
    errors = found.codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return found.codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four directions in which all vectors vary most, one row for each direction."""
    rows, fit = whitening.whiten_vectors(read(spark, tables_dir, "embeddings"))
    share = F.array(*[F.lit(float(value / fit.trace)) for value in fit.values]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit.count).cast("long").alias("n"),
        "deviation", "whitened", F.get(share, F.col("at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"))
