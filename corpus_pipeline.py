"""Turn raw documents into packed training sequences.

The stages remove toxic documents, exact duplicates and near duplicates, mix
the sources to their target weights and pack the result.  Every stage reads
what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm import exact_dedup, jaccard_join, mixing, packing, queries, toxicity
from tidewatch.llm.store import materialize, share_package

WORD = r"[^\x20\x09-\x0D]+"


def row_key(seed: int = 0) -> Column:
    """Identity of a document row: rows that agree in id and text are the same document."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def pick(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Documents whose ``row_key`` is the ``key`` of a row in ``chosen`` (one row per key), each once.

    Returns the document as one column ``doc``, so that none of its columns can
    clash with those of ``chosen``, which follow.
    """
    once = Window.partitionBy("key").orderBy("key")
    return (docs.select(row_key().alias("key"), F.struct("*").alias("doc")).join(chosen, "key")
            .withColumn("copy", F.row_number().over(once)).where("copy = 1").drop("copy"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not find toxic."""
    share_package(spark)
    model = queries.toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that differ only in white space."""
    share_package(spark)
    rows = docs.select("text", F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key().alias("key")).alias("id"))
    kept = exact_dedup.exact_duplicates(rows, "id").where("kept")
    return pick(docs, kept.select("id.key").distinct()).select("doc.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by three quarters of their five-word shingles."""
    share_package(spark)
    groups = jaccard_join.similar_documents(docs.select("text", row_key().alias("key")), "key")
    return pick(docs, groups.where("key = component").select("key").distinct()).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them; the one at a source's budget is cut to its first words.

    A document without words adds nothing to the mixture and is left out.
    """
    sized = docs.select("source", row_key().alias("key"), mixing.count_words("text").alias("size"))
    taken = (mixing.mix_sources(sized, [5, 2, 1], 1.5, "key").where("taken > 0")
             .groupBy("key").agg(F.sum("taken").alias("taken"), F.max("size").alias("size")))
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    words = F.least(F.col("size"), F.col("taken") - F.col("epoch") * F.col("size")).cast("int")
    all_words = F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0))
    start = F.array_join(F.slice(all_words, F.lit(1), F.col("words")), " ")
    cut = F.col("words") < F.col("size")
    rows = pick(docs, taken).withColumn("epoch", F.explode(copies)).withColumn("words", words)
    rows = rows.withColumn("text", F.when(cut, start).otherwise(F.col("doc.text")))
    changed = {"text": F.col("text"), "n_chars": F.when(cut, F.length("text")).otherwise(F.col("doc.n_chars"))}
    return rows.select(*[changed.get(name, F.col("doc")[name]).cast(docs.schema[name].dataType).alias(name)
                         for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    share_package(spark)
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
