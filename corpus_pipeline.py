"""Turn raw documents into training data: each stage works on all that the one before it kept.

STAGES lists (name, function); a function takes (spark, docs, folder), where ``docs`` has the
columns of the documents table and ``folder`` holds the tables, and returns the documents it keeps.
The last stage adds the piece ids of each text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import jobs, mixing, pieces, secret_scan, simhash
from callscope.llm.common import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores below its threshold."""
    model = jobs.fit_toxicity(spark, folder)
    return docs.where(model.score(F.col("text")) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id.

    Of rows that repeat a doc_id and its text one stays. Different texts under one doc_id can't be
    told apart by it, so all of them stay if one does. Rows without a doc_id stay.
    """
    is_first = F.col("doc_id") == F.col("component_id")
    ids = simhash.near_duplicate_groups(docs).groupBy("doc_id").agg(F.max(is_first).alias("stays"), F.count("*").alias("n"))
    ids = stored(ids.where("not stays or n > 1"), "copied-ids")
    kept = docs.join(ids.where("not stays").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("stays").select("doc_id")
    again = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(again)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the new text."""
    clean = docs.withColumn("text", secret_scan.redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; one taken in part stays if half of it is taken.

    Documents without words carry no weight in the mix and stay once. Rows that share a doc_id, or
    have none, are taken equally often.
    """
    mixed = mixing.mix(docs, quality=jobs.document_quality(spark, folder)).groupBy(F.col("doc_id").alias("mixed_id")).agg(
        F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    mixed = mixed.select("mixed_id", copies.alias("copies")).where("copies > 0")
    repeated = docs.join(mixed, docs["doc_id"].eqNullSafe(mixed["mixed_id"]))
    number = F.explode(F.sequence(F.lit(1), mixed["copies"])).alias("number of the copy")
    return repeated.select(*(docs[c] for c in docs.columns), number).drop("number of the copy")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their piece ids."""
    model = pieces.read_model(jobs.tokenizer_file(jobs.PIECE_MODEL))
    return docs.withColumn("ids", pieces.encode(F.col("text"), model))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_to_targets),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
