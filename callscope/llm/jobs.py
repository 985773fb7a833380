"""Corpus jobs: each reads its table in a folder, applies an operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import (mixing, near_vectors, pieces, secret_scan, simhash, token_counts, token_files, top_vectors, toxicity,
                           url_rules, vector_codes, warc, whitening)
from callscope.llm.common import scratch_path, stored, table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
TOXIC_FROM = 0.7
#: Tokens that fit a model's context.
TOKEN_LIMIT = 4096
#: Payload size from which equal pages are stored once.
REVISIT_BYTES = 0


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores the text, as (doc_id,
    n_ids, ids, restored). NULL texts count as empty."""
    model = pieces.read_model(tokenizer_file(PIECE_MODEL))
    coded = table(spark, folder, "documents").select("doc_id", "text", pieces.encode_and_decode(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").alias("n_ids"), F.col("coded.ids").alias("ids"),
                        (F.col("coded.text") == F.coalesce("text", F.lit(""))).alias("restored"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, as (doc_id, fingerprint in 16 hex
    digits, component_id)."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and whether it stays for every vector of ``embeddings``."""
    return near_vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary files and read them back: per document its
    place, length and checksum."""
    with open(tokenizer_file(BYTE_VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, vocabulary)
    return token_files.read_token_files(spark, path)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The third of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit to all labelled documents that are not held out."""
    docs, labels = (table(spark, folder, name).where(~is_held_out()) for name in ("documents", "labels"))
    return toxicity.fit(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and 1 as prediction from a score of 0.7."""
    model = fit_toxicity(spark, folder)
    scored = table(spark, folder, "documents").select("doc_id", is_held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the pattern spans."""
    scanned = table(spark, folder, "documents").select("doc_id", secret_scan.scan(F.col("text")).alias("found"))
    return scanned.select("doc_id", *(f"found.{c}" for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is to be crawled, and the given rule that says so, if any."""
    return url_rules.judge(table(spark, folder, "pages"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, equal payloads once, and read the archives back.

    Of pages with equal payloads the one with the largest page_id holds it; the others refer to it.
    Every row is judged by its own payload, also where rows repeat a page_id. Rows without a page_id
    hold their payload themselves.
    """
    pages = table(spark, folder, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = warc.payload_digest(F.col("payload"))
    digests = stored(pages.where(F.length("payload") >= REVISIT_BYTES).select("page_id", digest.alias("digest")), "digests")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Written before the join, so that its size is known: while few pages repeat, no payload is shuffled.
    revisits = stored(digests.join(kept, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    path = scratch_path(spark, "warc")
    warc.write_archives(pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left"), path)
    found = warc.reassembled(warc.read_records(spark, path))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d*):", 1).try_cast("long")
    digest = F.when(F.col("type") == "revisit", F.substring_index("digest", ":", -1)).otherwise(warc.payload_digest(F.col("payload")))
    return found.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight by quality label: good documents are four times as likely as bad ones."""
    return table(spark, folder, "labels").where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix(table(spark, folder, "documents"), quality=document_quality(spark, folder))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_vectors.top_by_inner_product(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    return token_counts.count_tokens(table(spark, folder, "documents"), pieces.read_model(tokenizer_file(PIECE_MODEL)), TOKEN_LIMIT)


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every vector, what it loses, and a digest of the codebooks."""
    coded, books = vector_codes.compress(table(spark, folder, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.lit(vector_codes.digest(books)))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 main components of every vector, scaled to variance 1. A deviation too large for a long is NULL."""
    whitened = whitening.whiten(table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
