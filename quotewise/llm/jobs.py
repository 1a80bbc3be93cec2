"""The corpus jobs as functions of ``(spark, root)``; ``root`` is the folder of the input tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import (
    byte_pairs,
    decontaminate,
    embedding_dedup,
    license_scan,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
    token_planes,
    vector_codes,
)
from quotewise.llm.common import read_table, shared_folder, stored

END_ID = 2


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with earlier ones, one row per passage and later document."""
    return substring_dedup.repeated_passages(read_table(spark, root, "documents"))


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure the classifier on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a classifier trained on the labels that aren't held out."""
    documents = read_table(spark, root, "documents")
    weights = quality.fit(documents, read_table(spark, root, "labels").where(~is_held_out()))
    return quality.score(documents, weights).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def token_table(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token planes, read the files back and return each document's place and checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_folder(spark, "tokens")
    token_planes.write_tokens(read_table(spark, root, "documents"), path, tokenizer, END_ID)
    return token_planes.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses as repeats, with the SHA-256 of what stays."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document, with the best match's share as its score."""

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = license_scan.license_scan(read_table(spark, root, "documents"))
    starts = F.col("phrases.start")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents with large sources thinned out and small ones repeated, in random order."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def byte_pair_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids again and return checksums of both."""
    vocabulary = byte_pairs.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code of every embedding with its squared error, that of its label, and a checksum of the codebooks."""
    vectors = vector_codes.usable_vectors(read_table(spark, root, "embeddings"), parts=16)
    books = vector_codes.fit(vectors)
    if books is None:
        return vectors.select(
            "vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (("code", "string"), ("error", "long"))],
            F.lit(None).cast("long").alias("label_error"), F.lit(None).cast("string").alias("codebooks_sha256"),
        )
    coded = stored(vector_codes.encode(vectors, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        code.alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.entries.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
