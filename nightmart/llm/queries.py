"""Queries that run each operator on a full input table and return easily verified metrics."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    map_filter,
    octet_length,
    sha2,
    size,
)

from nightmart.llm import bpe, quality, warc
from nightmart.llm.jaccard_join import find_near_duplicate_groups
from nightmart.llm.packing import pack_documents
from nightmart.llm.pivot_index import find_near_duplicate_vectors
from nightmart.llm.pseudo_likelihood import score_documents, train_masked_model
from nightmart.llm.repeats import remove_repeats
from nightmart.llm.surrogates import replace_personal_data
from nightmart.llm.text_statistics import with_text_statistics
from nightmart.llm.vocabulary import Vocabulary
from nightmart.workspace import new_temp_path, materialize

Folder = str | os.PathLike

END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: Folder, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{table_name}.parquet")


def quality_verdicts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    statistics = materialize(with_text_statistics(documents).drop("text"))
    return quality.evaluate_quality(
        statistics, quality.fit_peer_models(statistics)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def surrogate_texts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Replace PII with surrogates and return each document's text and replacement positions."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(documents)
    return pseudonymized.withColumn("n_replaced", size("surrogates").cast("long"))


def packed_pieces(spark: SparkSession, folder: Folder) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each chunk's placement."""
    chunks = pack_documents(
        read_table(spark, folder, "documents"), Vocabulary(), END_OF_DOCUMENT
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_id",
        "device",
    )


def token_round_trip(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(documents, vocabulary), vocabulary).select(
        "doc_id",
        (octet_length("token_ids") / bpe.TOKEN_ID.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings seen in an earlier document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    remaining_text = coalesce("text", lit(b""))
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(documents, min_bytes=50, whole_characters=False).select(
        "doc_id",
        (octet_length(remaining_text) + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2(remaining_text, 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and return the records read back."""
    archive_path = new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    headers = col("headers")
    records = materialize(
        warc.read_archives(spark, archive_path, strict=True).select(
            headers[warc.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            "record_id",
            map_filter(headers, lambda name, _: name == "warc-refers-to").alias(
                "headers"
            ),
        )
    )
    return warc.resolve_revisits(records, ["page_id", "payload_bytes"]).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def jaccard_components(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group near-duplicate documents, linking pairs with four-word shingle Jaccard >= 0.85."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(
        documents, words=4, threshold=0.85, count_links=False
    )


def masked_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on all documents."""
    documents = read_table(spark, folder, "documents")
    return score_documents(documents, train_masked_model(documents))


def embedding_components(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group near-duplicate vectors, linking same-label pairs with cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )
