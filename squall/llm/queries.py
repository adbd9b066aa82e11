"""The operators applied to whole tables with production parameters.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.llm import (bpe, language, near_duplicates, neural_lm, outliers, packing, paragraph_sketch,
                        repeated_passages, secret_scan, url_filter, warc)
from squall.llm.tables import table


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer("word_bpe_49k.json"), decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of token ids laid out as little-endian 32-bit numbers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1,024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", F.size("token_ids").cast("long").alias("length"),
                         ids_crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "tier", "step_group")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's paragraph fingerprint, and how like it is to an edited version and to the next document."""
    return paragraph_sketch.compare_with_next(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many stand openly per kind, and all spans with the hidden ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs)
    plain = F.filter("secrets", lambda s: ~s.hidden)
    kinds = F.transform(plain, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(plain), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"), "closed_layers")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates by runs of four words, and whether it leads the group."""
    return near_duplicates.find(table(spark, folder, "documents"), size=4)


def with_quality(documents: DataFrame) -> DataFrame:
    """Add counts, ``base_failed`` and ``kept``: enough words, little repetition, and typical statistics."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = outliers.judge(documents)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("typical"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return with_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def language_model(documents: DataFrame) -> language.Model:
    """Centroids learned from the documents that aren't held out."""
    return language.fit(documents.where(~held_out(5, 0)))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to a fixed test share, told by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as predicted from its text alone."""
    documents = table(spark, folder, "documents")
    found = language.identify(documents.select("doc_id", "text"), language_model(documents))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "accepted")


URL_RULES = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "example.net/en/"),
             url_filter.Rule("block", "example.com/de/"), url_filter.Rule("allow", "org/fr/")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict, with the rule that gave it."""
    return url_filter.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in freshly written archives tells it."""
    return warc.read(warc.write(table(spark, folder, "pages"))).drop("payload")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by single words and by a neural model of the training share."""
    found = neural_lm.score(table(spark, folder, "documents").select("doc_id", "text"), ~held_out(7, 2))
    return found.withColumn("held_out", held_out(7, 2))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less the words of passages that stand earlier in the corpus."""
    found = repeated_passages.remove(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
