"""Cleaning of a document corpus for language-model training, stage by stage.

Quality rules drop atypical documents, language identification drops texts in no
known language, near-duplicates are reduced to one document per group, secrets are
masked, and what remains is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import language, near_duplicates, packing, queries, secret_scan
from squall.llm.tables import saved, table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return queries.with_quality(docs).where("kept").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near a language that the corpus holds."""
    return language.identify(docs, queries.language_model(docs)).where("accepted").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each document.

    Rows are repeated if they have both id and text in common.
    """
    dropped = saved(near_duplicates.find(docs).where("not kept").select("doc_id").distinct(), "dropped_documents")
    rest = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = saved(rest.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated_documents")
    single = rest.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return single.union(rest.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their lengths counted anew."""
    return secret_scan.mask(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return packing.pack(docs, queries.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-duplicates", without_near_duplicates),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces that are left of ``documents`` after all stages, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
