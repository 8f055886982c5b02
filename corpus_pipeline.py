"""From raw documents to token ids, in stages that each read what the one before has kept.

Every stage takes (spark, docs, sf_dir) and returns the documents that it keeps, with their columns; the last one
returns token ids. Results are written as Parquet in the session's shared folder before the next stage reads them, so that
a lost executor costs no more than the tasks it ran.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_bpe import RANK_FILE, encode_documents
from kestrel.llm.decontamination import LEAST_CHARS, find_benchmark_items
from kestrel.llm.language_id import fit_language_model, with_language
from kestrel.llm.repeated_text import without_repeats
from kestrel.llm.shingle_join import shingle_components
from kestrel.llm.storage import shared_folder, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text and those in none of the corpus's languages."""
    out = "_" * (1 + max(map(len, docs.columns)))  # longer than any name in use
    found = with_language(docs, fit_language_model(docs), out=out)
    return found.where(F.col(out)["known"]).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by shared word shingles.

    Of rows that repeat an id with the same text, or a text without an id, one stays; otherwise the strings
    they share would be cut from all of them later on."""
    found = stored(shingle_components(docs).select("doc_id", "component_id"))
    kept = docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    again = found.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id")
    if again.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(again["_id"])
    return kept.join(again, same, "left_anti").unionByName(
        kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur more than once; drop documents of which nothing is left."""
    left = without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where(F.trim("text") != "")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also one with a few edits.

    Items of a few words may stand in any text by chance and drop nothing."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where(F.col("item_chars") >= LEAST_CHARS)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids."""
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
