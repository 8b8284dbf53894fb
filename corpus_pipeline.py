"""From raw documents to a token file: a pipeline of five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored
as Parquet and read again as the next stage's docs. All but the last return the
columns of their docs: those of the documents table (doc_id, text, lang, source,
n_chars) and any others, whatever their names, unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlens.llm.contamination import contamination
from ringlens.llm.mixing import mixed_texts
from ringlens.llm.near_duplicates import near_duplicates
from ringlens.llm.quality import judge
from ringlens.llm.tables import stored
from ringlens.llm.token_files import token_blocks
from ringlens.sources.tables import read_table

TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, so that no name can clash."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The packed rows with the columns of docs again."""
    return rows.select(*(F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep.

    Null and empty texts fail them. Repeated rows are kept or rejected together.
    """
    return unpacked(judge(packed(docs), read_table(spark, data_dir, "labels")).where("kept"), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Of rows that repeat a doc_id and its text, one stays. Rows without a doc_id,
    and texts without words, are groups of their own.
    """
    key = ["doc_id", "body"]
    kept = near_duplicates(docs).where("kept").select(*key, F.lit(True).alias("kept")).distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & F.col("d.body").eqNullSafe(F.col("k.body"))
    found = packed(docs).withColumn("body", F.xxhash64("text")).alias("d").join(kept.alias("k"), same, "left_semi")
    return unpacked(found.dropDuplicates(key), docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without an exact window of a benchmark item.

    Null and empty texts have no window. Repeated rows stay or go together.
    """
    keyed = packed(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    found = contamination(keyed.select(F.col("key").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return unpacked(keyed.join(found.where("n_hit > 0").select(F.col("doc_id").alias("key")), "key", "left_anti"), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as their source's target takes them; n_chars follows the text.

    Texts without words are never taken. Repeated rows are taken independently,
    and documents without a source form one.
    """
    return mixed_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_file(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blocks of token ids; `ringlens.llm.token_files.read_tokens` reads the stored result.

    Null texts count as empty. Repeated rows are written as often as they occur.
    """
    return token_blocks(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed_sources),
    ("token_file", token_file),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the stored blocks."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
