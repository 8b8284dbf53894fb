"""Queries of (spark, data_dir) over the text tables of a data folder.

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality), `benchmark` (item_id, text), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding, label).
Each query runs one operator over its whole table and returns one row per
document, page or vector, with ids, counts and digests instead of texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlens.llm.contamination import contamination
from ringlens.llm.languages import declared_language, identify, learn, visible_text
from ringlens.llm.line_runs import remove_shared_lines
from ringlens.llm.mixing import cycled_weights, mix, targets, word_count
from ringlens.llm.near_duplicates import near_duplicates
from ringlens.llm.personal_data import BASE_KINDS, personal_data
from ringlens.llm.quality import judge
from ringlens.llm.repeated_passages import remove_repeats
from ringlens.llm.resampling import resample
from ringlens.llm.secret_scan import BASE_RULES, findings_by_path, update_ledger
from ringlens.llm.tables import stored
from ringlens.llm.token_files import read_tokens, write_tokens
from ringlens.llm.url_filter import Rule, host_of, judge_urls
from ringlens.llm.vector_codes import compress
from ringlens.session import fresh_path
from ringlens.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and the verdict of the quality rules per document."""
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("body")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that occur in benchmark items, with a digest of the items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeated passages, with a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in a newly written token file.

    Uses the byte-level vocabulary byte_bpe_50k.json in $TOKENIZER_DIR, with id 2
    after each document.
    """
    path = fresh_path(spark, "tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file, end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix takes whose sources weigh 1, 2, 3, 1, ... in order."""
    sized = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stored(sized, "sizes")
    return mix(sized, targets(cycled_weights(sized))).select("doc_id", "size", "source_size", "target", "taken")


def _digests(found: DataFrame, kind: str, base: tuple[str, ...]) -> DataFrame:
    """Counts and digests of `spans`, whose field `kind` names what was found."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[kind], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s[kind].isin(*kinds))

    certain = of(*base)
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(written(certain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds and places of personal data in each document."""
    return _digests(personal_data(read_table(spark, data_dir, "documents")), "kind", BASE_KINDS)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds and places of secrets in each document, through a new ledger."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = update_ledger(documents, fresh_path(spark, "ledger"))
    return _digests(findings_by_path(documents, found), "rule", BASE_RULES)


#: Sections of sites whose pages are wanted or not.
SITE_RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of each page."""
    judged = judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document (doc_id) and each web page (page_id).

    The known languages of documents teach the text model; documents count as
    pages of their source, without markup.
    """
    documents, pages = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "pages")
    none, number = F.lit(None).cast("string"), F.lit(None).cast("long")
    rows = documents.select("doc_id", number.alias("page_id"), "text", none.alias("declared"), F.col("source").alias("host")).unionByName(
        pages.select(
            number.alias("doc_id"), "page_id", visible_text(F.col("html")).alias("text"), declared_language(F.col("html")).alias("declared"),
            F.nullif(host_of(F.col("url")), F.lit("")).alias("host"),
        )
    )
    return identify(rows, *learn(documents)).select("doc_id", "page_id", "language", "probability", "declared")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of each vector, with the error of its label and a digest of the codebooks."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    by_label = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.alias("c").join(by_label.alias("e"), F.col("c.label").eqNullSafe(F.col("e.label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because newer ones hold them too, with a digest of the rest."""
    kept = remove_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness of each document to the benchmark texts, and the rank of the tenth that is drawn by it."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
