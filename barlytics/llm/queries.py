"""One function of (spark, tables_dir) per corpus query, over whole tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.bpe import decode, encode
from barlytics.llm.decontamination import find_items
from barlytics.llm.html_text import extract_text
from barlytics.llm.near_duplicates import near_duplicate_groups
from barlytics.llm.quality import is_good, score_quality
from barlytics.llm.recurring_lines import drop_recurring_lines
from barlytics.llm.repeated_passages import remove_repeated
from barlytics.llm.secret_scan import find_secrets, span_list
from barlytics.llm.sharding import jump_hash, number_rows
from barlytics.llm.web_archive import read_archives, write_archives
from barlytics.workspace import run_folder

SHARDS = 16


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on, by the posterior of all quality rules."""
    q = F.col("quality")
    scored = score_quality(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [q[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return scored.select("doc_id", *counts, q["base_failed"].alias("base_failed"), is_good(q).alias("kept"), q["probability"].alias("probability"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ids = _read(spark, tables_dir, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", "ids", decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document out of 16, its place there, and its shard if a 17th is added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_hash(F.col("doc_id"), SHARDS).alias("shard"),
    )
    numbered = number_rows(docs, "shard", ["doc_id", "size", "text_crc32"])
    return numbered.withColumn("grown_shard", jump_hash(F.col("doc_id"), SHARDS + 1))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document: how many of each plain kind, and where all findings are."""
    found = _read(spark, tables_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    plain = ("assign", "access", "hex")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, plain),
        F.sha2(span_list(F.filter("found", lambda f: f["kind"].isin(*plain))).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return _read(spark, tables_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical documents that every document belongs to; one of each group is kept."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"), width=4)


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that recur across documents, and how many went."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, dropped="n_dropped")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return find_items(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def passages_seen_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one has already, with a digest of what remains."""
    removed = remove_repeated(_read(spark, tables_dir, "documents"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its record in compressed archives states it, after writing them and reading them back."""
    path = f"{run_folder(spark, 'archived_pages')}/archives"
    write_archives(_read(spark, tables_dir, "pages"), path)
    number = lambda name: F.substring_index(name, ":", -1).cast("bigint")
    records = read_archives(spark, path, payloads=False)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem")
