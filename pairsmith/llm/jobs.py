"""The corpus operators as jobs over a folder of Parquet tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.llm import cotraining, decontamination, interleaving, line_frequency, main_text, packing, simhash, toxicity, url_cascade, whole_packing
from pairsmith.session import read_table

SHARDS = 40
#: What is known of a document besides its text, and the score from which it is kept.
METADATA = ["source", "lang", "n_chars"]
GOOD = 0.5
#: The score from which a document counts as toxic.
TOXIC = 0.7
#: Host, start of the path, and what to do with the urls that both fit.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hex digits and the smallest doc_id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics, and whether it is kept once its source's common lines are gone."""
    judged = line_frequency.line_rules(read_table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "n_removed_words")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest rule that fits each page's url, and whether the page may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = url_cascade.judge_urls(read_table(spark, tables_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and place in it; every shard holds the sources in the corpus's proportions."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text).cast("bigint") + 16).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = interleaving.interleave(docs, "source", "doc_id", SHARDS)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown, "source")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document's tokens lies in the packed training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents with the word vocabulary of ``TOKENIZER_DIR`` unless another ``tokenizer`` file is given."""
    pieces = packing.token_pieces(docs, tokenizer or _word_vocabulary())
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(checked)


def whole_sequences(spark: SparkSession, tables_dir: str, window: int = 2048) -> DataFrame:
    """Where each document lies in as few sequences as possible; only documents longer than one are cut."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), _word_vocabulary(), window=window, end_id=0)
    piece = (F.col("start") / window).cast("int").alias("piece")
    return whole_packing.pack_whole(pieces.select("doc_id", piece, "start", "length", F.crc32("ids").alias("ids_crc32")), window)


def _word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is covered."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def held_out() -> Column:
    """The third of the documents that the toxicity model never learns from, so that it can be measured there."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it is high enough to count as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by its text and metadata, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    model = cotraining.train(docs, read_table(spark, tables_dir, "labels"), METADATA)
    scored = docs.select("doc_id", model.quality("text").alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= GOOD)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text.train().extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
