"""Ready-to-run corpus jobs over the tables of one folder, each returning one row per document or page.

Every job takes ``(spark, tables_dir)`` and reads ``{tables_dir}/{name}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (decontamination, example_packing, kd_shards, near_duplicates, private_data, quality_votes,
                          ranked_search, site_lines, source_mix, token_alignment, token_files, toxicity, web_archives)
from tillstar.sources.storage import store_and_read

END_ID = 2
EXAMPLE_END_ID = 1
SPECIAL_IDS = {"<|endoftext|>": 50256}
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def coded_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token-id files and read them back: place, length and checksum of each."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_files(
        token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer, END_ID))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out to test it."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = toxicity.train(documents, _table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "sentences")


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    return site_lines.without_boilerplate(_table(spark, tables_dir, "pages"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the plain matches, and all spans."""
    found = private_data.find_private_data(_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = {k}))").cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(private_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2("base_text", 256).alias("base_sha256"), F.col("text").alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs, and the one kept of each."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, make these seekable, and list the records read back."""
    streams = web_archives.write_archives(_table(spark, tables_dir, "pages"))
    return web_archives.read_archives(web_archives.normalise(streams))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of nearly equal bytes by length and language."""
    rows = kd_shards.placed(_table(spark, tables_dir, "documents"),
                            [kd_shards.scaled(F.col("n_chars")), kd_shards.named(F.col("lang"))])
    rows = store_and_read(rows.select("doc_id", "place", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")),
                          "kd-documents")
    dealt = kd_shards.assign(rows, kd_shards.grow(rows, SHARDS), SHARDS)
    return kd_shards.numbered(dealt).select(
        "doc_id", F.col("place.size").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, substituted words allowed."""
    return decontamination.find_passages(_table(spark, tables_dir, "documents"),
                                         _table(spark, tables_dir, "benchmark")).drop("text_key")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text, and whether its quality suffices."""
    measured = store_and_read(quality_votes.measure(_table(spark, tables_dir, "documents")).select("doc_id", "quality"),
                              "quality-measures")
    return quality_votes.judge(measured).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "posterior")])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix weighting the sources 5, 2, 1 and so on takes of every document."""
    documents = _table(spark, tables_dir, "documents")
    drawn = store_and_read(source_mix.with_luck(documents).select("doc_id", "source", "mix"), "mix-sizes")
    weights = source_mix.cycling_weights(drawn.select("source").distinct(), SOURCE_WEIGHTS)
    goals, plan = source_mix.plan_mix(drawn, weights)
    return (source_mix.take(drawn, plan).withColumn("source_key", F.col("mix.source_key"))
            .join(goals.drop("source"), "source_key")
            .select("doc_id", F.col("mix.size").alias("size"), "source_size", "target",
                    (F.col("mix.size") * F.col("copies")).alias("taken"), "source", "copies"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens, and list their pieces."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = example_packing.pack_examples(_table(spark, tables_dir, "documents"), ranks, EXAMPLE_END_ID, SPECIAL_IDS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                        os.path.join(folder, "piece_bpe_32k.model"))
