"""Corpus jobs over a folder of Parquet tables: each reads its whole table,
applies one operator of this package and returns a digest of the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import (
    decontamination, main_text, near_duplicates, neighbours, packing, periodic_runs, personal_data, repeats, secret_scan, sharding,
    simhash, token_alignment, toxicity,
)
from millwright.session import new_run_dir, shared_dir

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    shared_dir(spark)  # names the checkpoint folder where a local session has none
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard among 24, its slot there, and its shard among 25.

    The shard follows from the document's id and the number of shards, so a
    training run can add a shard without dealing all documents anew.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their
    spans, and all spans, those found by entropy included."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    kind = secret_scan.KINDS.index
    count = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == kind(name))).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != kind("entropy"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"),
        count("entropy").alias("n_entropy"))


def benchmark_items(spark: SparkSession, folder: str) -> list[tuple[str, str | None]]:
    """The benchmark's items, up to one more than its permitted size in bytes."""
    items = _table(spark, folder, "benchmark").filter(F.col("item_id").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > decontamination.MAX_BENCHMARK_BYTES:
        raise ValueError("the benchmark is too large to send to every task; search it in parts")
    return [(row[0], row[1]) for row in items.select(F.col("item_id").cast("string"), "text").collect()]


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text: words inside any run of 13
    words of a benchmark item, and which items. A document with a twentieth of
    its words hit counts as contaminated."""
    return overlap_of(spark, _table(spark, folder, "documents"), folder)


def overlap_of(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``benchmark_overlap`` for documents that are already at hand."""
    index = decontamination.stored_index(spark, docs, new_run_dir(spark, "word_index"))
    found = decontamination.find_phrases(index, benchmark_items(spark, folder))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest
    ``doc_id``, and whether the document is the one of its class to keep."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents")).select("doc_id", "class_id", "stays")


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxicity grade of every document and whether it counts as
    toxic, by a model fitted on the labelled documents of the same folder."""
    return graded(_table(spark, folder, "documents").select("doc_id", "text"), spark, folder).select(
        "doc_id", "severity", "toxic")


def graded(docs: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their toxicity grade."""
    return toxicity.grade(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each with the same
    mixture of sources."""
    return packed(_table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """The pieces of packed documents, their ids as a checksum. The vocabulary
    is read from the folder that TOKENIZER_DIR names."""
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or
    more that occur anywhere else, as byte counts and a digest, and whether it
    had any."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"), (removed > 0).alias("repeats"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by its id."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of e-mail and IP
    addresses, card and phone numbers, and all spans, other kinds included."""
    docs = _table(spark, folder, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    names = F.array(*(F.lit(k) for k in personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", count(0).alias("n_email"), count(1).alias("n_ip"), count(2).alias("n_card"), count(3).alias("n_phone"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < 4)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = main_text.extract_main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of documents that
    chains of similar fingerprints join, named by its smallest ``doc_id``."""
    return simhash.similar_groups(_table(spark, folder, "documents"))


def loops_in(docs: DataFrame) -> DataFrame:
    """Loops in ``docs`` (``doc_id``, ``text``): their number, the one with the
    most periods, a digest of all, and one of the text without repetitions."""
    found = periodic_runs.find_runs(docs)
    # Cross products compare length / period exactly; among equals the first stays.
    better = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(better(a, b), b).otherwise(a))
    line = lambda run: F.concat(F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n"))
    found = found.select("row.doc_id", "runs", "collapsed", most.alias("most"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document: tokens,
    groups in which both agree, and how common the linked ids are in the whole
    corpus. The vocabularies lie in the folder that TOKENIZER_DIR names."""
    names = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align(_table(spark, folder, "documents"), *names)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = new_run_dir(spark, "token_alignment")
    aligned.select("row.doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "pairs", "counts").write.parquet(path)
    stored = spark.read.parquet(path)
    scored = token_alignment.score_links(
        stored, token_alignment.pair_counts(stored).checkpoint(), ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
