"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept. They are written
as Parquet in between, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.joins import broadcast_if_small
from millwright.llm import jobs, near_duplicates, secret_scan, toxicity
from millwright.session import new_run_dir, shared_dir


def _row(docs: DataFrame) -> DataFrame:
    """``text`` next to the whole document, so that columns of any name get through."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.grade(_row(docs), model).filter("not toxic").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one(docs, near_duplicates.near_duplicate_classes(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    document = F.xxhash64("doc_id", "text")  # tells documents with the same id apart
    found = jobs.overlap_of(spark, docs.select(document.alias("doc_id"), "text"), folder)
    tainted = found.filter("contaminated").select(F.col("doc_id").alias("_document")).distinct().checkpoint()
    rows = docs.select(F.struct("*").alias("row"), document.alias("_document"))
    return rows.join(broadcast_if_small(tainted), "_document", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    found = secret_scan.find_secrets(_row(docs))
    clean = found.select("row", secret_scan.redact(F.col("text"), F.col("secrets")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return clean.select(*(
        new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col("row")[f.name].alias(f.name) for f in docs.schema))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus_{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
