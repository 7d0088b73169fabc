"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept, and its result is written before the
next one reads it:

1. ``quality`` drops documents that the quality model rejects.
2. ``near_duplicates`` keeps one document of each group that shares 80 % of its shingles.
3. ``decontamination`` drops documents of which a twentieth or more stands in the benchmark.
4. ``secrets`` replaces credentials inside the texts.
5. ``packing`` cuts and packs what is left into token sequences.

All stages but the last return the columns of ``documents``. Nulls, empty texts, repeated rows
and empty tables pass through as the operators define it; a null text is rejected or kept by the
quality model like an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.llm import decontamination, near_duplicates, packing, quality, reports, secret_scan
from hashtide.session import materialize
from hashtide.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_quality(docs, reports.quality_model(spark, sf_dir), reports.LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Only the text decides, so documents are told apart by it and need no usable id.
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    passages = decontamination.find_passages(docs.select(F.md5("text").alias("found text"), "text"), benchmark, id_column="found text")
    copies = reports.contaminated(passages).where("contaminated").select("found text").distinct()
    return docs.join(copies, F.md5(docs["text"]) == copies["found text"], "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, reports.tokenizer_path())


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
