"""The corpus operators applied to the tables of a folder, each ``f(spark, table_dir)``.

Results name documents, pages and vectors by their ids and describe texts by checksums and
counts, so that they stay small beside the corpus; the operators themselves return the texts,
spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.llm import (
    chat_format,
    decontamination,
    embedding_duplicates,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    sharding,
    url_filter,
)
from hashtide.session import materialize
from hashtide.sources.tables import table_path

SHARDS = 24
# Documents below this probability of good quality are rejected.
LEAST_QUALITY = 0.3
# Host and path rules: the longest that fits an address decides.
LISTED_URLS = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# A document is contaminated when at least one word in this many lies in a benchmark phrase.
CONTAMINATED_SHARE = 20


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def _held_out(parts: int, part: int) -> Column:
    """Documents that no model learns from, chosen by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_model(spark: SparkSession, table_dir: str) -> quality.QualityModel:
    """Learned from four fifths of the labelled documents."""
    labels = _table(spark, table_dir, "labels").where(~_held_out(5, 0))
    return quality.fit_quality(_table(spark, table_dir, "documents"), labels)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probability of good quality of every document."""
    scored = quality.score_quality(_table(spark, table_dir, "documents"), quality_model(spark, table_dir))
    return scored.select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 1,024 tokens."""
    pieces = packing.tokenize_pieces(_table(spark, table_dir, "documents"), tokenizer_path(), keep_words=True)
    summed = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.place_pieces(summed).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = _table(spark, table_dir, "documents")
    model = language_id.fit_language_model(documents.where(~_held_out(4, 2)))
    return language_id.identify_languages(documents, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", F.size("runs").alias("n_runs")
    )


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, table_dir, "documents"), percent=85)


def conversation_perspectives(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every conversation as each of its speakers would have it, with the spans to learn."""
    return chat_format.render_perspectives(_table(spark, table_dir, "conversations"))


def contaminated(passages: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words in benchmark phrases) and ``contaminated`` to found passages."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return passages.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))
    )


def benchmark_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    passages = decontamination.find_passages(_table(spark, table_dir, "documents"), _table(spark, table_dir, "benchmark"))
    return contaminated(passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shard and place of every document, and where it goes when a shard is added."""
    text = F.encode("text", "UTF-8")
    rows = _table(spark, table_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicate_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return embedding_duplicates.near_vector_groups(_table(spark, table_dir, "embeddings"), cosine=0.98)


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    listed = [url_filter.listed_rule(verdict, rule) for verdict, rule in LISTED_URLS]
    return url_filter.judge_urls(_table(spark, table_dir, "pages"), [*listed, *url_filter.DEFAULT_PATTERNS])


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Credentials found in each document, as counts and as places in code points."""
    found = secret_scan.scan_secrets(_table(spark, table_dir, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licenses stated in each document, and where the license families are named."""
    found = license_scan.scan_licenses(_table(spark, table_dir, "documents"))
    named = F.filter("statements", lambda s: s["kind"] == "phrase")
    starts = F.transform(named, lambda s: s["start"].cast("long"))

    def listed(statements: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(statements, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.filter("statements", lambda s: s["kept"] | (s["kind"] == "phrase"))).alias("labels"),
        "score",
    )
