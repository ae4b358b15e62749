"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept, written as Parquet and read again,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.benchmark_leaks import without_leaks
from ledgerloom.llm.byte_bpe import encode_texts, read_ranks, vocabulary_file
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.quality_rules import clean_lines
from ledgerloom.llm.secrets import find_secrets, mask_secrets
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.workspace import materialise


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length brought up to date where there is one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("bigint"))
    return changed.select(docs.columns)


def _wrapped(docs: DataFrame) -> DataFrame:
    """The text beside all columns in one, so that no name can clash with a stage's own."""
    return docs.select("text", F.struct(*docs.columns).alias("doc"))


def _with_text(df: DataFrame, text: str, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``doc``, with the text from column ``text``."""
    return _like(df.select(*(F.col(text).alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns)), docs)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail the rules or lose too much text. Each row is
    judged by itself, so ids may repeat or be missing; a null or empty text fails."""
    return _with_text(clean_lines(_wrapped(docs)).where("kept"), "clean_text", docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    A document is an id with its text: rows that repeat it become one. Different texts under
    one id, and rows without an id, are compared under a 61-bit hash of both instead. These
    hashes lie above usual ids, those without an id last: near copies are found fastest from an
    original that comes first.
    """
    names = materialise(docs.select("doc_id", F.xxhash64("text").alias("text")), "document-names")
    docs, columns = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_doc")), docs.columns  # no name can clash
    mixed = materialise(names.where("doc_id is not null").groupBy("doc_id").agg(F.min("text").alias("lo"), F.max("text").alias("hi"))
                        .where("lo != hi").select("doc_id", F.lit(True).alias("_mixed")), "mixed-ids")
    keyed = docs.join(mixed, "doc_id", "left") if mixed.count() else docs.withColumn("_mixed", F.lit(None))
    above = F.when(F.col("doc_id").isNull(), F.lit(1 << 62)).otherwise(F.lit(1 << 61))
    key = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 61) - 1)).bitwiseOR(above)
    keyed = keyed.withColumn("_key", F.when(F.col("doc_id").isNull() | F.col("_mixed").isNotNull(), key)
                             .otherwise(F.col("doc_id").cast("bigint")))
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    surplus = materialise(groups.where("not kept").select(F.col("doc_id").alias("_key")), "surplus")
    left = keyed.join(surplus, "_key", "left_anti")
    if names.groupBy("doc_id", "text").count().where("count > 1").count():
        left = left.dropDuplicates(["_key", "doc_id", "text"])
    return left.select(*(F.col(f"_doc.`{c}`") for c in columns))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking credentials; documents stay."""
    source = "source" if "source" in docs.columns else "doc_id"
    found = find_secrets(docs, repository="doc_id", owner=source)
    live = materialise(found.where("size(live) > 0").select("text_sha256", "live"), "live-secrets")
    return _with_text(mask_secrets(_wrapped(docs), live), "text", docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row's token ids (``ids``) and their number instead of its text; other columns stay."""
    encoded = encode_texts(docs, read_ranks(vocabulary_file()))
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secrets", hide_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
