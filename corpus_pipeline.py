"""Pipeline that turns raw documents into training tokens.

The stages drop documents that quality rules reject, all but one document of each group of near
duplicates, and documents with benchmark passages; then they redact personal data and encode the
texts. A stage reads what the one before it wrote, so a failed run can go on from there."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diaspark.llm import bpe, decontamination, jaccard_join, pii, quality_rules
from diaspark.llm.queries import vocabulary_path
from diaspark.session import checkpoint_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the table ``labels``."""
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return quality_rules.judged(docs, rules).where("kept").select(*COLUMNS)


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its 5-word n-grams.

    A document is a pair of id and text: one that is delivered repeatedly is kept once, and of two
    texts under one id each stays or goes by itself."""
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    groups = jaccard_join.similar_components(rows, n=5, threshold="0.8", id_col="row").select("row", "component").distinct()
    members = rows.select("row", "doc_id").distinct().join(groups, "row")
    first = members.groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    similar = members.join(first, "component").where("row != first.row").select("row")
    # copies collapse before the shuffle, which then also serves the join
    return rows.dropDuplicates(["row"]).join(similar, "row", "left_anti").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark text. Of two texts under one id, each
    stays or goes by itself."""
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    found = decontamination.document_matches(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), n=10, id_col="row")
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("row")), "row", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    out = pii.redacted(pii.find_personal_data(docs))
    return out.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the token ids of its text and their number."""
    return bpe.encode(docs, vocabulary_path()).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_of_similar),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each stage's result is stored as Parquet in a
    new folder below the session's checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
