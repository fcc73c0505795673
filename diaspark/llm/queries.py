"""The operators of this subpackage, applied to whole tables of a folder.

Each function takes a session and the folder with ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet, and returns one row per document or page: counts, decisions, and digests
by which two runs can be compared without moving texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diaspark.llm import bpe, byte_bpe, cotraining, decontamination, fill_in_middle, html_text, jaccard_join, pii, quality_rules, secret_scan, url_filter


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _named(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is(kind: str):
    return lambda span: span["kind"] == kind


def _counted(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each exact kind, a digest of their spans, and all spans."""
    counts = {f"n_{k}": F.size(F.filter("spans", _is(k))).cast("bigint") for k in kinds}
    exact = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(c.alias(n) for n, c in counts.items()), F.sha2(_named(exact), 256).alias("base_sha256"), _named(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: where they stand, so that they can be cut or reported."""
    return _counted(secret_scan.find_secrets(_table(spark, sf_dir, "documents")), ("assign", "access", "hex"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark text, and of which."""
    found = decontamination.document_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), n=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of every document under 90 % similarity of its 3-word shingles."""
    found = jaccard_join.similar_components(_table(spark, sf_dir, "documents"), n=3, threshold="0.9")
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as subword tokens and back: token counts for budgets, and digests of both."""
    path = vocabulary_path()
    coded = bpe.decode(bpe.encode(_table(spark, sf_dir, "documents"), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url may be used, by rule or by the list of spam hosts."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is of good quality, and whether to keep it."""
    return cotraining.score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: where it stands, so that it can be redacted."""
    return _counted(pii.find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text")), ("email", "ip", "card", "phone"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, _table(spark, sf_dir, "labels")))
    return quality_rules.judged(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    texts = html_text.extract_main_text(_table(spark, sf_dir, "pages"), keep=("url",))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def byte_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as byte-level tokens for many languages, and back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, sf_dir, "documents"), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for infilling: its form, the sizes of its parts, and digests of
    the new text and of the text rebuilt from it."""
    made = fill_in_middle.rearrange(_table(spark, sf_dir, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
