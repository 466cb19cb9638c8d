"""One job per corpus operator: ``(spark, base) -> DataFrame`` over the tables in folder ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huurlens.llm import credentials, decontaminate, jaccard, language, mixing, personal, quality, repeats, simhash, tokens, toxicity
from huurlens.llm.texts import held_out
from huurlens.session import work_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def identify_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a quarter of them, ``held_out``, is never learnt from."""
    docs = _table(spark, base, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    names, profiles = language.learn_profiles(docs.where(~out))
    return language.identify_languages(docs, names, profiles).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def encode_tokens(spark: SparkSession, base: str, output: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token ids and report each document from the files read back."""
    output = output or work_dir(spark, "tokens")
    tokens.write_tokens(_table(spark, base, "documents"), output, tokens.tokenizer_path(tokenizers))
    return tokens.read_tokens(spark.read.schema(tokens.SEGMENT).parquet(output))


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words left in each document once passages of earlier documents are gone, as a digest."""
    kept = repeats.remove_repeats(_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Spans of personal data in each document."""
    return personal.personal_report(_table(spark, base, "documents"))


def find_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Spans of leaked credentials in each document."""
    return credentials.credentials_report(_table(spark, base, "documents"))


def find_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontaminate.contamination_report(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to keep."""
    return quality.quality_report(_table(spark, base, "documents"), _table(spark, base, "labels"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, base, "documents"))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document; labels of a third of them, ``held_out``, are never learnt from."""
    out = held_out(F.col("doc_id"), 3, 1)
    labels = _table(spark, base, "labels").where(~out)
    scored = toxicity.toxicity_report(_table(spark, base, "documents"), labels)
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted", "worst_score")


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of each document, where in the mix, and its source's target."""
    mixed = mixing.mix_documents(mixing.size_documents(_table(spark, base, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "places")


def group_similar(spark: SparkSession, base: str) -> DataFrame:
    """Documents that share nine tenths of their word 3-grams, by component."""
    return jaccard.similar_documents(_table(spark, base, "documents"))
