"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes the documents that the last one left and writes its own as Parquet, so a
lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huurlens.llm import decontaminate, mixing, simhash, tokens, toxicity
from huurlens.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are not toxic; those without an id or text stay."""
    scored = toxicity.toxicity_report(docs, spark.read.parquet(f"{base}/labels.parquet"))
    toxic = scored.where("predicted = 1").select(F.col("doc_id").alias("toxic_id"))
    return docs.join(toxic, docs["doc_id"] == toxic["toxic_id"], "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return simhash.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark passage; those without text stay."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, sources mixed evenly; those without words go."""
    return mixing.apply_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of the mix in its order, written to files; one row per use of a document says where they are."""
    output = work_dir(spark, "corpus-tokens")
    tokens.write_tokens(docs, output, tokens.tokenizer_path(), as_stored=True)
    return tokens.read_tokens(spark.read.schema(tokens.SEGMENT).parquet(output))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the ``documents`` table in folder ``base``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
