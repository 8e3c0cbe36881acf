"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.bpe import Coder, encode
from gradeflow.llm.jaccard_join import without_copies
from gradeflow.llm.mixing import mixing_plan, with_copies, word_count
from gradeflow.llm.secrets import random_limits, redacted, with_secrets
from gradeflow.llm.stages import stored
from gradeflow.llm.tables import read
from gradeflow.llm.toxicity import fit_severity, score_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the severity model, fitted on the labelled ones, rejects."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return score_severity(docs, fit_severity(docs, labels)).where("NOT toxic").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a sign; ``n_chars`` follows."""
    found = with_secrets(docs, random_limits(docs))
    clean = found.withColumn("text", redacted(F.col("text"), F.col("secrets"))).drop("secrets")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks; repeats are repeated rows."""
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    mixed = with_copies(docs, mixing_plan(sizes), word_count("text")).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the vocabulary in the folder that TOKENIZER_DIR names."""
    coder = Coder(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode(docs, coder).select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
