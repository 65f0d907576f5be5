"""From raw documents to a tokenised training mix, in stages that are stored one by one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.llm import importance_resampling, ngram_join, piece_matching, quality_rules, source_mixing
from bazaarflow.llm.common import read_table
from bazaarflow.session import checkpoint_root


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a rule or whose rule statistics are anomalous."""
    return quality_rules.drop_bad_documents(docs, read_table(spark, sf_dir, "labels"))


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good and clean."""
    return importance_resampling.keep_resampled(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share."""
    return source_mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every document into token ids."""
    return piece_matching.encode_documents(docs)


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("quality_classifier", pass_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is stored in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus_{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
