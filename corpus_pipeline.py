"""Turn stored documents into packed training sequences, one stage after another.

Every stage reads what the one before it kept, and its result is written before the next begins. A run that fails can
so be looked at stage by stage, and no stage repeats the work of an earlier one.

Null texts count as empty: they hold no letter, so the first stage drops them. Null languages and sources, null ids and
extra columns are kept as they are. Of repeated rows the second stage leaves one. An empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import exact_dedup, languages, mixing, packing, simhash
from ledgerlake.llm.common import repeat_documents
from ledgerlake.sources.tables import new_run_dir, table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the labelled languages; text without letters and text in no such language goes."""
    return languages.drop_unidentified(docs, languages.learn_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space only."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints over 4-word shingles are linked by 4 bits or fewer."""
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: some not at all, some up to three times."""
    return repeat_documents(docs, mixing.mix_sources(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed sequences."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
