"""Jobs over stored corpora: ``(spark, data_dir) -> DataFrame``. Each reads a whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import exact_dedup, languages, lexical_search, lm_scores, mixing, packing, quality_rules, secret_scan, simhash, topk, toxicity, url_filter, whitening
from ledgerlake.llm.common import read_columns

#: Host and path beginnings that the crawl takes or leaves.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _remainder(divisor: int) -> Column:
    """Deals documents into ``divisor`` even parts by their id, to learn from some and hold out others."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of another apart from white space, and which one of each group stays."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    found = exact_dedup.find_exact_duplicates(docs, hash_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 4-word shingles differ in at most 4 bits, directly or through others."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return simhash.near_duplicate_groups(docs, words=4, max_bits=4).select("doc_id", "fingerprint", "component_id")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its tokens.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json``; by default a GPT-2 sized one in ``$TOKENIZER_DIR``.
    """
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    pieces = packing.pack_documents(docs, _tokenizer(tokenizer))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from each document."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, judged by models that learn from four fifths of the labelled ones."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    models = languages.learn_languages(docs.filter(_remainder(5) != 0))
    judged = languages.identify_languages(docs, models)
    return judged.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "bits", "rejected")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 embeddings with the largest inner product for every hundredth one, in whole 1024ths."""
    stored = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = stored.select("vec_id", topk.whole_numbers(F.col("embedding"), 1024).alias("vector"))
    return topk.search_vectors(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their 32 leading components, each of variance 1, computed on whole 64ths.

    ``deviation`` is null where it exceeds a long, which takes tens of millions of vectors.
    """
    stored = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    whole = F.transform(topk.whole_numbers(F.col("embedding"), 64), lambda x: x + 1_000_000)
    return whitening.whiten(stored.select("vec_id", whole.alias("vector")), 32).withColumn("deviation", F.col("deviation").try_cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url")
    return url_filter.judge_urls(pages, spark.createDataFrame(URL_RULES, "rule string, verdict string")).drop("url")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, judged by a model that learns from four fifths of the labels."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic")
    model = toxicity.learn_toxicity(docs, labels.filter(_remainder(5) != 0))
    judged = toxicity.score_toxicity(docs, model)
    return judged.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Numbers and places of secrets in each document; ``base_sha256`` covers the known forms, ``spans`` all."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    found = secret_scan.scan_secrets(docs, _tokenizer(tokenizer))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = listed(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of each document under a language model that learns from six sevenths of them."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    scored = lm_scores.score_documents(docs.withColumn("learned", ~(_remainder(7) == 2) | F.col("doc_id").isNull()).withColumnRenamed("lang", "topic"))
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are long enough, not made of repeats, and like the others of their language and source."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = quality_rules.judge_quality(docs).withColumn("base_failed", failed)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("usual")).alias("kept"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the weightiest terms with each benchmark item, to look for leaked items."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return lexical_search.search_documents(docs, read_columns(spark, data_dir, "benchmark", "item_id", "text"), 50)
