"""Exact de-duplication by progressive refinement.

Documents are equal when their texts are identical after all separating white space is deleted. Most documents have no
copy, and a cheap key proves it: first the length, then a hash of the beginning. Only documents that share both with
another one have their whole text hashed, with SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bloom import build_filter, flag_possible
from ledgerlake.llm.common import keep_documents, materialise, row_mark, without_spaces

#: Characters of the squeezed text that the prefix hash covers.
PREFIX = 128


def _short_key(squeezed: Column) -> Column:
    """Length and prefix hash of a text without white space, folded into one number."""
    return F.xxhash64(F.length(squeezed), F.substring(squeezed, 1, PREFIX))


def find_exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, any others).

    Returns ``doc_id``, ``row_mark``, ``keep_id`` (the ``doc_id`` of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space (null for documents that a shorter key proves unique, unless
    ``hash_all``). Of equal texts the longest original stays, counted in code points, then the smallest ``doc_id``.
    A null text counts as empty, and all empty texts are equal. Null ids order before others. Of rows repeated with
    the same id and text, one is kept.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select("doc_id", "text", without_spaces(F.col("text")).alias("squeezed"))
    shared = keyed.groupBy(_short_key(F.col("squeezed")).alias("short_key")).count().filter("count > 1")
    rows = flag_possible(keyed.withColumn("short_key", _short_key(F.col("squeezed"))), "short_key", materialise(build_filter(shared, "short_key")), "possible")
    digest = F.sha2("squeezed", 256)
    hashed = materialise(
        rows.select(
            "doc_id",
            row_mark().alias("row_mark"),
            # Tells repeated rows apart; fixed once the rows are written.
            F.monotonically_increasing_id().alias("row_number"),
            F.length("text").alias("code_points"),
            "possible",
            (digest if hash_all else F.when(F.col("possible"), digest)).alias("text_sha256"),
        )
    )
    first = F.min(F.struct(-F.col("code_points"), "doc_id", "row_number"))
    groups = materialise(
        hashed.filter("possible").groupBy(F.col("text_sha256").alias("digest")).agg(first.alias("first"), F.count("*").alias("size")).filter("size > 1")
    )
    joined = hashed.join(groups, hashed["text_sha256"] == groups["digest"], "left")
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return joined.select(
        "doc_id",
        "row_mark",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("size").isNull() | (F.col("first.row_number") == F.col("row_number"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts; columns unchanged."""
    return keep_documents(docs, find_exact_duplicates(docs).filter("kept"))
