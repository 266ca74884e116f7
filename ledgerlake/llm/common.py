"""Small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.sources.tables import ensure_checkpoint_dir, table_path

#: Space, tab, line feed, vertical tab, form feed, carriage return: the characters that separate words everywhere here.
SPACES = " \t\n\x0b\x0c\r"
#: The same as a regular expression that matches one run of them.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a stored table; whatever else it holds is left unread."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there.

    Later steps read the written rows instead of running the plan again, and a lost executor costs no more than a
    second read. A join on a materialised side starts with a plain shuffle, which adaptive execution can split when a
    key is hot.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def without_spaces(text: Column) -> Column:
    """``text`` with every separating character deleted; null stays null."""
    for character in SPACES:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def same(left: Column, right: Column) -> Column:
    """Equality that also holds between two nulls."""
    return left.eqNullSafe(right)


def row_mark() -> Column:
    """Tells rows with the same ``doc_id`` but different texts apart."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def repeat_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``copies`` in ``chosen`` says for its ``doc_id`` and ``row_mark``.

    ``docs`` needs ``doc_id`` and ``text`` and may have any other columns; they come back unchanged and in order. Rows
    repeated with the same id and text count together.
    """
    names = docs.columns
    totals = chosen.groupBy(F.col("doc_id").alias("__doc"), F.col("row_mark").alias("__mark")).agg(F.sum("copies").alias("__copies"))
    marked = docs.withColumn("__row_mark", row_mark())
    joined = marked.join(totals.filter("__copies > 0"), same(marked["doc_id"], totals["__doc"]) & (marked["__row_mark"] == totals["__mark"]))
    repeats = Window.partitionBy("doc_id", "__row_mark").orderBy(F.lit(0))
    first = joined.withColumn("__nth", F.row_number().over(repeats)).filter("__nth = 1")
    return first.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*_quoted(names))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``(doc_id, row_mark)`` that occurs in ``kept``; columns unchanged."""
    return repeat_documents(docs, kept.select("doc_id", "row_mark").distinct().withColumn("copies", F.lit(1)))


def _quoted(names: Sequence[str]) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]
