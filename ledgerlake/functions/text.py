"""Text rules of the data-entry checks and of statement-text extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cut(col: Column, length: int) -> Column:
    """Cut a form field to its declared length, in characters."""
    return F.substring(col, 1, length)


def is_blank(col: Column) -> Column:
    """NULL, empty or only spaces (U+0020). Tabs and other white space are not blank."""
    return col.isNull() | (F.rtrim(col) == F.lit(""))


def match_key(col: Column) -> Column:
    """Key under which names and emails compare: letter case and trailing spaces are ignored.

    Leading spaces and accents still count.
    """
    return F.lower(F.rtrim(col))


def utf16_slice(text: Column, start_offset: Column, end_offset: Column) -> Column:
    """The running statement inside a batch text, from byte offsets into its UTF-16 form.

    ``start_offset`` and ``end_offset`` count bytes of two-byte characters; ``end_offset = -1`` means to the end.
    The slice starts at unit ``start_offset / 2 + 1`` and takes ``(end - start_offset) / 2 + 1`` units, stopping
    at the end of the text.
    """
    encoded = F.encode(text, "UTF-16LE")
    end = F.when(end_offset == -1, F.octet_length(encoded)).otherwise(end_offset)
    first_unit = F.floor(start_offset / 2).cast("int") + 1
    units = ((end - start_offset) / 2).cast("int") + 1
    sliced = F.substring(encoded, (first_unit - 1) * 2 + 1, F.greatest(units, F.lit(0)) * 2)
    return F.decode(_mend_edges(sliced), "UTF-16LE")


def _mend_edges(units: Column) -> Column:
    """Replace a surrogate half left at either edge of a UTF-16LE slice by U+FFFD, so the slice decodes.

    Only the edges can hold a lone half: the slice is cut from valid text.
    """
    n = F.octet_length(units)
    replacement = F.unhex(F.lit("FDFF"))
    first_high_byte = F.hex(F.substring(units, 2, 1))
    last_high_byte = F.hex(F.substring(units, F.greatest(n, F.lit(1)), 1))
    def is_low(b: Column) -> Column:
        return (b >= F.lit("DC")) & (b <= F.lit("DF"))

    def is_high(b: Column) -> Column:
        return (b >= F.lit("D8")) & (b <= F.lit("DB"))

    head = F.when(is_low(first_high_byte) | ((n == 2) & is_high(first_high_byte)), replacement).otherwise(
        F.substring(units, 1, 2)
    )
    middle = F.when(n > 4, F.substring(units, 3, F.greatest(n - 4, F.lit(0)))).otherwise(F.unhex(F.lit("")))
    tail = F.when(n >= 4, F.when(is_high(last_high_byte), replacement).otherwise(F.substring(units, n - 1, 2))).otherwise(
        F.unhex(F.lit(""))
    )
    return F.when(n == 0, units).otherwise(F.concat(head, middle, tail))


def row_fingerprint(df: DataFrame) -> Column:
    """64-bit hash of a row in which a NULL is marked distinctly from every value, so that NULLs in different
    columns do not collide."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in df.columns]
    return F.xxhash64(F.concat_ws("\u0001", *parts))
