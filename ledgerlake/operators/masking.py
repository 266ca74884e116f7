"""Masked copies of personal data: nobody can be recognised, yet equal contacts stay equal."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import match_key


def keyed_code(value: Column, secret: str, purpose: str) -> Column:
    """64 hexadecimal digits that only ``secret`` leads to; equal for equal values of one ``purpose``."""
    inner, outer = (sha256(f"{side}:{purpose}:{secret}".encode()).hexdigest() for side in ("inner", "outer"))
    return F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), value), 256)), 256)


def masked_people(people: DataFrame, secret: str) -> DataFrame:
    """``people`` with masked names, emails, phone numbers and street addresses, and without titles.

    Null stays null. Emails equal but for letter case and trailing spaces get the same mask, as do equal phone numbers,
    so the copy links the same persons. Names and addresses are masked person by person, since equal masks would give
    away which names are common.
    """
    def own(column: str, label: str) -> Column:
        code = keyed_code(F.col("business_entity_id").cast("string"), secret, column)
        return F.when(F.col(column).isNotNull(), F.concat(F.lit(label), F.substring(code, 1, 24)))

    email = F.substring(keyed_code(match_key(F.col("email_address")), secret, "email"), 1, 32)
    phone = F.substring(F.translate(keyed_code(F.col("phone_number"), secret, "phone"), "abcdef", "012345"), 1, 25)
    return people.withColumns({
        "title": F.lit(None).cast("string"),
        "first_name": own("first_name", "First-"),
        "middle_name": own("middle_name", "Middle-"),
        "last_name": own("last_name", "Last-"),
        "email_address": F.concat(email, F.lit("@masked.test")),
        "phone_number": phone,
        "address_line1": own("address_line1", "Street "),
    })
