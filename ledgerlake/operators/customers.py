"""Customer onboarding, archival of inactive customers and purging of archived ones.

Onboarding checks a table of requests as if they had been submitted one at a time in ``request_id`` order: a
failed check gives a rejected row with a reason instead of stopping the batch. The one rule that depends on
earlier requests (an email may be taken by an earlier accepted request) is resolved with a per-email minimum,
which Spark aggregates map-side, so a heavily reused address does not skew the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import cut, is_blank, match_key, parse_ts, ts_lit
from ledgerlake.operators.reports import inactive_accounts, inactivity_cutoff
from ledgerlake.sources.tables import ensure_checkpoint_dir

# Form limits of the onboarding request, in characters.
FIELD_LIMITS = {
    "first_name": 50,
    "last_name": 50,
    "email_address": 50,
    "phone": 25,
    "address_line1": 60,
    "city": 30,
    "state_province": 50,
    "postal_code": 15,
    "country_region": 3,
}

# Rejection reasons, in the order the checks run.
CUSTOMER_RULES = [
    "blank_first_name",
    "blank_last_name",
    "invalid_email",
    "email_in_use",
    "blank_address",
    "unknown_state",
]


def cut_requests(requests: DataFrame, default_country: str = "US") -> DataFrame:
    """Cut every field to its form limit; a NULL country means ``default_country``."""
    cols: list[Column] = [F.col("request_id"), F.col("requested_at")]
    for name, limit in FIELD_LIMITS.items():
        value = cut(F.col(name), limit)
        if name == "country_region":
            value = F.coalesce(value, F.lit(default_country))
        cols.append(value.alias(name))
    return requests.select(*cols)


def _resolve_states(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Match each request's state name within its country, ignoring case and trailing spaces."""
    lookup = states.groupBy(
        match_key(F.col("name")).alias("__state_key"), match_key(F.col("country_region_code")).alias("__country_key")
    ).agg(F.min("state_province_id").alias("state_province_id"))
    keyed = requests.withColumn("__state_key", match_key(F.col("state_province"))).withColumn(
        "__country_key", match_key(F.col("country_region"))
    )
    return keyed.join(lookup, ["__state_key", "__country_key"], "left").drop("__state_key", "__country_key")


def validate_customers(requests: DataFrame, people: DataFrame, states: DataFrame) -> DataFrame:
    """Check cut requests; returns every request column plus ``status``, ``reason``, ``state_province_id`` and
    ``email_key``.

    Per email key, the first request passing every other rule is accepted; later requests that reach the email
    rule fail it, as do requests whose email a person already holds.
    """
    req = _resolve_states(requests, states).withColumn("email_key", match_key(F.col("email_address")))
    held = people.filter(F.col("email_address").isNotNull()).select(
        match_key(F.col("email_address")).alias("email_key")
    ).distinct().withColumn("__held", F.lit(True))
    req = req.join(held, "email_key", "left")

    fail1 = is_blank(F.col("first_name"))
    fail2 = is_blank(F.col("last_name"))
    fail3 = is_blank(F.col("email_address")) | ~F.col("email_address").like("%@%.%")
    fail5 = is_blank(F.col("address_line1"))
    fail6 = F.col("state_province_id").isNull()
    held_by_person = F.coalesce(F.col("__held"), F.lit(False))
    ensure_checkpoint_dir(req.sparkSession)
    # The checked requests feed both the per-email winners and the final verdicts; materialised once, the joins
    # against people and states run once.
    req = (
        req.withColumn("__reaches_email", ~(fail1 | fail2 | fail3))
        .withColumn("__would_pass", F.col("__reaches_email") & ~held_by_person & ~fail5 & ~fail6)
        .checkpoint(eager=True)
    )
    winners = (
        req.filter("__would_pass")
        .groupBy("email_key")
        .agg(F.min("request_id").alias("__winner"))
    )
    req = req.join(winners, "email_key", "left")
    fail4 = held_by_person | (F.col("__winner").isNotNull() & (F.col("__winner") < F.col("request_id")))
    reason = (
        F.when(fail1, F.lit(CUSTOMER_RULES[0]))
        .when(fail2, F.lit(CUSTOMER_RULES[1]))
        .when(fail3, F.lit(CUSTOMER_RULES[2]))
        .when(fail4, F.lit(CUSTOMER_RULES[3]))
        .when(fail5, F.lit(CUSTOMER_RULES[4]))
        .when(fail6, F.lit(CUSTOMER_RULES[5]))
    )
    return (
        req.withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
        .drop("__held", "__reaches_email", "__would_pass", "__winner")
    )


def new_ids(existing_max: int, order_col: str = "request_id", base: int = 0) -> Column:
    """New keys above every existing key: ``existing_max + (order_col - base) + 1``.

    The order column is unique, so the keys are unique; they depend only on the data, so a retried task or a
    rerun of the job assigns the same keys. Gaps are allowed.
    """
    return (F.lit(existing_max) + (F.col(order_col) - F.lit(base)) + F.lit(1)).cast("long")


def onboarding_rows(
    validated: DataFrame,
    max_person_id: int,
    max_customer_id: int,
    min_request_id: int,
) -> DataFrame:
    """Accepted requests with their new ``person_id`` and ``customer_id``."""
    accepted = validated.filter(F.col("status") == "accepted")
    return accepted.select(
        "request_id",
        new_ids(max_customer_id, base=min_request_id).alias("customer_id"),
        new_ids(max_person_id, base=min_request_id).alias("person_id"),
        "first_name",
        "last_name",
        "email_address",
        "phone",
        "address_line1",
        "city",
        "state_province_id",
        "postal_code",
        "requested_at",
    )


def _guid(kind: str, key: Column) -> Column:
    """A GUID that depends on the new key alone, so that a repeated task gives the same one."""
    digits = F.upper(F.md5(F.concat(F.lit(kind), key.cast("string"))))
    return F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def new_person_rows(onboarded: DataFrame) -> DataFrame:
    """Person rows for onboarded customers: individual customers, no name style, no promotions."""
    return onboarded.select(
        F.col("person_id").alias("business_entity_id"),
        F.lit("IN").alias("person_type"),
        F.lit(False).alias("name_style"),
        F.lit(None).cast("string").alias("title"),
        "first_name",
        F.lit(None).cast("string").alias("middle_name"),
        "last_name",
        F.lit(0).alias("email_promotion"),
        "email_address",
        F.col("phone").alias("phone_number"),
        "address_line1",
        "city",
        "state_province_id",
        "postal_code",
        _guid("person:", F.col("person_id")).alias("rowguid"),
        F.col("requested_at").alias("modified_date"),
    )


def _padded(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values are kept whole (``lpad`` alone would cut them)."""
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def new_account_rows(onboarded: DataFrame) -> DataFrame:
    """Individual customer accounts: person set, no store or territory, account number from the new key."""
    return onboarded.select(
        "customer_id",
        "person_id",
        F.lit(None).cast("long").alias("store_id"),
        F.lit(None).cast("int").alias("territory_id"),
        F.concat(F.lit("AC"), _padded(F.col("customer_id").cast("string"), 8)).alias("account_number"),
        _guid("customer:", F.col("customer_id")).alias("rowguid"),
        F.col("requested_at").alias("modified_date"),
    )


def archive_rows(
    accounts: DataFrame,
    headers: DataFrame,
    as_of: str | dt.datetime,
    months: int,
    actor: str,
    max_archive_id: int = 0,
) -> DataFrame:
    """Archive rows for customers inactive for ``months`` months before ``as_of`` or who never ordered."""
    moment = parse_ts(as_of)
    inactivity_cutoff(moment, months)
    inactive = inactive_accounts(accounts, headers, moment, months)
    return inactive.select(
        (F.lit(max_archive_id) + F.col("customer_id")).cast("long").alias("archive_id"),
        "customer_id",
        "person_id",
        "store_id",
        "territory_id",
        "account_number",
        F.lit(actor).alias("archived_by"),
        ts_lit(moment).alias("archived_date"),
        F.lit(f"Inactive for over {months} months").alias("archive_reason"),
    )


def purge_archived(accounts: DataFrame, archive: DataFrame) -> DataFrame:
    """Accounts whose customer id is nowhere in the archive."""
    return accounts.join(archive.select("customer_id").distinct(), "customer_id", "left_anti")


def deleted_accounts(accounts: DataFrame, archive: DataFrame) -> DataFrame:
    """Accounts the purge removes."""
    return accounts.join(archive.select("customer_id").distinct(), "customer_id", "left_semi")
