"""Grouping person records that belong to one customer, and reporting shared mailboxes.

Two persons are linked when they share an email key or a phone number. Groups are connected components of those
links. A contact links each of its persons to the first of them, so a mailbox shared by a huge number of records costs
one link for each, not their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import match_key
from ledgerlake.operators.components import connected_components
from ledgerlake.sources.tables import ensure_checkpoint_dir


def duplicate_emails(people: DataFrame) -> DataFrame:
    """Email keys (trailing spaces removed, lower case) held by two or more persons, with the sorted ids.

    The id list is the report's content; it is bounded by the number of persons sharing one mailbox.
    """
    keyed = people.filter(F.col("email_address").isNotNull()).select(
        match_key(F.col("email_address")).alias("email_key"), "business_entity_id"
    )
    return (
        keyed.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("person_count"), F.array_sort(F.collect_list("business_entity_id")).alias("ids"))
        .filter(F.col("person_count") >= 2)
        .select("email_key", "person_count", F.col("ids").alias("business_entity_ids"))
    )


def contact_links(people: DataFrame) -> DataFrame:
    """``(business_entity_id, contact)`` for every non-null email key and phone, tagged by kind."""
    emails = people.filter(F.col("email_address").isNotNull()).select(
        "business_entity_id", F.concat(F.lit("e:"), match_key(F.col("email_address"))).alias("contact")
    )
    phones = people.filter(F.col("phone_number").isNotNull()).select(
        "business_entity_id", F.concat(F.lit("p:"), F.col("phone_number")).alias("contact")
    )
    return emails.unionByName(phones).distinct()


def identity_groups(people: DataFrame) -> DataFrame:
    """Persons in groups of two or more: ``business_entity_id, group_id`` (smallest id of the group),
    ``group_size``. Links are followed through any number of persons."""
    ensure_checkpoint_dir(people.sparkSession)
    links = contact_links(people).checkpoint(eager=True)
    # Each person is linked to the first one with the same contact; the minimum is written out first, so that the
    # join on a much-shared contact can be split at run time.
    first = links.groupBy("contact").agg(F.min("business_entity_id").alias("first_id")).checkpoint(eager=True)
    groups = connected_components(links.join(first, "contact"), "business_entity_id", "first_id").checkpoint(eager=True)
    sizes = groups.groupBy("component").agg((F.count("*") + 1).alias("group_size")).checkpoint(eager=True)
    members = groups.join(sizes, "component").select(F.col("node").alias("business_entity_id"), F.col("component").alias("group_id"), "group_size")
    roots = sizes.select(F.col("component").alias("business_entity_id"), F.col("component").alias("group_id"), "group_size")
    return members.unionByName(roots)
