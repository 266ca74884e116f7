"""Request-log monitoring, dataset usage and entitlement review.

The request log holds sampled server requests with their cost, login and the object and permission they touched.
Entitlements list role memberships and role permissions. Coverage of each logged access is decided in one pass
over the log: an equi-join on the login to the permission rows of its roles, a scope and permission test, and one
grouping per request. The entitlement table only grows with roles and grants.
"""

from __future__ import annotations

from decimal import Decimal
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions import utf16_slice

# What a statement is cut into, from left to right: comments, quoted texts, numbers, words, single characters.
STATEMENT_PARTS = (
    r"--[^\r\n]*|/\*[\s\S]*?(?:\*/|\z)|'[^']*+(?:''[^']*+)*+'"
    r"|(?<![\p{L}\p{N}_@#$])[0-9]+(?:\.[0-9]+)?(?![\p{L}\p{N}_@#$])|[\p{L}\p{N}_@#$]+|[\s\S]"
)

# An hour in microseconds, and hours in a week.
HOUR, WEEK = 3_600_000_000, 168

# Datasets reviewed for usage by default: (schema_name, table_name).
USAGE_DATASETS = [
    ("Sales", "SalesOrderHeader"),
    ("Production", "Product"),
    ("Sales", "Customer"),
    ("dbo", "CustomerArchive"),
    ("Sales", "Store"),
]

# Roles reviewed by default.
REVIEWED_ROLES = ["sales_role", "hr_role", "dba_role"]

# Access kinds counted by the usage report, with their column suffixes.
ACCESS_KINDS = [("seek", "seeks"), ("scan", "scans"), ("lookup", "lookups"), ("update", "updates")]


def long_running_requests(log: DataFrame, threshold_seconds: int | float = 30) -> DataFrame:
    """User requests with text that ran longer than ``threshold_seconds`` (exactly the threshold is out)."""
    micros = F.lit(1000000).cast("decimal(7,0)")
    # Whole microseconds on the column's own type, so that the scan can skip by it.
    threshold = floor(Decimal(str(threshold_seconds)) * 1_000_000)
    slow = log.filter(
        F.col("is_user_process")
        & F.col("statement_text").isNotNull()
        & (F.col("elapsed_us") > F.lit(threshold).cast("long"))
    )
    return slow.select(
        "request_id",
        "session_id",
        "status",
        "command",
        (F.col("cpu_us").cast("decimal(19,0)") / micros).cast("decimal(25,6)").alias("cpu_seconds"),
        (F.col("elapsed_us").cast("decimal(19,0)") / micros).cast("decimal(25,6)").alias("elapsed_seconds"),
        "logical_reads",
        "writes",
        "database_name",
        "login_name",
        "host_name",
        utf16_slice(F.col("statement_text"), F.col("start_offset"), F.col("end_offset")).alias("query_text"),
        F.col("query_plan").alias("execution_plan"),
    )


def statement_pattern(statement: Column) -> Column:
    """``statement`` without what differs between runs of one query.

    Comments become a space, quoted texts and numbers ``?``; letter case and runs of white space do not count.
    """
    def plain(part: Column) -> Column:
        comment = part.startswith("--") | part.startswith("/*")
        quoted = part.startswith("'") & (F.length(part) > 1)
        return F.when(comment, " ").when(quoted | part.rlike(r"^[0-9]+(\.[0-9]+)?$"), "?").otherwise(part)

    parts = F.regexp_extract_all(statement, F.lit(STATEMENT_PARTS), F.lit(0))
    return F.btrim(F.regexp_replace(F.lower(F.array_join(F.transform(parts, plain), "")), r"\s+", " "))


def statement_costs(log: DataFrame) -> DataFrame:
    """Requests, logins and total cost for each statement pattern of user requests."""
    running = utf16_slice(F.col("statement_text"), F.col("start_offset"), F.col("end_offset"))
    requests = log.filter(F.col("is_user_process") & F.col("statement_text").isNotNull())
    return requests.groupBy(statement_pattern(running).alias("statement_pattern")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("login_name").alias("logins"),
        F.sum("elapsed_us").alias("total_elapsed_us"),
        F.max("elapsed_us").alias("max_elapsed_us"),
        F.sum("cpu_us").alias("total_cpu_us"),
        F.sum("logical_reads").alias("total_logical_reads"),
    )


def dataset_usage(log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per listed dataset (``schema_name, table_name``): counts and last use per access kind by user requests.

    A dataset with no counted rows shows NULL in every figure.
    """
    used = log.filter(F.col("is_user_process")).groupBy("schema_name", "table_name")
    aggs = []
    for kind, suffix in ACCESS_KINDS:
        aggs.append(F.count(F.when(F.col("access_kind") == kind, F.lit(1))).alias(f"user_{suffix}"))
    for kind, _ in ACCESS_KINDS:
        aggs.append(F.max(F.when(F.col("access_kind") == kind, F.col("start_time"))).alias(f"last_user_{kind}"))
    counted = used.agg(*aggs)
    return datasets.join(counted, ["schema_name", "table_name"], "left").select(
        "schema_name",
        "table_name",
        *[F.col(f"user_{s}").cast("long").alias(f"user_{s}") for _, s in ACCESS_KINDS],
        *[F.col(f"last_user_{k}") for k, _ in ACCESS_KINDS],
    )


def role_members(entitlements: DataFrame, roles: list[str]) -> DataFrame:
    return (
        entitlements.filter((F.col("entry_kind") == "MEMBER") & F.col("role_name").isin(roles))
        .select("role_name", "member_name")
        .distinct()
    )


def role_permissions(entitlements: DataFrame, roles: list[str]) -> DataFrame:
    return (
        entitlements.filter((F.col("entry_kind") == "PERMISSION") & F.col("role_name").isin(roles))
        .select("class_desc", "schema_name", "table_name", "permission_name", "state_desc", "role_name")
        .distinct()
    )


def login_permissions(entitlements: DataFrame) -> DataFrame:
    """Every permission row reachable by a login through its roles: ``login_key`` plus scope and state, with names
    in lower case for case-blind matching."""
    members = (
        entitlements.filter(F.col("entry_kind") == "MEMBER")
        .select(F.lower("member_name").alias("login_key"), F.lower("role_name").alias("__role"))
        .distinct()
    )
    perms = entitlements.filter(F.col("entry_kind") == "PERMISSION").select(
        F.lower("role_name").alias("__role"),
        F.upper("class_desc").alias("class_desc"),
        F.lower("schema_name").alias("p_schema"),
        F.lower("table_name").alias("p_table"),
        F.upper("permission_name").alias("p_permission"),
        F.upper("state_desc").alias("state_desc"),
    )
    return members.join(perms, "__role").drop("__role").distinct()


def access_review(log: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Each logged access with ``covered``: some applicable grant of the login's roles and no applicable deny.

    A permission applies when it names the access's permission or CONTROL and its scope holds the object
    (database: always; schema: same schema; object: same schema and table), names compared case-blind.
    """
    requests = log.filter(
        F.col("schema_name").isNotNull() & F.col("table_name").isNotNull() & F.col("permission_name").isNotNull()
    ).select(
        "request_id",
        "login_name",
        "schema_name",
        "table_name",
        "permission_name",
        F.lower("login_name").alias("login_key"),
    )
    # Each request meets the permission rows of its own login's roles (an equi-join on the login, bounded by the
    # entitlement rows per login); requests of logins without roles keep one row with no permission.
    candidates = requests.join(login_permissions(entitlements), "login_key", "left")
    r_schema, r_table, r_permission = F.lower("schema_name"), F.lower("table_name"), F.upper("permission_name")
    in_scope = (
        (F.col("class_desc") == "DATABASE")
        | ((F.col("class_desc") == "SCHEMA") & (F.col("p_schema") == r_schema))
        | ((F.col("class_desc") == "OBJECT_OR_COLUMN") & (F.col("p_schema") == r_schema) & (F.col("p_table") == r_table))
    )
    applies = ((F.col("p_permission") == r_permission) | (F.col("p_permission") == "CONTROL")) & in_scope
    decided = candidates.groupBy("request_id").agg(
        F.first("login_name").alias("login_name"),
        F.first("schema_name").alias("schema_name"),
        F.first("table_name").alias("table_name"),
        F.first("permission_name").alias("permission_name"),
        F.max(F.coalesce(applies & (F.col("state_desc") == "GRANT"), F.lit(False)).cast("int")).alias("__grant"),
        F.max(F.coalesce(applies & (F.col("state_desc") == "DENY"), F.lit(False)).cast("int")).alias("__deny"),
    )
    return decided.select(
        "request_id",
        "login_name",
        "schema_name",
        "table_name",
        "permission_name",
        ((F.col("__grant") == 1) & (F.col("__deny") == 0)).alias("covered"),
    )


def permission_usage(log: DataFrame, entitlements: DataFrame) -> DataFrame:
    """For each permission granted to a role: requests and logins that used it, and when it was last used.

    A request uses every grant of its login's roles that applies to it (see :func:`access_review`), unless a denial
    applies too. Requests are first counted by login, object and permission, which is all that decides this; only these
    counts meet the entitlements.
    """
    access = ["login_name", "r_schema", "r_table", "r_permission"]
    accesses = (
        log.filter(F.col("schema_name").isNotNull() & F.col("table_name").isNotNull() & F.col("permission_name").isNotNull())
        .groupBy("login_name", F.lower("schema_name").alias("r_schema"), F.lower("table_name").alias("r_table"), F.upper("permission_name").alias("r_permission"))
        .agg(F.count(F.lit(1)).alias("requests"), F.max("start_time").alias("last_used"))
        .withColumn("login_key", F.lower("login_name"))
    )
    members = entitlements.filter(F.col("entry_kind") == "MEMBER").select(F.lower("member_name").alias("login_key"), F.lower("role_name").alias("role_key")).distinct()
    stored = ["role_name", "class_desc", "schema_name", "table_name", "permission_name"]
    permissions = entitlements.filter(F.col("entry_kind") == "PERMISSION").select(*stored, F.upper("state_desc").alias("state"), F.lower("role_name").alias("role_key")).distinct()
    scope, same_schema = F.upper("class_desc"), F.lower("schema_name") == F.col("r_schema")
    in_scope = (
        (scope == "DATABASE")
        | ((scope == "SCHEMA") & same_schema)
        | ((scope == "OBJECT_OR_COLUMN") & same_schema & (F.lower("table_name") == F.col("r_table")))
    )
    applies = (F.upper("permission_name") == "CONTROL") | (F.upper("permission_name") == F.col("r_permission"))
    applied = accesses.join(members, "login_key").join(permissions, "role_key").filter(applies & in_scope)
    denied = F.max((F.col("state") == "DENY").cast("int")).over(Window.partitionBy(*access))
    used = applied.withColumn("denied", F.coalesce(denied, F.lit(0))).filter("denied = 0 and state = 'GRANT'")
    unused = permissions.filter("state = 'GRANT'").select(*stored, F.lit(0).cast("long").alias("requests"), F.lit(None).cast("string").alias("login_name"), F.lit(None).cast("timestamp_ntz").alias("last_used"))
    return (
        used.select(*unused.columns)
        .unionByName(unused)
        .groupBy(*stored)
        .agg(F.sum("requests").alias("requests"), F.count_distinct("login_name").alias("logins"), F.max("last_used").alias("last_used"))
    )


def hourly_load(log: DataFrame) -> DataFrame:
    """Running time of user requests for each weekday and hour of day, with the quietest ranked first.

    The log covers the clock hours from its first to its last start; running time outside them is left out. A request
    adds to each hour what falls into it. Its hours are never listed: the time up to its start is taken from the time up to
    its end, and both are summed by hour of the week, so that a request of a year costs no more than one of a second.
    """
    day = F.datediff("start_time", F.lit("1970-01-05").cast("date"))
    into = F.minute("start_time") * F.lit(60_000_000).cast("long") + (F.date_part(F.lit("SECOND"), "start_time") * 1_000_000).cast("long")
    timed = log.filter(F.col("start_time").isNotNull()).select("is_user_process", "elapsed_us", (day * 24 + F.hour("start_time")).cast("long").alias("hour"), into.alias("into"))
    first, last = timed.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        first, last = 0, -1

    stop = F.col("into") + F.col("elapsed_us")
    stop_hour = F.col("hour") + F.floor(stop / HOUR)
    late = stop_hour > last
    start = F.struct(F.lit(-1).alias("sign"), F.col("hour").alias("at"), F.col("into").alias("part"))
    end = F.struct(F.lit(1).alias("sign"), F.when(late, F.lit(last + 1)).otherwise(stop_hour).alias("at"), F.when(late, F.lit(0)).otherwise(F.pmod(stop, F.lit(HOUR))).alias("part"))
    moments = timed.filter(F.col("is_user_process") & (F.col("elapsed_us") > 0)).select(F.inline(F.array(start, end)))
    slot = F.pmod("at", F.lit(WEEK))
    sums = moments.groupBy(slot.alias("slot")).agg(
        F.sum("sign").alias("passed"),
        F.sum(F.col("sign") * ((F.col("at") - slot) / WEEK).cast("long")).alias("weeks"),
        F.sum(F.col("sign") * F.col("part")).alias("part"),
    )
    # At most 168 rows from here on.
    slots = log.sparkSession.range(WEEK).withColumnRenamed("id", "slot").join(sums, "slot", "left").fillna(0)
    later = F.coalesce(F.sum("passed").over(Window.orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weeks = F.sum("weeks").over(Window.partitionBy())
    logged = F.floor((F.lit(last + WEEK) - F.col("slot")) / WEEK) - F.floor((F.lit(first - 1 + WEEK) - F.col("slot")) / WEEK)
    busy = slots.select("slot", logged.alias("hours_logged"), ((weeks + later) * HOUR + F.col("part")).alias("busy_us")).filter("hours_logged > 0")
    average = busy.withColumn("avg_busy_us", F.col("busy_us") / F.col("hours_logged"))
    return average.select(
        (F.floor(F.col("slot") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("slot") % 24).cast("int").alias("hour_of_day"),
        "hours_logged",
        "busy_us",
        "avg_busy_us",
        F.rank().over(Window.orderBy("avg_busy_us")).alias("quiet_rank"),
    )


def access_summary(review: DataFrame) -> DataFrame:
    """Per login: requests checked, uncovered requests and distinct uncovered objects."""
    uncovered = ~F.col("covered")
    return review.groupBy("login_name").agg(
        F.count(F.lit(1)).alias("requests_checked"),
        F.count(F.when(uncovered, F.lit(1))).alias("uncovered_requests"),
        F.count_distinct(F.when(uncovered, F.struct("schema_name", "table_name"))).alias("uncovered_objects"),
    )
