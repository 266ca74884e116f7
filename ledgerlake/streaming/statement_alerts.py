"""Alerts that are final when written.

Every finished statement sends a notice with the first and last ``seq`` of its changes. Changes and notices arrive in any
order, some twice. The changes of each statement stay in Spark's state store until notice and changes are all there; then its
alerts go out, the changes are forgotten, and only a mark stays, so that repeats raise nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerlake.operators import changes
from ledgerlake.sources.schemas import ALERT_OUTBOX, CHANGE_FEED, STATEMENT_END
from ledgerlake.sources.tables import new_run_dir, path_exists
from ledgerlake.streaming.jobs import RECIPIENTS, drain, start_files, stream_table

#: The store that keeps each statement's changes as entries of their own, on disk where memory is short.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Statements are dealt to so many groups, each with a state of its own. A running stream must keep the number it began with.
GROUPS = 1024
#: Neighbouring statement ids whose marks of being done are one entry of the state: 2 to this power.
NEIGHBOURS = 10
#: Changes kept as one entry of the state.
ENTRY = 10_000
_CHANGE = ["seq", "table_name", "changed_at", "is_delete", "is_sensitive", "is_price_move"]
_FIGURES = "statement_id long, table_name string, raised_at string, deletes long, sensitive long, price_moves long"


class CompleteStatements(StatefulProcessor):
    """One row of figures for each statement, at the moment when its last missing change or its notice arrives.

    All statements of a group that a batch brings are judged together, which costs little more than judging one.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getMapState("progress", "statement_id long", "first_seq long, last_seq long, held long, entries long, ended boolean")
        self.closed = handle.getMapState("closed", "neighbours long", "statement_ids array<long>")
        self.changes = handle.getMapState(
            "changes",
            "statement_id long, entry long",
            "seq array<long>, table_name array<string>, changed_at array<string>, is_delete array<boolean>, is_sensitive array<boolean>, is_price_move array<boolean>",
        )

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows), ignore_index=True)
        marks = self._marks_of(arrived.statement_id.unique())
        arrived = arrived[~arrived.statement_id.isin([s for done in marks.values() for s in done])]
        known = self._progress_of(arrived.statement_id.unique())

        notices = arrived[arrived.is_notice].drop_duplicates("statement_id").set_index("statement_id")
        known.loc[notices.index, ["first_seq", "last_seq"]] = notices[["seq", "last_seq"]].to_numpy()
        known.loc[notices.index, "ended"] = True
        new = self._within(arrived[~arrived.is_notice][["statement_id", *_CHANGE]], known)
        known["held"] += new.groupby("statement_id").size().reindex(known.index, fill_value=0)

        # Changes kept earlier may have arrived again, so what looks whole is counted anew together with them.
        expected = known.last_seq - known.first_seq + 1
        likely = known[known.ended & (known.held >= expected)]
        whole = new[new.statement_id.isin(likely.index)]
        stored = [self._stored(*entry) for entry in likely.entries[likely.entries > 0].items()]
        if stored:
            whole = self._within(pd.concat([*stored, whole], ignore_index=True), known)
        known.loc[likely.index, "held"] = whole.groupby("statement_id").size().reindex(likely.index, fill_value=0)
        complete = known.ended & (known.held >= expected)

        done = known.index[complete]
        for neighbours, statements in done.groupby(done.to_numpy() >> NEIGHBOURS).items():
            self.closed.updateValue((int(neighbours),), (marks[neighbours] + statements.tolist(),))
        for statement, entries in known.entries[complete & known.begun].items():
            for entry in range(entries):
                self.changes.removeKey((statement, entry))
            self.progress.removeKey((statement,))
        waiting = known[~complete]
        if len(waiting):
            kept = dict(list(new[new.statement_id.isin(waiting.index)].groupby("statement_id")))
            for statement, first, last, held, entries, ended, _ in waiting.itertuples():
                entries = self._store(statement, entries, kept[statement]) if statement in kept else entries
                self.progress.updateValue((statement,), (first, last, held, entries, ended))

        whole = whole[whole.statement_id.isin(done)]
        if len(whole):
            yield whole.groupby("statement_id", as_index=False).agg(
                table_name=("table_name", "first"), raised_at=("changed_at", "min"),
                deletes=("is_delete", "sum"), sensitive=("is_sensitive", "sum"), price_moves=("is_price_move", "sum"),
            )

    def _progress_of(self, statements: np.ndarray) -> pd.DataFrame:
        """What is known of each statement; a new one has an empty range that has not ended."""
        known = {s: (0, -1, 0, 0, False, False) for s in statements.tolist()}
        if self.progress.exists():
            known |= {s: (*self.progress.getValue((s,)), True) for s in known if self.progress.containsKey((s,))}
        numbers = ["first_seq", "last_seq", "held", "entries"]
        progress = pd.DataFrame(list(known.values()), pd.Index(list(known), dtype="int64"), [*numbers, "ended", "begun"])
        return progress.astype(dict.fromkeys(numbers, "int64") | {"ended": bool, "begun": bool})

    def _marks_of(self, statements: np.ndarray) -> dict[int, list[int]]:
        """The statements that are done, among these and their neighbours."""
        marks = {n: [] for n in np.unique(statements >> NEIGHBOURS).tolist()}
        if self.closed.exists():
            marks |= {n: list(self.closed.getValue((n,))[0]) for n in marks if self.closed.containsKey((n,))}
        return marks

    @staticmethod
    def _within(changes: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        """Each change once, without those outside the range of their statement, where that is known."""
        of = known.loc[changes.statement_id]
        inside = (changes.seq.to_numpy() >= of.first_seq.to_numpy()) & (changes.seq.to_numpy() <= of.last_seq.to_numpy())
        return changes[inside | ~of.ended.to_numpy()].drop_duplicates(["statement_id", "seq"])

    def _stored(self, statement: int, entries: int) -> pd.DataFrame:
        parts = [pd.DataFrame(dict(zip(_CHANGE, self.changes.getValue((statement, entry)), strict=True))) for entry in range(entries)]
        return pd.concat(parts, ignore_index=True).assign(statement_id=statement)

    def _store(self, statement: int, entries: int, changes: pd.DataFrame) -> int:
        """Keep changes after the ``entries`` already there, and return how many there are then."""
        for start in range(0, len(changes), ENTRY):
            part = changes.iloc[start : start + ENTRY]
            self.changes.updateValue((statement, entries), tuple(part[name].tolist() for name in _CHANGE))
            entries += 1
        return entries

    def close(self) -> None:
        pass


def complete_statements(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Figures of every complete statement, as :func:`ledgerlake.operators.changes.statement_figures` gives them; both inputs
    are streams."""
    flagged = changes.with_alert_flags(feed).select("statement_id", *_CHANGE).withColumn("changed_at", F.col("changed_at").cast("string"))
    seen = flagged.withColumns({"last_seq": F.lit(0).cast("long"), "is_notice": F.lit(False)})
    # A notice without a range has an empty one. No number or flag is null, since pandas would change the type of all.
    ranged = F.col("first_seq").isNotNull() & F.col("last_seq").isNotNull()
    ended = notices.select(
        "statement_id",
        F.when(ranged, F.col("first_seq")).otherwise(F.lit(0)).alias("seq"),
        F.when(ranged, F.col("last_seq")).otherwise(F.lit(-1)).alias("last_seq"),
        *(F.lit(False).alias(flag) for flag in _CHANGE[3:]),
        F.lit(True).alias("is_notice"),
    )
    events = seen.unionByName(ended, allowMissingColumns=True).filter(F.col("statement_id").isNotNull())
    grouped = events.withColumn("statements", F.pmod(F.xxhash64(F.shiftright("statement_id", NEIGHBOURS)), F.lit(GROUPS))).groupBy("statements")
    figures = grouped.transformWithStateInPandas(CompleteStatements(), _FIGURES, "append", "none")
    return figures.withColumn("raised_at", F.col("raised_at").cast("timestamp_ntz"))


def start_statement_alerts(
    spark: SparkSession, data_dir: str, target: str, files_per_batch: int | None = None, once: bool = True, recipients: str = RECIPIENTS
) -> StreamingQuery:
    """Append each statement's alerts to ``target/alerts`` once, as soon as all its changes have arrived."""
    feed = stream_table(spark, data_dir, "change_feed", CHANGE_FEED, files_per_batch)
    notices = stream_table(spark, data_dir, "statement_end", STATEMENT_END, files_per_batch)
    alerts = changes.alerts_from_figures(complete_statements(feed, notices), recipients).select(*ALERT_OUTBOX.fieldNames())
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, STATE_STORE)
    try:
        return start_files(alerts, f"{target}/_checkpoints/alerts", f"{target}/alerts", once)
    finally:
        # The query has its own copy of the settings by now; other streams of this session keep theirs.
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)


def current_statement_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts written so far."""
    if not path_exists(spark, f"{target}/alerts"):
        return spark.createDataFrame([], ALERT_OUTBOX)
    return spark.read.schema(ALERT_OUTBOX).parquet(f"{target}/alerts")


def statement_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts of all statements that are complete in the stored feed, found by reading it as a stream."""
    run = new_run_dir(spark, "statement_alert_stream", out_dir)
    drain([start_statement_alerts(spark, data_dir, run)])
    return current_statement_alerts(spark, run)


#: The same alerts by a DuckDB statement over the stored tables.
STATEMENT_ALERT_STREAM_SQL = """
WITH f AS (SELECT DISTINCT ON (seq) * FROM change_feed),
n AS (SELECT DISTINCT ON (statement_id) * FROM statement_end WHERE first_seq IS NOT NULL AND last_seq IS NOT NULL),
c AS (SELECT f.*,
             CASE WHEN table_name = 'Sales.Customer' THEN customer_before IS NOT NULL ELSE product_before IS NOT NULL END AS old,
             CASE WHEN table_name = 'Sales.Customer' THEN customer_after IS NOT NULL ELSE product_after IS NOT NULL END AS new,
             last_seq - first_seq + 1 AS expected
      FROM f JOIN n ON n.statement_id = f.statement_id AND seq BETWEEN first_seq AND last_seq),
s AS (SELECT statement_id, any_value(table_name) AS table_name, min(changed_at) AS raised_at,
             count(*) FILTER (WHERE NOT new) AS deletes,
             count(*) FILTER (WHERE old AND new AND table_name = 'Sales.Customer' AND list_contains(set_columns, 'person_id')) AS sensitive,
             count(*) FILTER (WHERE old AND new AND table_name = 'Production.Product' AND list_contains(set_columns, 'list_price')
                                AND product_before.list_price > 0
                                AND abs(product_after.list_price - product_before.list_price) >= 0.1001 * product_before.list_price) AS moves
      FROM c GROUP BY statement_id HAVING count(*) = any_value(expected))
SELECT table_name, statement_id, a.kind AS alert_type, a.subject, a.body, raised_at, a.n AS row_count, 'dba-alerts@example.com' AS recipients
FROM s, LATERAL (SELECT unnest([
    {'kind': 'delete', 'n': deletes,
     'subject': CASE WHEN table_name = 'Sales.Customer' THEN 'CRITICAL: Customer Record Deleted' ELSE 'ALERT: Product Record Deleted' END,
     'body': CASE WHEN table_name = 'Sales.Customer' THEN 'A customer record has been removed from the system.'
                  ELSE 'A product has been removed from the inventory.' END},
    {'kind': 'sensitive_update', 'n': sensitive, 'subject': 'SECURITY ALERT: Sensitive Customer Data Modified',
     'body': 'A critical update occurred: PersonID or AccountNumber was modified.'},
    {'kind': 'price_change', 'n': moves, 'subject': 'PRICE ALERT: Significant Price Change',
     'body': 'A product price has been changed by more than 10%. Please review.'}]) AS a)
WHERE a.n > 0
"""
