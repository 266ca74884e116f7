"""Alerts of complete statements: once, whole, and the same however the rows arrive."""

from __future__ import annotations

import pandas as pd

from ledgerlake.operators import changes
from ledgerlake.sources.schemas import CHANGE_FEED, CUSTOMER_IMAGE, STATEMENT_END
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import statement_alerts as alerts
from tests.oracle_support import compare
from tests.rows import frame, ts


def test_alerts_equal_the_statement_over_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        compare(alerts.statement_alert_stream(spark, folder), folder, alerts.STATEMENT_ALERT_STREAM_SQL)


def _written(spark, target):
    return sorted((r.statement_id, r.alert_type, r.row_count) for r in alerts.current_statement_alerts(spark, target).collect())


def test_an_alert_goes_out_once_when_its_statement_is_complete(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    image = dict.fromkeys(CUSTOMER_IMAGE.fieldNames())

    def arrive(deleted, ended):
        rows = [{"seq": q, "statement_id": s, "table_name": changes.CUSTOMER_TABLE, "actor": "ann", "changed_at": ts("2025-01-01"), "customer_before": image} for s, q in deleted]
        frame(spark, CHANGE_FEED, rows).coalesce(1).write.mode("append").parquet(f"{source}/change_feed.parquet")
        notices = [{"statement_id": s, "first_seq": a, "last_seq": b} for s, a, b in ended]
        frame(spark, STATEMENT_END, notices).coalesce(1).write.mode("append").parquet(f"{source}/statement_end.parquet")
        alerts.start_statement_alerts(spark, source, target).awaitTermination()
        return _written(spark, target)

    # Statement 1 lacks seq 3, 2 its notice, 4 is complete at once; 5 touched nothing, 6 has a row outside its range.
    assert arrive([(1, 1), (1, 2), (2, 5), (4, 7), (4, 7), (6, 20), (6, 25)], [(1, 1, 3), (4, 7, 7), (5, None, None)]) == [(4, "delete", 1)]
    assert arrive([(1, 2), (4, 7), (6, 21)], [(2, 5, 6), (4, 7, 7)]) == [(4, "delete", 1)]
    assert arrive([(1, 3), (2, 5)], [(6, 20, 21)]) == [(1, "delete", 3), (4, "delete", 1), (6, "delete", 2)]
    # Repeats after the end change nothing.
    assert arrive([(1, 1), (1, 2), (1, 3), (2, 6)], [(1, 1, 3)]) == [(1, "delete", 3), (2, "delete", 2), (4, "delete", 1), (6, "delete", 2)]


def test_batches_do_not_matter(spark, sf0001, tmp_path):
    source = str(tmp_path / "in")
    for name in ("change_feed", "statement_end"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{source}/{name}.parquet")
    alerts.start_statement_alerts(spark, source, str(tmp_path / "out"), files_per_batch=1).awaitTermination()
    want = alerts.statement_alert_stream(spark, sf0001)
    assert sorted(map(tuple, alerts.current_statement_alerts(spark, str(tmp_path / "out")).collect())) == sorted(map(tuple, want.collect()))


class _State(dict):
    """Map state in memory that counts its uses."""

    uses = 0

    def _used(self, result=None):
        _State.uses += 1
        return result

    def exists(self):
        return self._used(bool(self))

    def containsKey(self, key):
        return self._used(key in self)

    def getValue(self, key):
        return self._used(self[key])

    def updateValue(self, key, value):
        self._used(self.__setitem__(key, value))

    def removeKey(self, key):
        self._used(self.pop(key, None))


class _Handle:
    def getMapState(self, name, *schemas):
        return _State()

    getValueState = getMapState


def test_statements_complete_at_once_share_their_use_of_the_state():
    step = alerts.CompleteStatements()
    step.init(_Handle())
    change = {"table_name": changes.PRODUCT_TABLE, "changed_at": "2025-01-01", "is_delete": True, "is_sensitive": False, "is_price_move": False, "last_seq": 0, "is_notice": False}
    notice = dict.fromkeys(change) | {"is_delete": False, "is_sensitive": False, "is_price_move": False, "is_notice": True}
    rows = [row for s in range(1000) for row in (change | {"statement_id": s, "seq": s}, notice | {"statement_id": s, "seq": s, "last_seq": s})]
    _State.uses = 0
    figures = pd.concat(step.handleInputRows((0,), iter([pd.DataFrame(rows)]), None))
    assert figures.deletes.tolist() == [1] * 1000
    assert _State.uses < 20
    assert not list(step.handleInputRows((0,), iter([pd.DataFrame(rows)]), None))
