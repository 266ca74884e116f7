"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

import pytest

from ledgerlake.__main__ import find_job, main


def test_runner_writes_the_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "search")
    main(["product_search", sf001, "--out", out, "--param", "prefix=mountain", "--param", "floor=100"])
    from ledgerlake.plans import reports

    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, reports.product_search(spark, sf001, prefix="mountain", floor=100).collect()))


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_job_list_names_runnable_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert {"monthly_sales_report", "integrity_check", "audit_stream", "access_review"} <= set(listed)
    assert all(callable(find_job(name)) for name in listed)
