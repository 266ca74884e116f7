"""Each job with a DuckDB statement of its result must return the same rows on the stored test tables."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle_support import compare

MODULES = ["reports", "analytics", "changes", "backups", "management", "upkeep", "governance", "warehouse", "commissions", "backup_cycle"]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(f"ledgerlake.plans.{mod_name}")
        for name, sql in getattr(mod, "ORACLE_SQL", {}).items():
            yield pytest.param(mod_name, name, sql, id=name)


@pytest.mark.parametrize("mod_name,name,sql", list(_cases()))
def test_job_matches_oracle(spark, sf001, mod_name, name, sql):
    mod = importlib.import_module(f"ledgerlake.plans.{mod_name}")
    compare(getattr(mod, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("mod_name,name,sql", list(_cases()))
def test_job_matches_oracle_on_odd_rows(spark, odd_dir, mod_name, name, sql):
    """The small tables with NULLs, repeated rows and repeated keys."""
    mod = importlib.import_module(f"ledgerlake.plans.{mod_name}")
    compare(getattr(mod, name)(spark, odd_dir), odd_dir, sql)
