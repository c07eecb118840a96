"""The command-line runner writes a job's result."""

import pytest

from tessera.__main__ import main, resolve
from tessera.plans import sales


def test_resolve_names_jobs_only():
    assert resolve("plans.sales.category_report") is sales.category_report
    with pytest.raises(SystemExit):
        resolve("operators.catalog.drop_table")
    with pytest.raises(SystemExit):
        resolve("plans.sales.no_such_job")


def test_main_writes_the_result(spark, odd_dir, tmp_path):
    out = str(tmp_path / "report")
    main(["plans.sales.region_report", odd_dir, out])
    assert spark.read.parquet(out).count() == sales.region_report(spark, odd_dir).count()
