import os

import pytest

from oracle import spark_rows
from strata import workspace
from strata.plans import erasure
from strata.plans.erasure import StoredTable, erase_job
from strata.sources import replacement


def _files(path):
    return {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for at, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


@pytest.fixture
def tables(spark):
    """Made-up orders and raw lines of three customers, partitioned by day; one day holds customer C1 alone."""
    root = workspace.new_folder(spark, "erasure-test")
    orders = [("d1", "C1", None), ("d1", "C2", None), ("d2", "C2", None), ("d3", " C1 ", None), ("d3", "C1", None)]
    orders += [("d4", None, "x,C1,y"), ("d4", "c1", "x"), ("d4", "C2", None), ("d4", "C2", None), (None, "C1", None), (None, "C3", None)]
    lines = [("d1", "O1,C1"), ("d2", "O2,C2"), ("d2", None)]
    spark.createDataFrame(orders, "day string, customer_id string, _corrupt_record string").write.partitionBy("day").parquet(f"{root}/orders")
    spark.createDataFrame(lines, "day string, line string").write.partitionBy("day").parquet(f"{root}/lines")
    return [StoredTable(n, f"{root}/{n}", "day") for n in ("orders", "lines")]


def _counts(report):
    return {r.table_name: (r.rows_removed, r.rows_kept) for r in report.collect()}


def _left(spark, table):
    return spark_rows(spark.read.parquet(table.path))


def test_only_partitions_of_the_customer_are_rewritten(spark, tables):
    before = [_files(t.path) for t in tables]
    expected = [spark_rows(df.where(~erasure.belongs_to(df, "C1"))) for df in (spark.read.parquet(t.path) for t in tables)]
    assert _counts(erase_job(spark, tables, "C1", workspace.new_folder(spark, "request"))) == {"orders": (5, 6), "lines": (1, 2)}
    assert [_left(spark, t) for t in tables] == expected
    for table, old in zip(tables, before):
        now = _files(table.path)
        untouched = {f: t for f, t in old.items() if "day=d2" in f}
        assert untouched and untouched.items() <= now.items()
        assert not {f for f in old if "day=d1" in f} & set(now)
    again = _files(tables[0].path)
    assert _counts(erase_job(spark, tables, "C1", workspace.new_folder(spark, "request"))) == {"orders": (0, 6), "lines": (0, 2)}
    assert _files(tables[0].path) == again


@pytest.mark.parametrize("stop", ["before rows are stored", "before a table is replaced", "half way", "before it is marked"])
def test_a_stopped_run_can_be_repeated(spark, tables, stop, monkeypatch):
    journal = workspace.new_folder(spark, "request")
    expected = spark_rows(spark.read.parquet(tables[0].path).where("coalesce(trim(customer_id), '') <> 'C1' AND coalesce(_corrupt_record, '') NOT LIKE '%C1%'"))

    def fail(*_):
        raise KeyboardInterrupt

    def marks(spark_, place, labels, real=workspace.mark_done):
        if place.endswith("planned" if stop.startswith("before rows") else "published"):
            fail()
        real(spark_, place, labels)

    with monkeypatch.context() as patch:
        if stop == "before a table is replaced":
            patch.setattr(replacement.sinks, "overwrite_partitions", fail)
        elif stop == "half way":
            patch.setattr(replacement.sinks, "overwrite_batch", fail)
        else:
            patch.setattr(replacement.workspace, "mark_done", marks)
        with pytest.raises(KeyboardInterrupt):
            erase_job(spark, tables, "C1", journal)
    assert _counts(erase_job(spark, tables, "C1", journal)) == {"orders": (5, 6), "lines": (1, 2)}
    assert _left(spark, tables[0]) == expected
