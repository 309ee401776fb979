import datetime as dt

from oracle import assert_same, spark_rows
from strata import workspace
from strata.plans import distinct_growth as G


def test_growth_matches_sql(spark, sf01):
    assert_same(G.batch_distinct_growth(spark, sf01), sf01, G.BATCH_DISTINCT_GROWTH_SQL)


def test_batches_add_up_in_any_order(spark):
    day = [dt.date(2025, 1, n) for n in range(1, 5)]
    nan = float("nan")
    rows = [(day[0], "a", 0.0), (day[0], "A", -0.0), (day[1], "a", nan), (day[1], "", nan), (day[1], "", 1.0)]
    rows += [(day[2], None, 1.0), (day[2], None, None), (day[3], "b ", 0.1), (day[3], "b", 2.0), (None, "z", 9.0)]
    df = spark.createDataFrame(rows, "day date, name string, amount double")
    names = [(2, 2, 2), (2, 1, 3), (0, 0, 3), (2, 2, 5)]
    amounts = [(1, 1, 1), (2, 2, 3), (1, 0, 3), (2, 2, 5)]
    expected = sorted((d.isoformat(), c, *n) for c, per_day in (("name", names), ("amount", amounts)) for d, n in zip(day, per_day))
    for steps in ([day], [[d] for d in day], [[d] for d in reversed(day)], [day[2:], day[1:], day]):
        store = workspace.new_folder(spark, "values")
        for step in steps:
            G.add_batches(spark, df.where(df.day.isin(step) | df.day.isNull()), store, "day")
        assert spark_rows(G.distinct_growth(spark, store, "day")) == expected
    G.add_batches(spark, df, store, "day")
    assert len(workspace.done_labels(spark, store)) == 3
    assert spark_rows(G.distinct_growth(spark, store, "day")) == expected


def test_values_are_gathered_column_by_column(spark):
    day = dt.date(2025, 1, 1)
    df = spark.createDataFrame([(day, "a", 1), (day, "a", None), (day, None, 1)], "day date, name string, n int")
    assert {(r.column_name, r.value) for r in G.batch_values(df, "day", "n").collect()} == {("n", "1"), ("n", None)}
    store = workspace.new_folder(spark, "values")
    G.add_batches(spark, df, store, "day")
    (run,) = workspace.done_labels(spark, store)
    files = spark.read.parquet(f"{store}/{run}/values").selectExpr("_metadata.file_path AS file", "column_name").distinct().collect()
    assert len({r.file for r in files}) == len(files) == 2


def test_no_batches(spark):
    store = workspace.new_folder(spark, "values")
    G.add_batches(spark, spark.createDataFrame([], "day date, name string"), store, "day")
    assert G.distinct_growth(spark, store, "day").collect() == []
