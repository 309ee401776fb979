import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import spark_rows
from strata import workspace
from strata.functions.columns import timestamp_utc
from strata.operators import files as FO
from strata.plans.landing import ingest_landing_job
from strata.sources import sinks
from strata.sources.landing import read_landed_files, typed_csv
from strata.sources.splits import read_landed_records
from strata.sources.tables import read_partition

HEADER = "order_id,customer_id,product_id,order_amount,order_status,order_date,region"


def _write(root, rel, text):
    path = root + rel
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_landed_files_parse_exactly(spark):
    # Made-up landed files: a good one with odd lines, a widened header, header only.
    root = workspace.new_folder(spark, "landing-test")
    _write(
        root,
        "/landing/orders/2025-07-01/api-p00-0001.csv",
        "﻿" + HEADER + "\n"
        'O1,C1,"P1, gift ""wrap""",10.50,COMPLETED,2025-06-30 10:00:00,NORTH\n'
        "\n"
        "O2,C2,P2,N/A,PENDING,2025-06-30 11:00:00,SOUTH\n"
        "O3,C3,P3,5,PENDING\n"
        "O4,C4,P4,5,PENDING,2025-02-30 10:00:00,EAST,extra\n"
        "O5,,P5,NaN,,2025-06-30 12:00:00,",
    )
    _write(root, "/landing/orders/2025-07-01/pos-p00-0002.csv", HEADER + ",coupon_code\nO6,C6,P6,1.00,COMPLETED,2025-06-30 10:00:00,WEST,X")
    _write(root, "/landing/orders/2025-07-02/pos-p00-0003.csv", HEADER)
    files = read_landed_files(spark, root)
    rows = {r.order_id: r for r in FO.bronze_rows(FO.file_data_lines(files), timestamp_utc("2025-07-07 00:00:00")).collect()}
    assert sorted(rows) == ["O1", "O2", "O3", "O4", "O5"]
    assert rows["O1"].product_id == 'P1, gift "wrap"' and rows["O1"]._corrupt_record is None
    assert rows["O1"].order_date == dt.datetime(2025, 6, 30, 10, 0)
    assert rows["O2"]._corrupt_record is not None and rows["O2"].order_amount is None
    assert rows["O3"]._corrupt_record == "O3,C3,P3,5,PENDING" and rows["O3"].region is None
    assert rows["O4"]._corrupt_record is not None and rows["O4"].order_date is None
    assert rows["O5"]._corrupt_record is None and rows["O5"].customer_id is None
    assert rows["O5"].order_amount != rows["O5"].order_amount  # NaN
    assert rows["O1"]._source_system == "api" and rows["O1"]._ingestion_date == dt.date(2025, 7, 1)
    report = {r.source_file.split("/")[-1]: r for r in FO.landing_report(read_landed_records(spark, root).files).collect()}
    assert report["pos-p00-0002.csv"].header_status == "WIDENED" and not report["pos-p00-0002.csv"].accepted
    assert report["pos-p00-0003.csv"].data_lines == 0
    evolved = {r.order_id: r for r in FO.evolving_rows(files, root).collect()}
    assert evolved["O6"].coupon_code == "X" and "O3" not in evolved
    quality = {r.source_file: r for r in FO.file_quality(files, root).collect()}
    good = quality["/landing/orders/2025-07-01/api-p00-0001.csv"]
    assert (good.data_lines, good.malformed_lines, good.bad_amounts) == (5, 3, 1)
    assert quality["/landing/orders/2025-07-01/pos-p00-0002.csv"].malformed_lines == 1


def test_ingest_job_appends_and_lists_rejected(spark):
    root = workspace.new_folder(spark, "landing-test")
    _write(root, "/landing/orders/2025-07-01/api-1.csv", HEADER + "\nO1,C1,P1,1.00,COMPLETED,2025-06-30 10:00:00,NORTH")
    _write(root, "/landing/orders/2025-07-01/api-2.csv", "customer_id,order_id,product_id,order_amount,order_status,order_date,region\nC,O,P,1,X,2025-06-30 10:00:00,N")
    bronze = workspace.new_folder(spark, "bronze-test")
    clock = timestamp_utc("2025-07-07 00:00:00")
    out = ingest_landing_job(spark, root, bronze, clock, workspace.new_folder(spark, "report"))
    rejected = spark.read.parquet(out["report"]).where("NOT accepted").collect()
    assert [r.source_file.split("/")[-1] for r in rejected] == ["api-2.csv"]
    ingest_landing_job(spark, root, bronze, clock, workspace.new_folder(spark, "report"))
    assert spark.read.parquet(bronze).count() == 2  # a rerun appends again


def test_large_file_is_appended_by_the_tasks_that_read_it(spark):
    # Made-up export of one date.
    root, bronze = workspace.new_folder(spark, "landing-test"), workspace.new_folder(spark, "bronze-test")
    rows = [f'O{i},C{i},"P\n{i}",1.00,COMPLETED,2025-06-30 10:00:00,NORTH' for i in range(2000)]
    _write(root, "/export.csv", "\r\n".join([HEADER, *rows, ""]))
    split_size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split_size)
    spark.conf.set(split_size, "20000")
    try:
        ingest_landing_job(spark, root, bronze, timestamp_utc("2025-07-07 00:00:00"), workspace.new_folder(spark, "report"), quoted_breaks=True)
    finally:
        spark.conf.set(split_size, before)
    stored = spark.read.parquet(bronze)
    assert stored.select("order_id").distinct().count() == stored.count() == 2000
    assert len(stored.inputFiles()) > 4


def test_typed_csv_reader_keeps_malformed_rows(spark):
    root = workspace.new_folder(spark, "csv-test")
    _write(root, "/a.csv", HEADER + "\nO1,C1,P1,1.50,COMPLETED,2025-06-30 10:00:00,NORTH\nO2,C2,P2,abc,PENDING,2025-06-30 10:00:00,SOUTH\n")
    rows = {r.order_id: r for r in typed_csv(spark, root).collect()}
    assert rows["O1"]._corrupt_record is None and rows["O1"].order_amount == 1.5
    assert rows["O2"]._corrupt_record is not None and rows["O2"].order_amount is None


def test_partition_filter_reaches_scan_and_neighbours_survive(spark, sf01):
    bronze = workspace.new_folder(spark, "bronze-part")
    src = spark.read.parquet(f"{sf01}/bronze_orders.parquet").where(F.col("_ingestion_date") <= F.lit(dt.date(2025, 4, 3)))
    sinks.append_partitioned(src, bronze)
    part = read_partition(spark.read.parquet(bronze), "2025-04-02")
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_ingestion_date" in plan
    before = spark_rows(spark.read.parquet(bronze).where(F.col("_ingestion_date") != F.lit(dt.date(2025, 4, 2))))
    sinks.overwrite_batch(part.limit(0), bronze, "2025-04-02")
    after = spark.read.parquet(bronze)
    assert after.where(F.col("_ingestion_date") == F.lit(dt.date(2025, 4, 2))).count() == 0
    assert spark_rows(after) == before


def test_typed_csv_reader_rejects_a_reordered_header(spark):
    import pytest

    root = workspace.new_folder(spark, "csv-test")
    _write(root, "/b.csv", "customer_id,order_id,product_id,order_amount,order_status,order_date,region\nC1,O1,P1,1,X,2025-06-30 10:00:00,N\n")
    with pytest.raises(Exception, match="(?i)header"):
        typed_csv(spark, root).collect()


def test_each_line_is_parsed_once(spark):
    # Made-up landed file.
    lines = spark.createDataFrame([("/a/x-1.csv", HEADER, "O1,C1,P1,1.5,PENDING,2025-06-30 10:00:00,EAST")], "source_file string, header string, line string")
    plan = FO.bronze_rows(lines, timestamp_utc("2025-07-07 00:00:00"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_quality_counts_read_the_files_once(spark):
    files = spark.createDataFrame([("/a/x-1.csv", None, HEADER + "\n\n")], "source_file string, modified_at timestamp, content string")
    quality = FO.file_quality(files)
    assert [tuple(r) for r in quality.collect()] == [("/a/x-1.csv", 0, 0, 0)]
    assert "Join" not in quality._jdf.queryExecution().optimizedPlan().toString()
