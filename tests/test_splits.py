import random

import pytest

from strata import workspace
from strata.functions.columns import timestamp_utc
from strata.operators import files as FO
from strata.schemas import EXPECTED_HEADER
from strata.sources.splits import read_landed_records


@pytest.fixture
def small_splits(spark):
    """Files are cut every 4 KB, so records span splits."""
    settings = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "1k"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _write(spark, name, text):
    path = f"{workspace.shared_root(spark)}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def _records(seed):
    """Made-up orders, some with line ends of either kind, commas and quotes in a quoted field."""
    rng = random.Random(seed)
    products = ["P", '"a\nb"', '"1\r\n\r\n2"', '"say ""hi""\n, twice"', '"' + "long\n" * 3000 + '"', '"é\n"']
    choice = rng.choices(products, [30, 9, 9, 9, 0.2, 5], k=2500)
    return [f"O{i},C{i % 7},{p},1.50,COMPLETED,2025-07-01 00:00:00,NORTH" for i, p in enumerate(choice)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_splits_give_the_records_of_a_whole_parse(spark, small_splits, end):
    records = _records(3)
    path = _write(spark, f"export-{len(end)}.csv", end.join([EXPECTED_HEADER, *records, ""]))
    landed = read_landed_records(spark, path, quoted_breaks=True)
    assert landed.records.rdd.getNumPartitions() > 8
    rows = landed.records.orderBy("line_no").collect()
    assert [r.line for r in rows] == records
    lines = 2
    for row in rows:
        assert row.line_no == lines
        lines += 1 + row.line.count("\n")
    (file,) = landed.files.collect()
    assert (file.header, file.data_lines) == (EXPECTED_HEADER, len(records))
    typed = {r.order_id: r for r in FO.bronze_rows(landed.records, timestamp_utc("2025-07-07 12:00:00")).collect()}
    assert len(typed) == len(records)
    for line in records:
        order, _, rest = line.split(",", 2)
        product = rest.rsplit(",", 4)[0]
        expected = product[1:-1].replace('""', '"') if product[0] == '"' else product
        assert typed[order].product_id == expected and typed[order]._corrupt_record is None
    assert {str(r._ingestion_date) for r in typed.values()} == {"2025-07-07"}


def test_a_stray_quote_spoils_one_line_only(spark, small_splits):
    lines = [f'O{i},C,"P,1,COMPLETED,2025-07-01 00:00:00,NORTH' if i % 5 == 0 else f"O{i},C,P,1,COMPLETED,2025-07-01 00:00:00,NORTH" for i in range(500)]
    path = _write(spark, "stray.csv", "\n".join([EXPECTED_HEADER, *lines, " ", ""]))
    landed = read_landed_records(spark, path)
    assert [r.line for r in landed.records.orderBy("line_no").collect()] == lines
    assert landed.files.first().data_lines == 500


def test_an_open_quote_reaches_to_the_end_of_the_file(spark, small_splits):
    text = f'{EXPECTED_HEADER}\na,b\nc,"' + "d\n" * 9000
    path = _write(spark, "open.csv", text)
    rows = read_landed_records(spark, path, quoted_breaks=True).records.orderBy("line_no").collect()
    assert [r.line for r in rows] == ["a,b", text[text.index('c,"') : -1]]
