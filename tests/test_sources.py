"""Sources and sinks: spreadsheet XML, raw export rows, code lists, CSV and the table store."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.sources.code_list import airports_from_lines, read_code_list
from tarmac.sources.store import TableStore
from tarmac.sources.workbook import HEADER, ROWS_SCHEMA, read_spreadsheet_xml, records_from_rows
from tarmac.tables import PASSENGERS_SCHEMA

# A small spreadsheet export made up for the test: two sheets, a gap cell,
# a short row, a long row and an all-empty row.
WORKBOOK = """<?xml version="1.0"?>
<Workbook xmlns="urn:schemas-microsoft-com:office:spreadsheet"
          xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet">
 <Worksheet ss:Name="A"><Table>
  <Row>{header}</Row>
  <Row>{r1}</Row>
  <Row>{r2}</Row>
 </Table></Worksheet>
 <Worksheet ss:Name="B"><Table>
  <ss:Row>{header}</ss:Row>
  <Row>{r3}</Row>
  <Row>{r4}</Row>
  <Row>{empty}</Row>
 </Table></Worksheet>
</Workbook>
"""


def _cells(values):
    return "".join("<Cell/>" if v is None else f'<Cell><Data ss:Type="String">{v}</Data></Cell>'
                   for v in values)


def test_spreadsheet_xml_to_records(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    r1 = ["Ann", "Lee", "1 Main St, Town", "34.0", "AAA", "BBB", "2025-01-02T00:00:00.000",
          "Economy", "1899-12-31T10:20:30.000", "2"]
    r2 = ["Bo", "Ng", "2 Side St", None, "AAA", "BBB", "2025-01-02", "first", "01:02:03", "1"]
    r3 = ["Cy", "Ox", "3 Road", "40", "CCC", "DDD", "2025-02-03"] + ["business", "23:59:59"]
    r4 = ["Di", "Po", "4 Lane", "7", "CCC", "DDD", "2025-02-03", "econ", "00:00:00", "3", "note"]
    with open(os.path.join(folder, "book.xml"), "w") as fh:
        fh.write(WORKBOOK.format(header=_cells(HEADER), r1=_cells(r1), r2=_cells(r2), r3=_cells(r3),
                                 r4=_cells(r4), empty=_cells([None] * 10)))
    rows = read_spreadsheet_xml(spark, folder)
    assert rows.count() == 7
    recs = {(r["sheet"], r["row_no"]): r for r in records_from_rows(rows).collect()}
    assert set(recs) == {(1, 1), (1, 2), (2, 2)}
    a = recs[(1, 1)]
    assert (a["age"], a["booking_sec"], str(a["travel_date"]), a["npass"]) == (34, 37230, "2025-01-02", 2)
    assert recs[(1, 2)]["age"] is None and recs[(1, 2)]["booking_sec"] == 3723
    assert recs[(2, 2)]["requested_class"] == "econ" and recs[(2, 2)]["npass"] == 3


def test_one_large_sheet_is_read_by_several_tasks(spark):
    # made-up cells with line breaks, references, padding and text that looks like a tag
    text = lambda s, r: f" {s}.{r} &lt;Row> Row> \n&#252;\tend "
    sheets = {1: 900, 2: 0, 3: 5, 4: 1200}
    body = "".join("<Worksheet ss:Name='x'><Table>" + "".join(
        "<Row/>" if r % 100 == 7 else f"<Row ss:Height='1'>\n<Cell/><Cell><Data>{text(s, r)}</Data></Cell></Row>\n" for r in range(n))
        + "</Table></Worksheet>" for s, n in sheets.items())
    folder = tempfile.mkdtemp(prefix="wb-")
    with open(f"{folder}/large.xml", "w") as out:
        out.write(f"<?xml version='1.0'?><Workbook xmlns:ss='x'>{body}</Workbook>")
    bytes_before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.option("lineSep", "</Row>").text(folder).rdd.getNumPartitions() > 5
        got = {(r.sheet, r.row_no): r.cells for r in read_spreadsheet_xml(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", bytes_before)
    assert got == {(s, r): [] if r % 100 == 7 else [None, f" {s}.{r} <Row> Row> \nü\tend "] for s, n in sheets.items() for r in range(n)}


def test_raw_rows_typing_rules(spark):
    rows = [("w", 1, 0, HEADER), ("w", 1, 1, ["a", "b", "c", "12.5", "S", "D", "2025-13-01", " x ", "25:00:00", "0"]),
            ("w", 1, 2, ["", None] + [None] * 8), ("w", 1, 3, ["a"] * 9),
            ("w", 1, 4, ["", "b", "c", "7", "S", "D", "2025-01-01T00:00:00.000", "first", "12:00:00", "4", "x", "y"])]
    recs = {r["row_no"]: r for r in records_from_rows(spark.createDataFrame(rows, ROWS_SCHEMA)).collect()}
    assert set(recs) == {1, 4}
    r = recs[1]
    assert (r["age"], r["travel_date"], r["booking_sec"], r["requested_class"], r["npass"]) == (
        None, None, None, " x ", 0)
    assert recs[4]["firstname"] is None and recs[4]["npass"] == 4


def test_code_list_strips_and_dedupes(spark):
    lines = spark.createDataFrame([("QKV",), (" QKV\t",), ("",), ("   ",), ("qkv",), ("ZRW\n",)], "line string")
    assert sorted(r[0] for r in airports_from_lines(lines).collect()) == ["QKV", "ZRW", "qkv"]
    path = os.path.join(tempfile.mkdtemp(prefix="codes-"), "codes.txt")
    with open(path, "w") as fh:
        fh.write("AAA\n\tBBB \n\nAAA\n")
    assert sorted(r[0] for r in read_code_list(spark, path).collect()) == ["AAA", "BBB"]


def test_csv_round_trip_keeps_awkward_text(spark, store):
    # Addresses made up for the test, with the characters that break naive CSV.
    awkward = ['1 "Quoted" Rd, Town', "tab\there", "line\nbreak", "  padded  ", "Äöü, ñ", None, ","]
    rows = [(i, f"f{i}", "l", a, 30, "AAA", "BBB", None, "economy", 60, 1) for i, a in enumerate(awkward)]
    df = spark.createDataFrame(rows, PASSENGERS_SCHEMA)
    back = store.write("p", df, fmt="csv")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_store_versions_and_reuse(spark, store):
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    first = store.materialize("t", build)
    again = store.materialize("t", build)
    assert first.count() == again.count() == 3 and len(calls) == 1
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    store.write("e", spark.range(0))
    assert store.materialize("e", lambda: spark.range(2)).count() == 2


def test_store_ignores_uncommitted_versions(spark):
    root = tempfile.mkdtemp(prefix="store-")
    st = TableStore(spark, root)
    os.makedirs(os.path.join(root, "t", "v00001", "_temporary"))
    assert st.current_path("t") is None
    st.write("t", spark.range(2).select(F.col("id")))
    assert st.current_path("t").endswith("v00002")


def test_catalog_load_and_scan(spark):
    from tarmac.sources.catalog import create_database, load_csv_table, scan_table
    from tarmac.sources.csv_io import read_csv, write_csv
    root = tempfile.mkdtemp(prefix="cat-")
    df = spark.createDataFrame([(1, "a,b"), (2, None)], "id bigint, note string")
    write_csv(df, f"{root}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{root}/csv", df.schema).collect()), key=str) == \
        sorted(map(tuple, df.collect()), key=str)
    create_database(spark, "tarmac_test_db", f"{root}/db")
    load_csv_table(spark, f"{root}/csv", "tarmac_test_db.notes", df.schema, f"{root}/notes")
    assert [r[0] for r in scan_table(spark, "tarmac_test_db.notes", ["id"]).orderBy("id").collect()] == [1, 2]


def test_a_load_shows_old_rows_until_new_ones_are_complete(spark):
    from tarmac.sources.catalog import create_database, load_csv_table
    from tarmac.sources.csv_io import write_csv
    root = tempfile.mkdtemp(prefix="cat-")
    create_database(spark, "tarmac_switch_db", f"{root}/db")
    load = lambda csv, schema: load_csv_table(spark, f"{root}/{csv}", "tarmac_switch_db.notes", schema, f"{root}/notes")
    first, second = spark.createDataFrame([(1, "a")], "id bigint, note string"), spark.createDataFrame([(2, "b"), (3, "c")], "id bigint, note string")
    write_csv(first, f"{root}/first")
    write_csv(second, f"{root}/second")
    os.makedirs(f"{root}/broken")
    with open(f"{root}/broken/part-0.csv", "w") as out:  # made-up damaged file: its second line has no number
        out.write("id,note\n4,d\nfive,e\n")
    load("first", first.schema)
    with pytest.raises(Exception):
        load("broken", first.schema)
    assert [r.id for r in spark.table("tarmac_switch_db.notes").collect()] == [1]
    load("second", first.schema)
    assert sorted(r.id for r in spark.table("tarmac_switch_db.notes").collect()) == [2, 3]
    write_csv(first.withColumn("more", F.lit(1)), f"{root}/wider")
    load("wider", first.withColumn("more", F.lit(1)).schema)
    assert [tuple(r) for r in spark.table("tarmac_switch_db.notes").collect()] == [(1, "a", 1)]
