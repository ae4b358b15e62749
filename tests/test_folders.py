"""Jobs over JSON files in folders. All records and reports here are made up for the tests."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import headers as H
from ledgerloom.operators import report_silver as S
from ledgerloom.plans import folders
from tests.nested import Books


@pytest.fixture(scope="module")
def books():
    return Books()


def test_files_in_folders_give_the_postings(spark, books, tmp_path):
    latest = {}
    for row in books.files:
        if row[5] not in latest or (row[6], row[0]) > (latest[row[5]][6], latest[row[5]][0]):
            latest[row[5]] = row
    for row in latest.values():
        file = tmp_path / row[5]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(row[7])
    companies = spark.createDataFrame([(c,) for c in ("HQ", "007", "AB1", "AB2", "AB4", "never landed")], "corp string")
    columns = ["corp", "acc_id", "acc_full", "date", "amount", "fiscal_year"]
    got = folders.report_folder_silver(spark, str(tmp_path), companies).select("report", *columns).collect()
    assert Counter(map(tuple, got)) == Counter(
        (p, *(r[c] for c in columns)) for p in ("pl", "gl") for r in books.silver(p) if r["corp"] != "AB3")


def test_landed_reports_are_walked_once(spark, books, tmp_path, monkeypatch):
    for row in books.files:
        file = tmp_path / row[5]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(row[7])
    walks, walk = [], S.walk_files
    monkeypatch.setattr(S, "walk_files", lambda files: walks.append(files) or walk(files))
    got = folders.report_folder_silver(spark, str(tmp_path), spark.createDataFrame([("HQ",)], "corp string"))
    assert {r[0] for r in got.select("report").distinct().collect()} == {"pl", "gl"} and len(walks) == 1


def _land(tmp_path, records):
    for corp, entity, record in records:
        file = tmp_path / corp / entity / "1.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        with file.open("a") as out:
            out.write(json.dumps(record) + "\n")


def test_headers_keep_every_field(spark, tmp_path):
    _land(tmp_path, [
        ("007", "Bill", {"Id": "1", "DocNumber": " 7 ", "TotalAmt": 1.5, "Line": [{"Id": "1"}, {"Id": "2"}]}),
        ("007", "Bill", {"Id": "2", "DocNumber": "", "VendorRef": {"value": "9", "name": None}, "Line": []}),
        ("HQ", "Bill", {"Id": "3", "VendorRef": "odd", "LinkedTxn": [{"TxnId": "5"}], "Entity": "x", "id": "clash"}),
        ("HQ", "Deposit", {"Id": "1", "Late": {"Deep": {"Field": True}}})])
    got = {(r["corp"], r["entity"], r["Id"]): r for r in folders.entity_headers(spark, str(tmp_path)).collect()}
    first, second, third = (got[k] for k in (("007", "Bill", "1"), ("007", "Bill", "2"), ("HQ", "Bill", "3")))
    assert len(got) == 4 and (first["DocNumber"], second["DocNumber"], third["DocNumber"]) == (" 7 ", "", None)
    assert float(first["TotalAmt"]) == 1.5 and second["VendorRef_value"] == "9" and second["VendorRef_name"] is None
    assert [(r["Line_count"], r["LinkedTxn_count"]) for r in (first, second, third)] == [(2, 0), (0, 0), (0, 1)]


def test_a_header_table_reads_only_its_own_records(spark, tmp_path, monkeypatch):
    _land(tmp_path, [("HQ", "Bill", {"Id": "1"}), ("HQ", "Deposit", {"Id": "2"})])
    read, flat = [], H.flat_headers
    monkeypatch.setattr(H, "flat_headers", lambda docs, fields: read.append(docs) or flat(docs, fields))
    folders.entity_headers(spark, str(tmp_path))
    assert [len({r[0] for r in docs.select("_metadata.file_path").collect()}) for docs in read] == [1, 1]
    assert all("entity" in f.inputFiles()[0].split("/")[-2] for f in read)


def test_every_nested_field_is_found(spark, tmp_path):
    docs = spark.createDataFrame([
        ("HQ", "Bill", '{"A": 1, "B": {"C": [1, 2], "D": {"E": "x"}}}'), ("HQ", "Bill", '{"A": null, "Late": ""}')],
        "corp string, entity string, payload string").withColumn("doc", F.parse_json("payload"))
    fields = H.header_fields(docs)["Bill"]
    assert fields == {("A",): False, ("B", "C"): True, ("B", "D", "E"): False, ("Late",): False}
    rows = {r["A"]: r for r in H.flat_headers(docs, fields).collect()}
    assert rows["1"]["B_D_E"] == "x" and len(rows["1"]["B_C"]) == 2 and rows[None]["Late"] == ""
