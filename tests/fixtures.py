"""Small hand-written inputs shaped like the landed tables (all values made up for tests)."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc

REPORT_SCHEMA = ("file_id long, corp string, report string, period_start date, period_end date, "
                 "path string, fetched_at timestamp, payload string")
ENTITY_SCHEMA = ("raw_id long, corp string, entity string, pull_mode string, window_start date, "
                 "window_end date, page int, pulled_at timestamp, payload string")
SNAPSHOT_SCHEMA = "snap_row_id long, corp string, dimension string, extracted_at timestamp, payload string"

# A profit-and-loss report with every node type, a repeated leaf, a short row and an id
# on a column that never keeps ids.
REPORT_AA = {
    "Columns": {"Column": [{"ColTitle": "Date"}, {"ColTitle": "Transaction Type"}, {"ColTitle": "Amount"},
                           {"ColTitle": "Num"}, {"ColTitle": "Memo/Description"}]},
    "Rows": {"Row": [
        {"type": "Section", "Header": {"ColData": [{"value": "Income"}]},
         "Summary": {"ColData": [{"value": "Total Income"}, {"value": ""}, {"value": "610.99"}]},
         "Rows": {"Row": [
             {"type": "Section", "Header": {"ColData": [{"value": "4000 Sales", "id": "10"}]},
              "Summary": {"ColData": [{"value": "Total Sales"}, {"value": ""}, {"value": "601.00"}]},
              "Rows": {"Row": [
                  {"type": "Section",
                   "Summary": {"ColData": [{"value": "Own postings"}, {"value": ""}, {"value": "100.00"}]},
                   "Rows": {"Row": [
                       {"type": "Data", "ColData": [{"value": "2025-10-31"}, {"value": "Invoice", "id": "501"},
                                                    {"value": "100.00"}, {"value": "1001", "id": "x"},
                                                    {"value": "hay"}]}]}},
                  {"type": "Section", "Header": {"ColData": [{"value": "4010 Seed", "id": "11"}]},
                   "Summary": {"ColData": [{"value": "Total Seed"}, {"value": ""}, {"value": "501.00"}]},
                   "Rows": {"Row": [
                       {"type": "Data", "ColData": [{"value": "2025-11-01"}, {"value": "Invoice", "id": "502"},
                                                    {"value": "250.50"}]},
                       {"type": "Data", "ColData": [{"value": "2025-11-01"}, {"value": "Invoice", "id": "502"},
                                                    {"value": "250.50"}]},
                       {"type": "Data", "ColData": [{"value": "2025-12-03"}, {"value": "Journal Entry"}]}]}}]}},
             {"type": "Section", "Header": {"ColData": [{"value": "Not Specified"}]},
              "Summary": {"ColData": [{"value": "Total"}, {"value": ""}, {"value": "9.99"}]},
              "Rows": {"Row": [
                  {"type": "Data", "ColData": [{"value": "2025-11-05"}, {"value": "Deposit"},
                                               {"value": "9.99"}]}]}}]}},
        {"type": "Section", "Rows": {}, "Summary": {"ColData": [{"value": "Gross Profit"}]}},
        {"type": "Section", "Summary": {"ColData": [{"value": "Net Income"}]}}]}}

# Other column titles, and a pseudo-row without a date.
REPORT_BB = {
    "Columns": {"Column": [{"ColTitle": "Date"}, {"ColTitle": "#"}, {"ColTitle": "Class"}, {"ColTitle": "Amount"}]},
    "Rows": {"Row": [
        {"type": "Section", "Header": {"ColData": [{"value": "5000 Feed", "id": "20"}]},
         "Summary": {"ColData": [{"value": "Total Feed"}, {"value": ""}, {"value": ""}, {"value": "-40.00"}]},
         "Rows": {"Row": [
             {"type": "Data", "ColData": [{"value": "Beginning Balance"}]},
             {"type": "Data", "ColData": [{"value": "2025-11-15"}, {"value": "B-7"},
                                          {"value": "Feedlot", "id": "3"}, {"value": "-40.00"}]}]}}]}}


def report_row(file_id: int, corp: str, doc, report: str = "pl", start=dt.date(2025, 10, 1),
               fetched=dt.datetime(2026, 1, 5, tzinfo=UTC), path: str | None = None):
    payload = doc if isinstance(doc, str) else json.dumps(doc)
    end = dt.date(start.year + (start.month + 2) // 12, (start.month + 2) % 12 + 1, 1) - dt.timedelta(days=1)
    return (file_id, corp, report, start, end,
            path or f"bronze/{report}/{corp}/{start.year}_{start.month}.json", fetched, payload)


def reports(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def entity_row(raw_id: int, corp: str, entity: str, doc, pulled=dt.datetime(2025, 12, 1, tzinfo=UTC)):
    return (raw_id, corp, entity, "changed", dt.date(2025, 11, 1), None, 1, pulled,
            doc if isinstance(doc, str) else json.dumps(doc))


def entities(spark, rows):
    return spark.createDataFrame(rows, ENTITY_SCHEMA)


def snapshot_row(snap_id: int, corp: str, dimension: str, doc, at=dt.datetime(2025, 12, 1, tzinfo=UTC)):
    return (snap_id, corp, dimension, at, json.dumps(doc))


def snapshots(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
