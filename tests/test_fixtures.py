"""Hand-worked cases: node types, Silver rows, structural checks, calendars, scoped
writes, entities, versions, allocation and contracts."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import allocation as AL
from ledgerloom.operators import dimensions as D
from ledgerloom.operators import entities as E
from ledgerloom.operators import periods as P
from ledgerloom.operators import report_analytics as A
from ledgerloom.operators import report_silver as S
from ledgerloom.operators import report_tree as T
from tests import fixtures as X

UTC = dt.timezone.utc


def test_node_types_and_rows(spark):
    run = S.run_report(X.reports(spark, [X.report_row(1, "AA", X.REPORT_AA)]))
    kinds = {r["kind"]: r["count"] for r in T.visited(run.nodes).groupBy("kind").count().collect()}
    assert kinds == {"data": 4, "account": 2, "category": 1, "parent_data": 1, "summary_only": 1,
                     "category_end": 1, "unspecified": 1}
    assert run.leaves.count() == 4
    silver = run.silver().collect()
    assert len(silver) == 3
    assert sum(Decimal(r["amount"]) for r in silver if r["amount"]) == Decimal("350.50")


def test_schema_drift_rows(spark):
    rows = [X.report_row(1, "AA", X.REPORT_AA), X.report_row(2, "BB", X.REPORT_BB)]
    run = S.run_report(X.reports(spark, rows))
    assert run.columns == ["corp", "acc_id", "acc_full", "#", "amount", "class", "class_id", "date",
                           "memo_description", "num", "transaction_type", "transaction_type_id"]
    got = {tuple(r[c] for c in run.columns + ["fiscal_year"]) for r in run.silver().collect()}
    assert got == {
        ("AA", "10", "4000 Sales", None, "100.00", None, None, "2025-10-31", "hay", "1001", "Invoice", "501", 2025),
        ("AA", "11", "4010 Seed", None, "250.50", None, None, "2025-11-01", "", "", "Invoice", "502", 2026),
        ("AA", "11", "4010 Seed", None, "", None, None, "2025-12-03", "", "", "Journal Entry", None, 2026),
        ("BB", "20", "5000 Feed", "", "", "", None, "Beginning Balance", None, None, None, None, None),
        ("BB", "20", "5000 Feed", "B-7", "-40.00", "Feedlot", "3", "2025-11-15", None, None, None, None, 2026),
    }
    scoped = run.silver().where(F.col("fiscal_year").isin([2026]))
    assert scoped.count() == 3


S_ = {"type": "Section", "Summary": {"ColData": [{"value": "T"}]}}
H_ = {"Header": {"ColData": [{"value": "Cat"}]}}
R_ = {"Rows": {"Row": [{"type": "Section", "Summary": {"ColData": [{"value": "x"}]}}]}}
MALFORMED = [
    ({}, "presence"),
    ({"type": "Data"}, "presence"),
    ({"type": "Data", "ColData": {}}, "type"),
    ({"type": "Data", "ColData": []}, "content"),
    ({"type": "Total"}, "content"),
    ({"type": "Section", "Summary": {}}, "presence"),
    ({**S_, "Rows": None}, "type"),
    ({**S_, "Rows": {"x": 1}}, "presence"),
    ({**S_, "Rows": {"Row": {}}}, "type"),
    ({**S_, "Header": None}, "type"),
    ({**S_, "Header": {}}, "presence"),
    ({**S_, "Header": {"ColData": "x"}}, "type"),
    ({**S_, "Header": {"ColData": []}}, "content"),
    ({**S_, **H_}, "presence"),
    ({**S_, **H_, "Rows": []}, "type"),
    ({**S_, **H_, "Rows": {}}, "presence"),
    ({**S_, **H_, "Rows": {"Row": "x"}}, "type"),
    ({**S_, **H_, "Rows": {"Row": []}}, "content"),
    ({**S_, **R_, "Header": {"ColData": ["x"]}}, "type"),
    ({**S_, **R_, "Header": {"ColData": [{"id": "1"}]}}, "presence"),
]
COLUMNS = {"Column": [{"ColTitle": "Date"}, {"ColTitle": "Amount"}]}


def _reasons(spark, docs):
    rows = [X.report_row(i + 1, "AA", d, path=f"p{i}") for i, d in enumerate(docs)]
    nodes = S.walk_files(X.reports(spark, rows))
    return {r["file_id"]: (r["reason"], r["node_path"]) for r in T.quarantine(nodes).collect()}


def test_malformed_nodes(spark):
    docs = [{"Columns": COLUMNS, "Rows": {"Row": [node]}} for node, _ in MALFORMED]
    got = _reasons(spark, docs)
    assert got == {i + 1: (reason, "1") for i, (_, reason) in enumerate(MALFORMED)}


def _account(rows):
    return {"type": "Section", "Header": {"ColData": [{"value": "A", "id": "1"}]},
            "Summary": {"ColData": [{"value": "T"}]}, "Rows": {"Row": rows}}


def _data(*cells):
    return {"type": "Data", "ColData": list(cells)}


def test_file_and_leaf_faults(spark):
    account, data = _account, _data
    docs = [
        {"Columns": COLUMNS, "Rows": {"Row": [data({"value": "2025-01-01"})]}},
        {"Columns": COLUMNS, "Rows": {"Row": [account([data({"value": "a"}, {"value": "b"}, {"value": "c"})])]}},
        {"Columns": COLUMNS, "Rows": {"Row": [account([data("x")])]}},
        {"Rows": {"Row": []}},
        '{"Columns": {"Column": [',
        "",
        # a malformed node under Not Specified is never visited
        {"Columns": COLUMNS, "Rows": {"Row": [
            {"type": "Section", "Header": {"ColData": [{"value": "Not Specified"}]},
             "Summary": {"ColData": [{"value": "T"}]}, "Rows": {"Row": [{}]}}]}},
        # no rows at all is valid
        {"Columns": COLUMNS},
        # a fault in the second top-level node reports its path
        {"Columns": COLUMNS, "Rows": {"Row": [account([data({"value": "a"})]),
                                              account([data({"value": "b"}), {"type": "Data"}])]}},
    ]
    got = _reasons(spark, docs)
    assert got == {1: ("orphan_data", "1"), 2: ("too_many_cells", "1.1"), 3: ("not_object", "1.1"),
                   4: ("no_columns", ""), 5: ("invalid_json", ""), 6: ("empty", ""),
                   9: ("presence", "2.2")}


def test_deep_trees_are_walked_whole(spark):
    node = {"type": "Data", "ColData": [{"value": "2025-01-01"}, {"value": "1.00"}]}
    for level in range(70):
        node = {"type": "Section", "Header": {"ColData": [{"value": f"A{level}", "id": str(level)}]},
                "Summary": {"ColData": [{"value": "T"}]}, "Rows": {"Row": [node]}}
    files = X.reports(spark, [X.report_row(1, "AA", {"Columns": COLUMNS, "Rows": {"Row": [node]}})])
    run = S.run_report(files)
    assert run.rejected.count() == 0 and run.leaves.count() == 1


def test_reconcile_explains_the_gap(spark):
    run = S.run_report(X.reports(spark, [X.report_row(1, "AA", X.REPORT_AA)]))
    got = {r["section_name"]: r["gap"] for r in A.reconcile(run).collect()}
    assert got == {"Income": Decimal("260.49"), "4000 Sales": Decimal("250.50"),
                   "4010 Seed": Decimal("250.50"), "Own postings": Decimal("0.00"),
                   "Not Specified": Decimal("9.99")}


def test_period_calendar(spark):
    companies = spark.createDataFrame([("AA",)], "corp string")
    cal = P.period_calendar(companies, [2025, 2026], dt.date(2026, 5, 10)).orderBy("start").collect()
    assert [r["start"] for r in cal] == [dt.date(2024, 10, 1), dt.date(2025, 1, 1), dt.date(2025, 4, 1),
                                         dt.date(2025, 7, 1), dt.date(2025, 10, 1), dt.date(2026, 1, 1),
                                         dt.date(2026, 4, 1)]
    assert cal[-1]["end"] == dt.date(2026, 6, 30)
    wide = P.period_calendar(companies, [2023, 2026], dt.date(2026, 5, 10)).collect()
    assert dt.date(2025, 10, 1) in {r["start"] for r in wide}


def test_fiscal_year_cut_offs(spark):
    companies = spark.createDataFrame([("A", 1), ("B", None), ("C", 5)], "corp string, fiscal_cutoff int")
    got = {(r["corp"], r["fiscal_year"]): (r["start"], r["end"])
           for r in P.company_fiscal_years(companies, [2025]).collect()}
    assert got == {("A", 2025): (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
                   ("B", 2025): (dt.date(2024, 11, 1), dt.date(2025, 10, 31)),
                   ("C", 2025): (dt.date(2024, 5, 1), dt.date(2025, 4, 30))}


BILL = {"Id": "123", "DocNumber": "77", "TxnDate": "2025-11-02", "VendorRef": {"value": "9"},
        "MetaData": {"CreateTime": "2025-11-02T08:00:00Z", "LastUpdatedTime": "2025-11-03T08:00:00Z"},
        "LinkedTxn": [{"TxnId": "900"}],
        "Line": [{"Id": "1", "Amount": "60.00", "DetailType": "AccountBasedExpenseLineDetail",
                  "AccountBasedExpenseLineDetail": {"AccountRef": {"value": "20"}}},
                 {"Id": "2", "Amount": "40.00", "DetailType": "ItemBasedExpenseLineDetail",
                  "ItemBasedExpenseLineDetail": {"ItemRef": {"value": "5"}}},
                 {"Id": "3", "DetailType": "DescriptionOnly"},
                 {"Amount": "100.00", "DetailType": "SubTotalLineDetail"}]}


def test_entity_lines_bridge_and_first_link(spark):
    raw = X.entities(spark, [X.entity_row(1, "AA", "Bill", BILL)])
    items = D.item_dim(X.snapshots(spark, [X.snapshot_row(1, "AA", "Item", {
        "Id": "5", "Name": "Hay", "IncomeAccountRef": {"value": "10"}, "ExpenseAccountRef": {"value": "21"}})]))
    lines = E.expense_lines(E.current_records(raw), items, keep_links=True)
    got = {(r["TransactionID"], r["TransactionID_partial"], r["DocNumber"], r["VendorID"],
            str(r["Line_Amount"]), r["AccID"]) for r in lines.collect()}
    assert got == {("B-123-1", "AA123", "AA-77", "AA9", "60.00", "AA20"),
                   ("B-123-2", "AA123", "AA-77", "AA9", "40.00", "AA21")}
    bridge = E.linked_txn(lines)
    assert sorted(tuple(r) for r in bridge.select("TransactionID", "TxnId", "AccID", "Corp").collect()) == [
        ("123", "AA900", "AA20", "AA"), ("123", "AA900", "AA21", "AA")]
    first = E.linked_txn_first(bridge).collect()
    assert [(r["TxnId"], r["AccID"]) for r in first] == [("AA900", "AA20")]


def test_journal_entity_split(spark):
    je = {"Id": "7", "TxnDate": "2025-11-02", "MetaData": {"LastUpdatedTime": "2025-11-03T08:00:00Z"},
          "Line": [{"Id": "1", "Amount": 5, "DetailType": "JournalEntryLineDetail",
                    "JournalEntryLineDetail": {"PostingType": "Debit", "AccountRef": {"value": "4"},
                                               "Entity": {"Type": "Vendor", "EntityRef": {"value": "9"}}}}]}
    raw = X.entities(spark, [X.entity_row(1, "AA", "JournalEntry", je)])
    r = E.journal_lines(E.current_records(raw)).collect()[0]
    assert (r["VendorID"], r["CustomerID"], r["EmployeeID"], r["posting_type"], r["AccID"]) == \
        ("AA9", None, None, "Debit", "AA4")


def _version(raw_id, corp, ts, amount):
    return X.entity_row(raw_id, corp, "Bill", {"Id": "1", "SyncToken": "0", "TotalAmt": amount,
                                              "MetaData": {"LastUpdatedTime": ts}})


def test_allocation(spark):
    herd = spark.createDataFrame(
        [("L1", "2025-01", "Feedlot", 1), ("L1", "2025-01", "Cow/Calf", 2),
         ("L1", "2025-03", "Feedlot", 1), ("L1", "2025-03", "Cow/Calf", 1)],
        "location string, year_month_key string, operation_mode string, head_count long")
    tx = spark.createDataFrame(
        [("AA", "I-1-1", "L1", dt.date(2025, 1, 10), None, Decimal("100.00")),
         ("AA", "I-2-1", "L1", dt.date(2025, 1, 11), "North FEEDLOT", Decimal("50.00")),
         ("AA", "I-3-1", "L1", dt.date(2025, 2, 10), None, Decimal("10.00")),
         ("AA", "I-4-1", "L1", dt.date(2025, 3, 10), "Feedlots", Decimal("0.01")),
         ("AA", "I-5-1", "L2", dt.date(2025, 1, 10), None, Decimal("7.00"))],
        "corp string, TransactionID string, location string, TxnDate date, Class string, "
        "Line_Amount decimal(18,2)")
    out = AL.allocate(tx, AL.herd_shares(herd)).collect()
    assert len(out) == 11
    by_op = {}
    for r in out:
        by_op[r["operation"]] = by_op.get(r["operation"], Decimal(0)) + r["amount"]
    assert by_op == {"Feedlot": Decimal("83.34"), "Cow/Calf": Decimal("66.67"), None: Decimal("17.00")}
    splits = {(r["TransactionID"], r["operation"]): r["amount"] for r in out if r["record_type"] == "synthetic_split"}
    assert splits == {("I-1-1", "Feedlot"): Decimal("33.33"), ("I-1-1", "Cow/Calf"): Decimal("66.67"),
                      ("I-4-1", "Feedlot"): Decimal("0.01"), ("I-4-1", "Cow/Calf"): Decimal("0.00")}


def test_split_three_ways_negative_amount(spark):
    shares = AL.herd_shares(spark.createDataFrame(
        [("L1", "2025-01", m, 5) for m in ("C", "A", "B")],
        "location string, year_month_key string, operation_mode string, head_count long"))
    tx = spark.createDataFrame(
        [("AA", "B-1-1", "L1", dt.date(2025, 1, 3), None, Decimal("-10.00"))],
        "corp string, TransactionID string, location string, TxnDate date, Class string, "
        "Line_Amount decimal(18,2)")
    out = AL.allocate(tx, shares).collect()
    splits = {r["operation"]: r["amount"] for r in out if r["record_type"] == "synthetic_split"}
    assert splits == {"A": Decimal("-3.34"), "B": Decimal("-3.33"), "C": Decimal("-3.33")}
    assert sum(r["amount"] for r in out) == Decimal("-10.00")


def test_connected_components_match_union_find(spark):
    from ledgerloom.operators import graph as G
    # made-up links: a 200-step chain, a star, a pair, a self-loop, NULL ends, and two
    # companies that reuse the same node names
    edges = [("AA", f"n{i}", f"n{i + 1}") for i in range(200)]
    edges += [("AA", "hub", f"s{i}") for i in range(4)] + [("AA", "s3", "s0")]
    edges += [("AA", "p", "q"), ("AA", "q", "p"), ("AA", "solo", "solo"), ("AA", None, "x"), ("AA", "y", None)]
    edges += [("BB", "n0", "n5"), ("BB", "n5", "z")]
    df = spark.createDataFrame(edges, "corp string, a string, b string")
    found = [tuple(r) for r in G.connected_components(df, "a", "b", keys=["corp"])
             .select("corp", "node", "component_id").collect()]
    size = Counter((corp, c) for corp, _, c in found)
    got = {(corp, node): (c, size[corp, c]) for corp, node, c in found}
    assert len(got) == len(found)

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for corp, a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = find((corp, a)), find((corp, b))
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            label = min(m[1] for m in members)
            for m in members:
                want[m] = (label, len(members))
    assert got == want


def test_account_tree_paths(spark):
    accounts = [("1", None, "1000"), ("2", "1", "1100"), ("3", "2", "1110"), ("4", "5", "9"), ("5", "4", "8")]
    accounts += [(f"c{i}", f"c{i - 1}" if i else None, str(i)) for i in range(80)]
    snaps = X.snapshots(spark, [X.snapshot_row(i, "AA", "Account", {
        "Id": a, "AcctNum": n, "Name": "x", "ParentRef": None if p is None else {"value": p}})
        for i, (a, p, n) in enumerate(accounts)])
    got = {r["record_id"]: (r["depth"], r["root_id"], r["path"])
           for r in D.account_tree_paths(snaps).collect()}
    assert got["1"] == (1, "1", "1000") and got["2"] == (2, "1", "1000:1100")
    assert got["3"] == (3, "1", "1000:1100:1110")
    assert got["c79"] == (80, "c0", ":".join(map(str, range(80))))
    assert got["4"] == (None, None, None) and got["5"] == (None, None, None)
