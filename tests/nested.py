"""Report files made from known flat postings (all values made up for tests).

The tests start from the rows that flattening must give back, nest them into a report, and
break some reports in one named way each.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import random
from decimal import Decimal

from tests import fixtures as X

TITLES = {"pl": ["Date", "Num", "Amount"], "gl": ["Date", "Amount", "Balance"]}
ACCOUNTS = [("Income", "10", "4000 Sales"), ("Income", "11", "4010 Seed"), ("Costs", "20", "5000 Feed")]
QUARTERS = [dt.date(2024, 10, 1), dt.date(2025, 1, 1), dt.date(2025, 10, 1)]


def section(title, children, acc=None):
    head = {"value": title} if acc is None else {"value": title, "id": acc}
    return {"type": "Section", "Header": {"ColData": [head]}, "Summary": {"ColData": [{"value": f"Total {title}"}]},
            "Rows": {"Row": children}}


def nest(report, rows):
    """A report with a category per group, an account section per account and a leaf per row."""
    top = []
    for group in dict.fromkeys(g for g, _, _ in ACCOUNTS):
        accounts = []
        for _, acc, full in (a for a in ACCOUNTS if a[0] == group):
            leaves = [{"type": "Data", "ColData": [{"value": r[t.lower()]} for t in TITLES[report]]}
                      for r in rows if r["acc_id"] == acc]
            if leaves:
                accounts.append(section(full, leaves, acc))
        if accounts:
            top.append(section(group, accounts))
    top.append({"type": "Section", "Summary": {"ColData": [{"value": "Net"}]}})
    return {"Columns": {"Column": [{"ColTitle": t} for t in TITLES[report]]}, "Rows": {"Row": top}}


def _first_leaf(doc):
    return doc["Rows"]["Row"][0]["Rows"]["Row"][0]["Rows"]["Row"][0]


def _drop(key):
    return lambda doc: _first_leaf(doc).pop(key)


#: What breaks a report: its reason, the place of the broken node, and how it is done.
FAULTS = {
    "no type": ("presence", "1.1.1", _drop("type")),
    "no cells": ("presence", "1.1.1", _drop("ColData")),
    "cells no list": ("type", "1.1.1", lambda d: _first_leaf(d).update(ColData={"value": "x"})),
    "no cell": ("content", "1.1.1", lambda d: _first_leaf(d).update(ColData=[])),
    "unknown type": ("content", "1.1.1", lambda d: _first_leaf(d).update(type="Other")),
    "one cell more": ("too_many_cells", "1.1.1", lambda d: _first_leaf(d)["ColData"].extend([{"value": "x"}])),
    "text as cell": ("not_object", "1.1.1", lambda d: _first_leaf(d)["ColData"].__setitem__(0, "x")),
    "no account": ("orphan_data", "1.1", lambda d: d["Rows"]["Row"][0]["Rows"]["Row"].insert(
        0, copy.deepcopy(_first_leaf(d)))),
    "no summary": ("presence", "1", lambda d: d["Rows"]["Row"][0].pop("Summary")),
    "no columns": ("no_columns", "", lambda d: d.pop("Columns")),
}


class Books:
    """Report files with ``good`` rows in them and ``bad`` files: id to reason and place."""

    def __init__(self, seed: int = 5):
        draw, self.files, self.good, self.bad, self.nodes = random.Random(seed), [], [], {}, {}
        faults = list(FAULTS.items())
        for report in ("pl", "gl"):
            for corp in ("HQ", "007", "AB1", "AB2", "AB3"):
                for start in QUARTERS:
                    rows = [self.posting(draw, report, corp, start) for _ in range(draw.randint(3, 12))]
                    rows.append(rows[0])  # an exact repeat
                    doc, file_id = nest(report, rows), len(self.files) + 1
                    if corp in ("AB2", "AB3") and start != QUARTERS[0] and faults:
                        reason, place, spoil = faults.pop()[1]
                        spoil(doc)
                        self.bad[file_id] = (reason, place)
                    else:
                        self.good += rows
                        accounts = {r["acc_id"] for r in rows}
                        self.nodes[file_id] = (len(rows), len(accounts), len({g for g, a, _ in ACCOUNTS if a in accounts}))
                    self.files.append(X.report_row(file_id, corp, doc, report, start))
        for payload, reason in (("", "empty"), (json.dumps(doc)[:-9], "invalid_json")):
            self.files.append(X.report_row(len(self.files) + 1, "AB4", payload, "pl", QUARTERS[len(payload) > 0]))
            self.bad[len(self.files)] = (reason, "")
        # An earlier landing of the first file, with other content, must not count.
        old = nest("pl", [self.posting(draw, "pl", "HQ", QUARTERS[0])])
        self.files.append(X.report_row(len(self.files) + 1, "HQ", old, "pl", QUARTERS[0], dt.datetime(2025, 12, 1, tzinfo=X.UTC)))

    @staticmethod
    def posting(draw, report, corp, start):
        _, acc, full = draw.choice(ACCOUNTS)
        day = start + dt.timedelta(days=draw.randint(0, 88))
        return {"report": report, "corp": corp, "acc_id": acc, "acc_full": full, "day": day, "date": day.isoformat(),
                "num": str(draw.randint(1, 9**9)), "amount": f"{draw.randint(-99999, 99999) / 100:.2f}", "balance": "",
                "fiscal_year": day.year + (day.month >= 11)}

    def silver(self, report):
        """The good rows of a report, each once."""
        return list({json.dumps(r, default=str): r for r in self.good if r["report"] == report}.values())

    def totals(self, report, *keys):
        """Number and sum of the amounts by ``keys``."""
        found = {}
        for r in self.silver(report):
            n, total = found.get(k := tuple(r[x] for x in keys), (0, Decimal(0)))
            found[k] = n + 1, total + Decimal(r["amount"])
        return found
