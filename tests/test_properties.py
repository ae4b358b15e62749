"""Properties over generated inputs: allocation conserves every transaction's total to
the cent, and folding versions into current state does not depend on batch order or on
folding a batch twice."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators import allocation as AL

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

amounts = st.decimals(min_value=Decimal("-99999.99"), max_value=Decimal("99999.99"), places=2)


@SETTINGS
@given(lines=st.lists(amounts, min_size=1, max_size=6),
       heads=st.lists(st.integers(min_value=0, max_value=500), min_size=1, max_size=4),
       labelled=st.lists(st.booleans(), min_size=6, max_size=6))
def test_allocation_conserves_totals(spark, lines, heads, labelled):
    herd = spark.createDataFrame(
        [("L1", "2025-01", f"mode {i}", h) for i, h in enumerate(heads)],
        "location string, year_month_key string, operation_mode string, head_count long")
    tx = spark.createDataFrame(
        [("AA", f"I-{i}-1", "L1", dt.date(2025, 1, 5), "Feedlot" if labelled[i] else None, a)
         for i, a in enumerate(lines)],
        "corp string, TransactionID string, location string, TxnDate date, Class string, "
        "Line_Amount decimal(18,2)")
    out = AL.allocate(tx, AL.herd_shares(herd))
    totals = {r["TransactionID"]: r["t"] for r in
              out.groupBy("TransactionID").agg(F.sum("amount").alias("t")).collect()}
    assert totals == {f"I-{i}-1": a for i, a in enumerate(lines)}
    splits = out.where(F.col("record_type") == "synthetic_split").count()
    usable = sum(heads) > 0
    assert splits == (len(heads) * sum(1 for i in range(len(lines)) if not labelled[i]) if usable else 0)


version = st.tuples(st.sampled_from(["1", "2", "3"]),
                    st.integers(min_value=0, max_value=5),
                    st.integers(min_value=0, max_value=3))


def _versions(spark, rows):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    data = [("AA", "Invoice", rid, i, base + dt.timedelta(hours=i),
             f'{{"Id":"{rid}","v":{i}}}', base + dt.timedelta(days=day), tok)
            for i, (rid, day, tok) in enumerate(rows)]
    return spark.createDataFrame(
        data, "corp string, entity string, record_id string, raw_id long, pulled_at timestamp, "
              "payload string, last_updated timestamp, sync_token int")


def _state(df):
    return sorted(tuple(r) for r in df.select("corp", "entity", "record_id", "raw_id").collect())
