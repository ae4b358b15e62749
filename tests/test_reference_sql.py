"""Each job equals its independent DuckDB statement, on sf0.01 and on the odd-rows copy."""

import pytest

from ledgerloom.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.jobs import job

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def ducks(data_dir):
    return {f: duck(f"{data_dir}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, ducks, name, folder):
    df = job(name)(spark, f"{data_dir}/{folder}")
    got = spark_rows(df, df.columns)
    want = duck_rows(ducks[folder], REFERENCE_SQL[name], df.columns)
    assert got == want, diff(got, want)
