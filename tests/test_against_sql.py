"""Every report with a DuckDB statement of its result gives the same rows."""

import duckdb
import pytest

from gridlens.plans import sql_statements
from gridlens.plans.compare import same_rows

TABLES = ("buildings", "readings_raw", "weather_raw", "tariffs")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sql_statements.available())
def test_report_matches_sql(spark, sf001, duck, name):
    got = sql_statements.runner(name)(spark, sf001).toPandas()
    want = duck.execute(sql_statements.sql_for(name)).df()
    assert same_rows(got, want) is None
