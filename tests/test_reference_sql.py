"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import decimal
import math

import duckdb
import pytest

from asset_insights import jobs, reference_sql, schemas


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in schemas.TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    cur = duck.execute(reference_sql.ORACLES[name])
    assert df.columns == [c[0] for c in cur.description]
    assert _rows(df.collect()) == _rows(cur.fetchall())
