"""Jobs compared with their reference SQL in DuckDB over the same tables."""

import datetime
import math

import duckdb
import pytest

from trafficlens.plans import jobs
from trafficlens.sql import oracle_queries

TABLES = ["violations", "road_segments", "pois", "context_cache", "depots", "dispatch_requests", "speed_surveys"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, root, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    df = getattr(jobs, name)(spark, root)
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    res = con.execute(oracle_queries()[name])
    names = [d[0] for d in res.description]
    exp = sorted((tuple(norm(r[names.index(c)]) for c in cols) for r in res.fetchall()), key=repr)
    assert got == exp


def test_validate_index_matches_reference_sql(spark, root):
    from trafficlens.plans.reports import VALIDATE_INDEX_SQL
    con = duckdb.connect()
    con.execute(f"CREATE VIEW speed_surveys AS SELECT * FROM '{root}/speed_surveys.parquet'")
    res = con.execute(VALIDATE_INDEX_SQL)
    names = [d[0] for d in res.description]
    exp = dict(zip(names, res.fetchall()[0]))
    got = jobs.validate_index(spark, root).first().asDict()
    assert got["n"] == exp["n"]
    for c in ("slope", "intercept", "r2", "pearson_r"):
        assert math.isclose(got[c], exp[c], rel_tol=1e-9)
    assert 0.0 <= got["p_value"] <= 1.0
