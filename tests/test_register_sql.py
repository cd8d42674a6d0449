"""The register queries against their cross-check SQL, run by DuckDB on the same tables."""

import duckdb
import pytest

from pingflow.plans import batch, register_sql
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(None if v != v else v for v in r) for r in df[cols].itertuples(index=False, name=None))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql,cols", [
    ("register_upsert", register_sql.REGISTER_UPSERT_SQL,
     ["truck_id", "make", "model", "capacity_lbs", "home_depot", "region", "driver", "changed_in"]),
    ("register_upsert_summary", register_sql.REGISTER_UPSERT_SUMMARY_SQL,
     ["snapshot_id", "inserted", "updated", "unchanged", "absent_kept"]),
    ("register_duplicate_rows", register_sql.REGISTER_DUPLICATE_ROWS_SQL,
     ["snapshot_id", "truck_id", "copies", "versions"]),
])
def test_register_query_matches_sql(spark, scale, query, sql, cols):
    d = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW truck_register AS SELECT * FROM read_parquet('{d}/truck_register.parquet')")
    want = con.execute(sql).df()
    got = getattr(batch, query)(spark, d).toPandas()
    for c in cols:
        if str(want[c].dtype).startswith(("int", "Int", "float")):
            want[c] = want[c].astype("float")
            got[c] = got[c].astype("float")
    assert _rows(got, cols) == _rows(want, cols)
