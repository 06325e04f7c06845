import os

import duckdb
import pytest

from logtape.plans import log_reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_list_partitions_matches_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(tables, "log_records.parquet")):
        pytest.skip(f"no log_records table in {folder}")
    got = sorted(tuple(r) for r in log_reports.list_partitions(spark, tables).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW log_records AS SELECT * FROM read_parquet('{tables}/log_records.parquet')")
    want = sorted(tuple(r) for r in con.execute(log_reports.LIST_PARTITIONS_SQL).fetchall())
    assert got == want
