"""The statements that move exported rows from their staging table into the target."""

import duckdb
import pytest

from skylane.sinks.jdbc import EXPORTS, merge_statement
from skylane.sources.schemas import TABLES


@pytest.mark.parametrize("name", sorted(EXPORTS))
def test_exporting_again_changes_nothing(odd, name):
    columns = TABLES[name].fieldNames()
    con = duckdb.connect()
    con.sql(f"CREATE TABLE staging AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    con.sql("CREATE TABLE target AS SELECT * FROM staging LIMIT 0")
    contents = lambda: sorted(map(repr, con.sql(f"SELECT {', '.join(columns)} FROM target").fetchall()))
    staged = sorted(map(repr, con.sql(f"SELECT {', '.join(columns)} FROM staging").fetchall()))
    for _ in range(2):
        con.sql(merge_statement("target", "staging", columns, EXPORTS[name]))
        assert contents() == staged


def test_new_values_replace_old_ones_and_new_history_is_added():
    # made-up rows
    con = duckdb.connect()
    con.sql("CREATE TABLE target AS SELECT 1 AS k, 'old' AS v")
    con.sql("CREATE TABLE staging AS SELECT * FROM (VALUES (1, 'new'), (2, NULL)) AS x(k, v)")
    con.sql(merge_statement("target", "staging", ["k", "v"], ["k"]))
    assert con.sql("SELECT * FROM target ORDER BY k").fetchall() == [(1, "new"), (2, None)]
    con.sql("INSERT INTO staging VALUES (3, 'x')")
    con.sql(merge_statement("target", "staging", ["k", "v"], None))
    assert con.sql("SELECT * FROM target ORDER BY k").fetchall() == [(1, "new"), (2, None), (3, "x")]
