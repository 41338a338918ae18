"""Export result tables to a relational database with keyed merges.

Rows go to a staging table with Spark's JDBC writer (parallel inserts,
one connection per partition), then one set-based merge statement moves
them into the target, inserting new keys and replacing existing ones, as
the dashboards' database expects. The merge statement is standard SQL
``MERGE``; databases without it can pass their own ``merge_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

EXPORTS = {
    "airport_metrics": ["airport_icao", "window_start"],
    "inbound_aircraft": ["icao24", "airport_icao"],
    "holding_aircraft": ["icao24", "airport_icao"],
    "congestion_history": None,  # append-only, no key
}


def merge_statement(target: str, staging: str, columns: list[str], keys: list[str] | None) -> str:
    cols = ", ".join(columns)
    if not keys:    # rows that the target has already are left out, so exporting again adds nothing twice
        same = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in columns)
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {same})"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def export_table(df: DataFrame, url: str, target: str, keys: list[str] | None, properties: dict,
                 run_statement=None, merge_sql: str | None = None, num_partitions: int = 8) -> str:
    """Stage ``df`` over JDBC and merge it into ``target``; returns the merge SQL.

    ``run_statement(url, properties, sql)`` executes one statement on the
    database (for example through the JDBC driver's connection); without it
    the caller runs the returned statement.
    """
    staging = f"{target}_staging"
    df.coalesce(num_partitions).write.jdbc(url, staging, mode="overwrite", properties=properties)
    sql = merge_sql or merge_statement(target, staging, df.columns, keys)
    if run_statement is not None:
        run_statement(url, properties, sql)
    return sql
