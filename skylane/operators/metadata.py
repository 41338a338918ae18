"""Aircraft registry: clean staged rows and load them into aircraft_metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.text import nullif_empty

ATTRS = ("typecode", "operatoricao", "built")


def clean_registrations(staged: DataFrame) -> DataFrame:
    """Drop null or empty keys; empty attributes become null; nothing is trimmed."""
    return (staged.where(F.col("icao24").isNotNull() & (F.col("icao24") != ""))
            .select("icao24", *[nullif_empty(F.col(c)).alias(c) for c in ATTRS]))


def dedupe_registrations(clean: DataFrame) -> DataFrame:
    """One row per key: the smallest attribute triple, so reruns pick the same row."""
    return (clean.groupBy("icao24").agg(F.min(F.struct(*ATTRS)).alias("r"))
            .select("icao24", *[f"r.{c}" for c in ATTRS]))


def load_aircraft_metadata(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """The metadata table after inserting staged keys that are not loaded yet.

    Existing rows are never changed; the staged side is reduced to one row
    per key before the anti join against the loaded keys.
    """
    new = dedupe_registrations(clean_registrations(staged)).join(
        existing.select("icao24"), "icao24", "left_anti")
    return existing.select("icao24", *ATTRS).unionByName(new)


def registry_conflicts(staged: DataFrame) -> DataFrame:
    """Keys staged with more than one distinct attribute triple (null equals null)."""
    clean = clean_registrations(staged)
    per_variant = (clean.groupBy("icao24", *ATTRS).agg(F.count(F.lit(1)).alias("n")))
    return (per_variant.groupBy("icao24")
            .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") > 1))


def read_registrations_tsv(spark, path: str) -> DataFrame:
    """Read the registry's tab-separated file: a header, then four text columns.

    Fields use CSV quoting (doubled quotes, quoted tabs and newlines). Quoted
    newlines need ``multiLine``, which reads each file in one task; split
    large registries into several files.
    """
    from skylane.sources.schemas import REGISTRATIONS
    return (spark.read.schema(REGISTRATIONS)
            .option("sep", "\t").option("header", "true").option("quote", '"')
            .option("escape", '"').option("multiLine", "true").option("mode", "PERMISSIVE")
            .csv(path))


# ---- the same results in plain SQL, over tables registered under their own names ----

REGISTRY_CONFLICTS_SQL = """
WITH c AS (SELECT icao24, nullif(typecode, '') AS t, nullif(operatoricao, '') AS o, nullif(built, '') AS b
           FROM registrations WHERE icao24 IS NOT NULL AND icao24 <> '')
SELECT icao24, count(*) AS n_rows, count(DISTINCT (t, o, b)) AS n_variants
FROM c GROUP BY icao24 HAVING count(DISTINCT (t, o, b)) > 1
"""
