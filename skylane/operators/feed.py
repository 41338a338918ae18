"""The feed connector's transforms: flatten, rename, coverage filter, JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from skylane.config import DEFAULT_CONFIG, Box, TrackerConfig

POSITION_RENAMES = {"location_lat": "latitude", "location_lon": "longitude"}


def _flat_columns(schema: StructType, prefix: str, path: Column | None, delimiter: str) -> list[Column]:
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if path is None else path.getField(f.name)
        name = f.name if not prefix else f"{prefix}{delimiter}{f.name}"
        if isinstance(f.dataType, StructType):
            cols.extend(_flat_columns(f.dataType, name, c, delimiter))
        else:
            cols.append(c.alias(name))
    return cols


def flatten_struct(df: DataFrame, delimiter: str = "_") -> DataFrame:
    """Replace every struct column, in place, by one column per leaf field.

    Names join the path with ``delimiter``; a null struct gives nulls in all
    its fields; arrays are left as they are. One projection, no shuffle.
    """
    return df.select(*_flat_columns(df.schema, "", None, delimiter))


def flatten_feed_states(states: DataFrame) -> DataFrame:
    return flatten_struct(states).withColumnsRenamed(POSITION_RENAMES)


def coverage_box_filter(flat: DataFrame, boxes=None, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep rows inside at least one box (bounds inclusive); null positions drop."""
    boxes = list(boxes if boxes is not None else cfg.coverage_boxes)
    lat, lon = F.col("latitude"), F.col("longitude")
    cond = F.lit(False)
    for b in boxes:
        if not isinstance(b, Box):
            b = Box(*b)
        cond = cond | (lat.between(b.lamin, b.lamax) & lon.between(b.lomin, b.lomax))
    return flat.where(lat.isNotNull() & lon.isNotNull() & cond)


def _message_value(flat: DataFrame) -> Column:
    cols = []
    for f in flat.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.unix_seconds(c)
        cols.append(c.alias(f.name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})


def to_state_messages(flat: DataFrame) -> DataFrame:
    """One schemaless JSON object per row; nulls omitted, timestamps as epoch seconds."""
    return flat.select(_message_value(flat).alias("value"))


def keyed_state_messages(flat: DataFrame, key: str = "id") -> DataFrame:
    """The same messages with a message key (the transponder id as sent)."""
    return flat.select(F.col(key).alias("key"), _message_value(flat).alias("value"))


def publish_state_messages(states: DataFrame, boxes=None, cfg: TrackerConfig = DEFAULT_CONFIG) -> DataFrame:
    return to_state_messages(coverage_box_filter(flatten_feed_states(states), boxes, cfg))


# ---- the same results in plain SQL, over tables registered under their own names ----

FLATTEN_FEED_STATES_SQL = """
SELECT poll_id, polled_at, id, callsign, originCountry, timePosition, location.lat AS latitude,
       location.lon AS longitude, barometricAltitude, geometricAltitude, velocity, heading, verticalRate,
       onGround, sensors
FROM feed_states
"""

COVERAGE_BOX_FILTER_SQL = f"""
SELECT * FROM ({FLATTEN_FEED_STATES_SQL})
WHERE latitude BETWEEN 44.5 AND 50.0 AND longitude BETWEEN 5.0 AND 18.5
"""
