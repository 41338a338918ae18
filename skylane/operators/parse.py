"""Decode raw feed messages into typed position reports.

Each message value is one JSON object. The known members are read as
VARIANT, which keeps their JSON type, so one pass of Spark's JSON reader
both extracts the values and tells which messages are corrupt:

* ``not_json``   - the text is not valid JSON (a bare ``NaN`` token is a number);
* ``not_object`` - valid JSON, but not an object;
* ``bad_type``   - a known member has the wrong JSON type (a JSON null never is).

Unknown members are skipped by the reader without being materialised, so
large ``remark`` or ``sensors`` members cost little, and may repeat keys. Only corrupt
messages and those with an object inside are parsed a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, StringType, StructField, StructType,
                               VariantType)

from skylane.functions.text import strip_ws

STRING_MEMBERS = ("id", "callsign")
NUMBER_MEMBERS = ("latitude", "longitude", "barometricAltitude", "geometricAltitude",
                  "velocity", "heading", "verticalRate")
BOOLEAN_MEMBERS = ("onGround",)
_CORRUPT = "_corrupt_record"

# Numbers and booleans are read typed: Spark's reader marks the record corrupt
# when their JSON type is wrong. Text members are read as VARIANT because the
# reader would silently turn a number into text.
MESSAGE_SCHEMA = StructType(
    [StructField(n, VariantType(), True) for n in STRING_MEMBERS]
    + [StructField(n, DoubleType(), True) for n in NUMBER_MEMBERS]
    + [StructField(n, BooleanType(), True) for n in BOOLEAN_MEMBERS]
    + [StructField(_CORRUPT, StringType(), True)]
)
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
# Spark's typed reader also accepts the strings "NaN" and "Infinity" as
# numbers; messages containing such a quoted token get an exact type check.
_QUOTED_SPECIAL = r'"[+-]?(NaN|INF|Infinity)"'

PARSED_COLUMNS = ["seq", "observed_at", "icao24", "callsign", "latitude", "longitude",
                  "altitude_m", "velocity_ms", "heading", "vert_rate", "on_ground"]


def _once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns through a generator so later filters cannot copy them.

    Catalyst pushes a filter below a projection by inlining the projected
    expression; for the JSON parse that would parse every message twice.
    A generator output is an attribute the optimizer cannot inline.
    """
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer splits than the cluster has cores.

    Large inputs arrive in many splits and pass through untouched; a small
    file with one row group would otherwise parse in a single task. A stream's
    splits are known only once it runs, so it is left as it is.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _type_check_sql(member: str, t: str) -> str:
    """SQL: true when a member's VARIANT type name ``t`` is not allowed."""
    if member in STRING_MEMBERS:
        ok = f"{t} IN ('STRING', 'VOID')"
    elif member in BOOLEAN_MEMBERS:
        ok = f"{t} IN ('BOOLEAN', 'VOID')"
    else:
        ok = f"NOT ({t} IN ('STRING', 'BOOLEAN') OR startswith({t}, 'OBJECT') OR startswith({t}, 'ARRAY'))"
    return f"coalesce(NOT ({ok}), false)"


def _reason_sql() -> str:
    """SQL text of the corruption reason over ``value`` and the parsed ``m``.

    Built once as text: one expression is far cheaper to plan than the same
    logic composed from many Column objects.
    """
    ws = "' \\t\\n\\r'"
    # Trimming by a set of characters walks through the whole text, and few messages need it.
    trimmed = f"if(startswith(value, '{{') AND endswith(value, '}}'), value, btrim(value, {ws}))"
    looks_object = f"(startswith({trimmed}, '{{') AND endswith({trimmed}, '}}'))"
    # The reader stops after one value and says nothing of what follows. A text is one JSON value if it is the only
    # item of an array as well as a member's value; unlike VARIANT, texts allow repeated keys.
    items = "from_json(concat('[', value, ']'), 'array<string>', map('allowSingleQuotes', 'false'))"
    member = (f"from_json(concat('{{\"v\":', value, '}}'), 'v string, {_CORRUPT} string', "
              f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT}')).{_CORRUPT}")
    valid = f"(coalesce(size({items}), 0) = 1 AND {member} IS NULL)"
    more = f"(locate('}}', {trimmed}) < length({trimmed}) AND {looks_object} AND NOT {valid})"
    parsed_ok = f"coalesce(m IS NOT NULL AND m.{_CORRUPT} IS NULL AND {looks_object} AND NOT {more}, false)"
    json_reason = (f"CASE WHEN value IS NULL OR NOT {valid} THEN 'not_json' WHEN {looks_object} THEN 'bad_type' "
                   f"ELSE 'not_object' END")
    text_bad = " OR ".join(_type_check_sql(n, f"schema_of_variant(m.{n})") for n in STRING_MEMBERS)
    typed = NUMBER_MEMBERS + BOOLEAN_MEMBERS
    known = f"from_json(value, '{', '.join(f'{n} variant' for n in typed)}', map('allowSingleQuotes', 'false'))"
    strict_bad = " OR ".join(_type_check_sql(n, f"schema_of_variant({known}.{n})") for n in typed)
    special = _QUOTED_SPECIAL.replace("\\", "\\\\")
    # Plain searches rule the pattern out far sooner than the pattern itself.
    maybe_special = " OR ".join(f"contains(value, '{n}\"')" for n in ("NaN", "INF", "Infinity"))
    return (f"CASE WHEN NOT {parsed_ok} THEN {json_reason} "
            f"WHEN {text_bad} THEN 'bad_type' "
            f"WHEN ({maybe_special}) AND rlike(value, '{special}') AND ({strict_bad}) THEN 'bad_type' "
            f"ELSE CAST(NULL AS STRING) END")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``m`` (the known members) and ``reason`` (null if usable).

    Messages that are not clean objects, or hold an object within, are read a
    second time as text, to tell whether they are valid JSON. The rare ones with
    quoted special numbers have their known members read again as VARIANT.
    """
    df = _once(spread(messages), m=F.from_json(F.col("value"), MESSAGE_SCHEMA, JSON_OPTIONS))
    return _once(df, reason=F.expr(_reason_sql()))


def without_usable_text(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded messages fit for caching: only corrupt ones keep their text."""
    return decoded.select("seq", "observed_at", "m", "reason", *keep,
                          F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))


def corrupt_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("seq", "observed_at", "reason", "value")


def _num(member: str) -> Column:
    return F.col(f"m.{member}")


def _zero_default(c: Column) -> Column:
    """Python's ``x or 0.0``: null and zero give 0.0, NaN stays NaN."""
    return F.when(c.isNull() | (c == 0.0), F.lit(0.0)).otherwise(c)


def typed_reports(decoded: DataFrame, keep_corrupt: bool = False, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Project decoded, usable messages onto the report columns.

    Messages without a latitude or longitude are dropped; 0 is a valid
    coordinate. With ``keep_corrupt`` corrupt messages stay, and all rows have ``reason`` and ``value``.
    ``keep`` lists further columns of ``decoded`` to pass on.
    """
    lat, lon = _num("latitude"), _num("longitude")
    ident = F.expr("try_cast(m.id AS STRING)")
    call = F.expr("try_cast(m.callsign AS STRING)")
    baro, geo = _num("barometricAltitude"), _num("geometricAltitude")
    altitude = (F.when(baro.isNotNull() & (baro != 0.0), baro)
                .when(geo.isNotNull() & (geo != 0.0), geo)
                .otherwise(F.lit(0.0)))
    ground = F.col("m.onGround")
    corrupt = F.col("reason").isNotNull() if keep_corrupt else F.lit(False)
    return (decoded
            .where(F.col("reason").isNull() | corrupt)
            .select(
                "seq", "observed_at",
                F.lower(strip_ws(F.coalesce(F.when(ident != "", ident), F.lit("unknown")))).alias("icao24"),
                F.when(strip_ws(F.coalesce(call, F.lit(""))) != "", strip_ws(call)).alias("callsign"),
                lat.alias("latitude"), lon.alias("longitude"),
                altitude.alias("altitude_m"),
                _zero_default(_num("velocity")).alias("velocity_ms"),
                _zero_default(_num("heading")).alias("heading"),
                _zero_default(_num("verticalRate")).alias("vert_rate"),
                F.coalesce(ground, F.lit(False)).alias("on_ground"), *(["reason", "value"] if keep_corrupt else []), *keep)
            .where((F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) | corrupt))


def parse_position_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed, normalised position reports, one per distinct ``seq``.

    Redelivered copies share their ``seq`` and are identical, so whole-row
    ``distinct`` removes them with a hash aggregate (no sort). Aggregations
    that are insensitive to repeats pass ``dedupe=False`` and skip that
    shuffle entirely.
    """
    out = typed_reports(decode_messages(messages.select("seq", "observed_at", "value")))
    return out.distinct() if dedupe else out


def quarantine_corrupt_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that cannot be read as a report, with the reason."""
    out = corrupt_messages(decode_messages(messages.select("seq", "observed_at", "value")))
    return out.distinct() if dedupe else out


# ---- the same results in plain SQL, over tables registered under their own names ----

_STRIP_SQL = r"regexp_replace({x}, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')"


def _num_bad_sql(m: str) -> str:
    return f"coalesce(json_type(value, '$.{m}') IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)"


DECODED_MESSAGES_SQL = f"""
SELECT DISTINCT seq, observed_at, value,
  CASE WHEN NOT json_valid(value) THEN 'not_json'
       WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(value, '$.id') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(value, '$.callsign') NOT IN ('VARCHAR', 'NULL'), false)
         OR {' OR '.join(_num_bad_sql(m) for m in NUMBER_MEMBERS)}
         OR coalesce(json_type(value, '$.onGround') NOT IN ('BOOLEAN', 'NULL'), false)
       THEN 'bad_type' END AS reason
FROM position_messages
"""

PARSE_POSITION_MESSAGES_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
f AS (
  SELECT seq, observed_at,
         json_extract_string(value, '$.id') AS id,
         json_extract_string(value, '$.callsign') AS cs,
         {', '.join(f"CAST(json_extract(value, '$.{m}') AS DOUBLE) AS {m}" for m in NUMBER_MEMBERS)},
         CAST(json_extract(value, '$.onGround') AS BOOLEAN) AS og
  FROM decoded WHERE reason IS NULL)
SELECT seq, observed_at,
       lower({_STRIP_SQL.format(x="coalesce(nullif(id, ''), 'unknown')")}) AS icao24,
       nullif({_STRIP_SQL.format(x="coalesce(cs, '')")}, '') AS callsign,
       latitude, longitude,
       CASE WHEN barometricAltitude IS NOT NULL AND barometricAltitude <> 0 THEN barometricAltitude
            WHEN geometricAltitude IS NOT NULL AND geometricAltitude <> 0 THEN geometricAltitude
            ELSE 0.0 END AS altitude_m,
       CASE WHEN velocity IS NULL OR velocity = 0 THEN 0.0 ELSE velocity END AS velocity_ms,
       CASE WHEN heading IS NULL OR heading = 0 THEN 0.0 ELSE heading END AS heading,
       CASE WHEN verticalRate IS NULL OR verticalRate = 0 THEN 0.0 ELSE verticalRate END AS vert_rate,
       coalesce(og, false) AS on_ground
FROM f WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

QUARANTINE_CORRUPT_MESSAGES_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL})
SELECT seq, observed_at, reason, value FROM decoded WHERE reason IS NOT NULL
"""
