"""Great-circle distance and the nearest-airport search.

The distance is the haversine formula on a sphere (atan2 form). The
nearest-airport search ranks airports by the haversine inner term ``a``,
which grows with distance, and converts only the winner to kilometres:
thirteen full distances per row would not fit one JIT-compiled method.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEG = math.pi / 180.0


def _sq(c: Column) -> Column:
    return c * c


def haversine_term(lat1: Column, lon1: Column, lat2, lon2) -> Column:
    """The inner term ``a`` of the haversine formula.

    ``lat2``/``lon2`` may be Columns or plain floats; with floats the
    airport's cosine is folded into a literal.
    """
    lat2c = lat2 if isinstance(lat2, Column) else F.lit(float(lat2))
    lon2c = lon2 if isinstance(lon2, Column) else F.lit(float(lon2))
    if isinstance(lat2, Column):
        cos2 = F.cos(lat2c * F.lit(_DEG))
    else:
        cos2 = F.lit(math.cos(float(lat2) * _DEG))
    dphi = (lat2c - lat1) * F.lit(_DEG)
    dlam = (lon2c - lon1) * F.lit(_DEG)
    return (_sq(F.sin(dphi / 2.0))
            + F.cos(lat1 * F.lit(_DEG)) * cos2 * _sq(F.sin(dlam / 2.0)))


def term_to_km(a: Column, earth_radius_km: float = 6371.0) -> Column:
    """Convert the haversine inner term to kilometres."""
    return F.lit(earth_radius_km * 2) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_km(lat1: Column, lon1: Column, lat2, lon2, earth_radius_km: float = 6371.0) -> Column:
    """Great-circle distance in kilometres."""
    return term_to_km(haversine_term(lat1, lon1, lat2, lon2), earth_radius_km)


@dataclass(frozen=True)
class Airport:
    icao: str
    lat: float
    lon: float
    order: int


def _lit(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def haversine_term_sql(lat: str, lon: str, ap: Airport) -> str:
    """The haversine inner term against one airport, as SQL text."""
    dphi = f"(({_lit(ap.lat)} - {lat}) * {_lit(_DEG)})"
    dlam = f"(({_lit(ap.lon)} - {lon}) * {_lit(_DEG)})"
    s1 = f"sin({dphi} / 2.0D)"
    s2 = f"sin({dlam} / 2.0D)"
    cos2 = _lit(math.cos(ap.lat * _DEG))
    return f"({s1} * {s1} + cos({lat} * {_lit(_DEG)}) * {cos2} * ({s2} * {s2}))"


def nearest_airport(lat: str, lon: str, airports: list[Airport]) -> Column:
    """Struct ``(a, ord, icao)`` of the nearest airport; lower order wins ties.

    ``least`` over literal structs stays inside whole-stage code generation;
    it compares the term first and the tie-break order second. ``lat`` and
    ``lon`` are column names; the expression is built as SQL text.
    """
    if not airports:
        raise ValueError("no tracked airports")
    cands = [
        f"named_struct('a', {haversine_term_sql(f'`{lat}`', f'`{lon}`', ap)}, 'ord', {int(ap.order)}, "
        f"'icao', '{ap.icao.replace(chr(39), chr(39) * 2)}')"
        for ap in sorted(airports, key=lambda x: x.order)
    ]
    return F.expr(cands[0] if len(cands) == 1 else f"least({', '.join(cands)})")
