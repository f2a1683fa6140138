"""Alerts over clean transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import event_time
from ledgerflow.operators.previous import attach_previous

EARTH_RADIUS_KM = 6371.0
#: Kilometres a second that nobody travels: 900 km/h.
FASTEST = 0.25


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula).  Two names of one
    place, such as longitudes 180 and -180, are exactly 0 apart."""
    around = F.abs(lon1 - lon2)
    half = lambda degrees: F.pow(F.sin(F.radians(degrees) / 2), 2)
    width = lambda lat: F.when(F.abs(lat) == 90, 0.0).otherwise(F.cos(F.radians(lat)))
    a = half(lat1 - lat2) + width(lat1) * width(lat2) * half(F.least(around, 360 - around))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def impossible_travel(valid: DataFrame) -> DataFrame:
    """Transactions further from the same customer's previous one than can be travelled in the time
    between them: ``id_transacao, id_cliente, id_anterior, segundos, km``.

    ``valid`` holds clean transactions with their landed ``datahora`` and coordinates.  Rows without
    a readable event time or a point on the globe take no part; rows of the same second are
    ordered by id."""
    placed = valid.select("id_transacao", "id_cliente", event_time(F.col("datahora")).alias("quando"), "latitude", "longitude")
    placed = placed.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    pairs = attach_previous(placed, "id_cliente", ["quando", "id_transacao"], ["latitude", "longitude"])
    before = F.col("previous")
    compared = pairs.select(
        "id_transacao", "id_cliente", before["id_transacao"].alias("id_anterior"),
        (F.unix_seconds("quando") - F.unix_seconds(before["quando"])).alias("segundos"),
        distance_km(F.col("latitude"), F.col("longitude"), before["latitude"], before["longitude"]).alias("km"),
    )
    return compared.where(F.col("km") > F.col("segundos") * FASTEST)
