"""Spherical geometry helpers. A *site* is a struct of ``latitude`` and ``longitude`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def make_site(latitude: Column, longitude: Column) -> Column:
    """Build a site struct from the given coordinates."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def distance_km(origin: Column, target: Column) -> Column:
    """Return the great-circle distance between two sites, using the haversine formula."""
    lat_term = F.sin(F.radians(target["latitude"] - origin["latitude"]) / 2)
    lon_term = F.sin(F.radians(target["longitude"] - origin["longitude"]) / 2)
    cos_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(target["latitude"])
    )
    haversine = lat_term * lat_term + cos_product * lon_term * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def longitude_half_width(latitude: Column, radius_km: Column) -> Column:
    """Return how many degrees east or west a circle extends, or 180 if it contains a pole."""
    angular_radius = radius_km / EARTH_RADIUS_KM
    excludes_poles = F.abs(latitude) + F.degrees(angular_radius) < 90
    half_width = F.degrees(F.asin(F.sin(angular_radius) / F.cos(F.radians(latitude))))
    return F.when(excludes_poles, half_width).otherwise(180.0)


def wrap_longitude(degrees: Column) -> Column:
    """Normalise an angle to the range [-180, 180)."""
    return F.pmod(degrees + 180, F.lit(360.0)) - 180


def offset_km(origin: Column, target: Column) -> tuple[Column, Column]:
    """Return the east and north offsets in km from ``origin`` to a nearby ``target``."""
    mean_latitude = F.radians((origin["latitude"] + target["latitude"]) / 2)
    east_degrees = wrap_longitude(target["longitude"] - origin["longitude"]) * F.cos(
        mean_latitude
    )
    return (
        east_degrees * KM_PER_DEGREE,
        (target["latitude"] - origin["latitude"]) * KM_PER_DEGREE,
    )


def translate_site(origin: Column, east_km: Column, north_km: Column) -> Column:
    """Shift ``origin`` east and north. The approximation only holds for short distances."""
    delta_longitude = east_km / (KM_PER_DEGREE * F.cos(F.radians(origin["latitude"])))
    latitude = origin["latitude"] + north_km / KM_PER_DEGREE
    return make_site(latitude, wrap_longitude(origin["longitude"] + delta_longitude))


def weighted_centroid(site: Column, weight: Column) -> Column:
    """Aggregate sites into their weighted centroid. Works across the antimeridian."""
    latitude = F.radians(site["latitude"])
    longitude = F.radians(site["longitude"])
    x = F.sum(weight * F.cos(latitude) * F.cos(longitude))
    y = F.sum(weight * F.cos(latitude) * F.sin(longitude))
    z = F.sum(weight * F.sin(latitude))
    return make_site(F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x)))
