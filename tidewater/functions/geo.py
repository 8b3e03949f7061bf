"""Spherical distance and the degree box used to find port candidates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def longitude_gap(lon1: Column, lon2: Column, wrap: bool = False) -> Column:
    """Absolute longitude difference; with ``wrap`` the shorter way round the globe."""
    gap = F.abs(lon1 - lon2)
    return F.least(gap, 360 - gap) if wrap else gap


def in_box(lat1: Column, lon1: Column, lat2: Column, lon2: Column, degrees: float = 1.0,
           wrap: bool = False) -> Column:
    """Both coordinate differences strictly under ``degrees``; null or NaN fails."""
    return (F.abs(lat1 - lat2) < degrees) & (longitude_gap(lon1, lon2, wrap) < degrees)


def position(lat: Column, lon: Column) -> Column:
    """The two coordinates as one struct; null if either is null, NaN or off the globe."""
    known = lat.between(-90, 90) & lon.between(-180, 180)
    return F.when(known, F.struct(lat.alias("latitude"), lon.alias("longitude")))


def position_gap_km(start: Column, end: Column) -> Column:
    """Great-circle distance between two ``position`` structs."""
    return haversine_km(start["latitude"], start["longitude"], end["latitude"], end["longitude"])


def distances_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """``haversine_km`` for numpy arrays."""
    lat1, lon1, lat2, lon2 = (np.radians(x) for x in (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return EARTH_RADIUS_KM * 2 * np.arctan2(np.sqrt(a), np.sqrt(np.maximum(1 - a, 0)))
