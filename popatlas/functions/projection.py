"""Map projections, based on Snyder, "Map Projections: A Working Manual" (USGS Professional Paper 1395).

Geometry is stored in spherical Mercator (EPSG:3857), which inflates areas away from the equator. Areas
are therefore measured in the Lambert azimuthal equal-area projection, by default Europe's (EPSG:3035).
"""

import math

import numpy as np

from popatlas.functions.geometry import point
from popatlas.functions.sql import double

# The GRS80 ellipsoid; spherical Mercator uses its equatorial radius.
EARTH_RADIUS = 6378137.0
FLATTENING = 1 / 298.257222101

# EPSG:3035 parameters: centre (longitude, latitude), false easting and false northing.
EUROPE_CENTRE = (10.0, 52.0)
FALSE_EASTING = 4321000.0
FALSE_NORTHING = 3210000.0

# Mercator world bounds: the maximum distance from the origin along each axis, and the corresponding latitude.
MERCATOR_HALF_EXTENT = math.pi * EARTH_RADIUS
MAX_LATITUDE = 85.05112877980659

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)

# Avoids division by zero at the antipode of the projection centre.
_ANTIPODE_EPSILON = 1e-30


def in_mercator_bounds(lat: str = "lat") -> str:
    """Check whether a latitude is within the Mercator world bounds."""
    return f"abs({lat}) <= {double(MAX_LATITUDE)}"


def mercator_x(lon: str = "lon") -> str:
    return f"({double(EARTH_RADIUS)} * radians({lon}))"


def mercator_y(lat: str = "lat") -> str:
    return f"({double(EARTH_RADIUS)} * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def mercator_point(lon: str = "lon", lat: str = "lat") -> str:
    return point(mercator_x(lon), mercator_y(lat))


def to_mercator(line: str) -> str:
    """Project an array of vertices from longitude ``x`` and latitude ``y`` to Mercator."""
    return f"transform({line}, v -> {mercator_point('v.x', 'v.y')})"


def mercator_to_lon(x: str = "x") -> str:
    return f"degrees({x} / {double(EARTH_RADIUS)})"


def mercator_to_lat(y: str = "y") -> str:
    return f"degrees(atan(sinh({y} / {double(EARTH_RADIUS)})))"


class EqualAreaProjection:
    """Lambert azimuthal equal-area projection of Mercator coordinates around a (longitude, latitude) centre."""

    def __init__(self, centre: tuple[float, float] = EUROPE_CENTRE):
        self._lon0, lat0 = map(math.radians, centre)
        self._sin0 = _authalic_q(math.sin(lat0)) / _authalic_q(1.0)
        self._cos0 = math.sqrt(1 - self._sin0**2)
        authalic_radius = EARTH_RADIUS * math.sqrt(_authalic_q(1.0) / 2)
        parallel_radius = (
            EARTH_RADIUS * math.cos(lat0) / math.sqrt(1 - _E2 * math.sin(lat0) ** 2)
        )
        scale_factor = (
            parallel_radius / (authalic_radius * self._cos0) if self._cos0 else 1.0
        )
        self._east_scale = authalic_radius * scale_factor
        self._north_scale = authalic_radius / scale_factor

    def columns(self, col: str) -> list[str]:
        """Return expressions that project the point column ``col``, ending with ``<col>_east`` and ``<col>_north``.

        Both are in metres from the centre. Expressions reference earlier aliases so each term is computed once.
        """
        sin0 = double(self._sin0)
        cos0 = double(self._cos0)
        e_sin_lat = f"{double(_E)} * {col}_sine"
        q = f"{col}_sine / (1D - {e_sin_lat} * {e_sin_lat}) + ln((1D + {e_sin_lat}) / (1D - {e_sin_lat})) / {double(2 * _E)}"
        dlon = f"({col}.x / {double(EARTH_RADIUS)} - {double(self._lon0)})"
        cos_beta = f"sqrt(1D - {col}_up * {col}_up)"
        k = f"sqrt(2D / greatest(1D + {sin0} * {col}_up + {cos0} * {col}_near, {double(_ANTIPODE_EPSILON)}))"
        return [
            f"1D - 2D / (exp({col}.y / {double(EARTH_RADIUS / 2)}) + 1D) AS {col}_sine",
            f"{double((1 - _E2) / _authalic_q(1.0))} * ({q}) AS {col}_up",
            f"{cos_beta} * cos({dlon}) AS {col}_near",
            f"{double(self._east_scale)} * {k} * {cos_beta} * sin({dlon}) AS {col}_east",
            f"{double(self._north_scale)} * {k} * ({cos0} * {col}_up - {sin0} * {col}_near) AS {col}_north",
        ]

    def project(self, points: np.ndarray) -> np.ndarray:
        """Project an array of complex Mercator points (x + iy) to eastings and northings."""
        dlon = points.real / EARTH_RADIUS - self._lon0
        sin_beta = _authalic_q(np.tanh(points.imag / EARTH_RADIUS)) / _authalic_q(1.0)
        cos_beta = np.sqrt(1 - sin_beta**2)
        cos_product = cos_beta * np.cos(dlon)
        k = np.sqrt(
            2
            / np.maximum(
                1 + self._sin0 * sin_beta + self._cos0 * cos_product, _ANTIPODE_EPSILON
            )
        )
        easting = FALSE_EASTING + self._east_scale * k * cos_beta * np.sin(dlon)
        return easting + 1j * (
            FALSE_NORTHING
            + self._north_scale * k * (self._cos0 * sin_beta - self._sin0 * cos_product)
        )


def _authalic_q(sin_lat):
    return (1 - _E2) * (
        sin_lat / (1 - _E2 * sin_lat**2) + np.arctanh(_E * sin_lat) / _E
    )
