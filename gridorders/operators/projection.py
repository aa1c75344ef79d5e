"""Coordinate reprojection from UTM metres to WGS84 degrees.

Uses the fourth-order Krueger series, as given by Karney, "Transverse Mercator with an accuracy
of a few nanometers", Journal of Geodesy 85 (2011). The error within a zone is far below 1 mm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from gridorders.functions.numbers import is_finite

# WGS84 ellipsoid and UTM grid parameters.
SEMI_MAJOR_AXIS = 6_378_137.0
FLATTENING = 1 / 298.257223563
SCALE = 0.9996
FALSE_EASTING = 500_000.0
SOUTHERN_FALSE_NORTHING = 10_000_000.0

_N = FLATTENING / (2 - FLATTENING)
_METRES_PER_RADIAN = SCALE * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Series coefficients: grid to conformal sphere, then conformal sphere to ellipsoid.
_TO_SPHERE = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_TO_ELLIPSOID = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def _series_sql(coefficients: tuple[float, ...], term: str) -> str:
    """Build SQL that sums each coefficient times `term`, substituting 2, 4, 6, ... for {k}."""
    return " + ".join(
        f"{coefficient:.17e} * {term.format(k=2 * order)}"
        for order, coefficient in enumerate(coefficients, start=1)
    )


def utm_to_lat_lon(
    df: DataFrame,
    zone: int,
    south: bool,
    x_col: str = "easting",
    y_col: str = "northing",
) -> DataFrame:
    """Replace the UTM columns `x_col` and `y_col` with `latitude` and `longitude`.

    Both are null if either input is null, NaN or infinite.
    """
    if not 1 <= zone <= 60:
        raise ValueError(f"UTM zones run from 1 to 60, not {zone}")
    is_valid = is_finite(x_col) & is_finite(y_col)
    northing = col(y_col) - (SOUTHERN_FALSE_NORTHING if south else 0.0)
    easting = col(x_col) - FALSE_EASTING
    grid_df = df.withColumns(
        {
            "_xi": when(is_valid, northing / _METRES_PER_RADIAN),
            "_eta": when(is_valid, easting / _METRES_PER_RADIAN),
        }
    )
    sphere_df = grid_df.withColumns(
        {
            "_xi": expr(
                f"_xi - ({_series_sql(_TO_SPHERE, 'sin({k} * _xi) * cosh({k} * _eta)')})"
            ),
            "_eta": expr(
                f"_eta - ({_series_sql(_TO_SPHERE, 'cos({k} * _xi) * sinh({k} * _eta)')})"
            ),
        }
    )
    angles_df = sphere_df.withColumns(
        {
            "_chi": expr("atan2(sin(_xi), hypot(sinh(_eta), cos(_xi)))"),
            "_degrees_east": expr("degrees(atan2(sinh(_eta), cos(_xi)))")
            + (6 * zone - 183),
        }
    )
    return angles_df.withColumns(
        {
            "latitude": expr(
                f"degrees(_chi + {_series_sql(_TO_ELLIPSOID, 'sin({k} * _chi)')})"
            ),
            "longitude": expr("_degrees_east - 360 * rint(_degrees_east / 360)"),
        }
    ).drop(x_col, y_col, "_xi", "_eta", "_chi", "_degrees_east")
