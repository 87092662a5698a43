"""Job argument validation, run before any Spark work starts."""

import math
from numbers import Integral, Real

from pyspark.sql import Column

# Below this, the cell index of a large coordinate would not fit in 64 bits.
MIN_RADIUS = 1e-9


def require_radius(radius: float | Column) -> None:
    """Raise ``ValueError`` unless the radius is finite and at least ``MIN_RADIUS``. Callers must validate a ``Column``."""
    if isinstance(radius, Column):
        return
    if (
        isinstance(radius, bool)
        or not isinstance(radius, Real)
        or not MIN_RADIUS <= radius < math.inf
    ):
        raise ValueError(
            f"radius must be a finite number of at least {MIN_RADIUS}, got {radius!r}"
        )


def require_integer(name: str, value: int, at_least: int | None = None) -> None:
    """Raise ``ValueError`` if the value is not an integer or is below ``at_least``."""
    if isinstance(value, bool) or not isinstance(value, Integral):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if at_least is not None and value < at_least:
        raise ValueError(f"{name} must be at least {at_least}, got {value}")
