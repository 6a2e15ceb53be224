"""Column expressions for the probabilities of the three risk classes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, greatest, try_divide, when

from cohortwatch.names import PROBABILITIES, RISK_CLASSES

# Mathematically equal averages may differ by this much after floating-point summation.
TIE_TOLERANCE = 1e-12

Probabilities = Sequence[Column]


def probability_columns() -> list[Column]:
    return [col(name) for name in PROBABILITIES]


def mean_probabilities() -> list[Column]:
    return [avg(name) for name in PROBABILITIES]


def from_array(probabilities: Column) -> list[Column]:
    return [probabilities[risk] for risk in RISK_CLASSES]


def alias_probabilities(probabilities: Probabilities) -> list[Column]:
    """Alias the probabilities as ``p_low``, ``p_medium`` and ``p_high``."""
    return [
        value.alias(name)
        for value, name in zip(probabilities, PROBABILITIES, strict=True)
    ]


def confidence(probabilities: Probabilities) -> Column:
    return greatest(*probabilities)


def argmax_class(
    probabilities: Probabilities, tolerance: float = TIE_TOLERANCE
) -> Column:
    """Return the class with the highest probability, breaking ties by lowest class."""
    low, medium, _ = probabilities
    threshold = confidence(probabilities) - tolerance
    return when(low >= threshold, 0).when(medium >= threshold, 1).otherwise(2)


def blend_probabilities(*components: tuple[float, Probabilities]) -> list[Column]:
    """Return the per-class weighted sum of (weight, probabilities) pairs."""
    return [
        reduce(
            add, [weight * probabilities[risk] for weight, probabilities in components]
        )
        for risk in RISK_CLASSES
    ]


def rescale_probabilities(
    probabilities: Probabilities,
    medium_factor: Column | float,
    high_factor: Column | float,
) -> list[Column]:
    """Scale the medium-risk and high-risk probabilities, then renormalise to sum to 1."""
    scaled = [
        probabilities[0],
        probabilities[1] * medium_factor,
        probabilities[2] * high_factor,
    ]
    total = reduce(add, scaled)
    return [try_divide(value, total) for value in scaled]
