"""Array literal expressions.

``lit`` makes one JVM call per list element. These helpers send a single JSON string instead, which
Spark parses once during plan optimisation.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def double_array_literal(values: Iterable[float]) -> Column:
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<string>")
