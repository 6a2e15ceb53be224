"""Ordinal encoding for the categorical columns of a roster.

Spark ML's ``StringIndexer`` collects all distinct values to the driver. Free-text columns have too
high a cardinality for that, so the codes are kept in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, explode, lit

from cohortwatch.functions.missing import column
from cohortwatch.names import ROSTER, STUDENT
from cohortwatch.operators.groups import lookup_join
from cohortwatch.operators.ordered import POSITION, with_positions
from cohortwatch.operators.small_tables import JoinSide, collect_rows
from cohortwatch.roster.columns import CATEGORY, columns_with_role

# Placeholder for missing values; nulls get the same code as this literal string.
MISSING_TEXT = "nan"

_ATTRIBUTE = "coded_attribute"
_VALUE = "coded_value"
_CODE = "assigned_code"


def _as_string(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(MISSING_TEXT))


def _build_code_table(roster: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each categorical column's distinct values in code-point order."""
    names = columns_with_role(roster, CATEGORY)
    value_map = create_map(
        *[expr for name in names for expr in (lit(name), _as_string(name))]
    )
    map_entry = explode(value_map.cast("map<string,string>")).alias(_ATTRIBUTE, _VALUE)
    unpivoted = roster.select(*group_cols, map_entry)
    ranked = with_positions(unpivoted.distinct(), [*group_cols, _ATTRIBUTE], [_VALUE])
    return ranked.select(
        *group_cols, _ATTRIBUTE, _VALUE, col(POSITION).cast("int").alias(_CODE)
    )


def _encode(
    roster: DataFrame,
    codes: JoinSide,
    group_cols: Sequence[str],
    unknown: dict[str, int],
) -> DataFrame:
    for name in columns_with_role(roster, CATEGORY):
        # Filter per column so one high-cardinality column does not prevent broadcasting the rest.
        lookup = (
            codes
            if codes.is_small
            else JoinSide(codes.table.filter(col(_ATTRIBUTE) == name))
        )
        keyed_df = roster.withColumns({_ATTRIBUTE: lit(name), _VALUE: _as_string(name)})
        roster = (
            lookup_join(
                keyed_df, lookup, [*group_cols, _ATTRIBUTE, _VALUE], col(STUDENT)
            )
            .withColumn(name, coalesce(_CODE, lit(unknown.get(name, 0))))
            .drop(_ATTRIBUTE, _VALUE, _CODE)
        )
    return roster


def code_within_rosters(rosters: DataFrame) -> DataFrame:
    """Encode each roster independently, so a value's code may differ between train and test."""
    return _encode(
        rosters, JoinSide(_build_code_table(rosters, [ROSTER])), [ROSTER], unknown={}
    )


class CategoryCodes:
    """Category codes fitted on one roster and applied consistently to any other."""

    def __init__(self, table: DataFrame):
        self._codes = JoinSide(table)
        self._known = dict(
            collect_rows(self.table.groupBy(_ATTRIBUTE).count(), "text attributes")
        )

    @classmethod
    def fit(cls, roster: DataFrame) -> CategoryCodes:
        return cls(_build_code_table(roster, []))

    @property
    def table(self) -> DataFrame:
        return self._codes.table

    def apply(self, roster: DataFrame) -> DataFrame:
        """Encode every categorical column; unseen values get the column's highest code plus one."""
        return _encode(roster, self._codes, [], unknown=self._known)
