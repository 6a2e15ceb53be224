"""Benchmark decontamination: detect and remove training documents that overlap benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from cohortwatch.llm.corpus import DOC_ID, ROW, ROW_KEY, keyed_rows, store_with_size
from cohortwatch.llm.phrase_index import ITEM_ID, PositionalIndex
from cohortwatch.operators.groups import join_on_keys


def contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (matched word count) and ``items`` per indexed row.

    ``items`` lists the distinct ids of matching benchmark items as sorted strings. Null and empty
    texts on either side have no words and never match. Items with a null id count towards ``n_hit``
    but are not listed. Duplicate documents each produce a row; duplicate items count once.
    """
    matches = index.search(benchmark, window, slop).distinct()
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(col("end") - greatest("start", previous_max_end), lit(0))
    match_stats = (
        matches.withColumn("new_words", new_words)
        .groupBy(*ROW_KEY)
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set(ITEM_ID)).alias("items"),
        )
    )
    return join_on_keys(index.documents, match_stats, ROW_KEY, "left").select(
        DOC_ID,
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all input columns."""
    matches = PositionalIndex.build(documents).search(benchmark, window, slop)
    contaminated_keys = store_with_size(matches.select(*ROW_KEY).distinct())
    clean_df = join_on_keys(
        keyed_rows(documents), contaminated_keys.rows, ROW_KEY, "left_anti"
    )
    return clean_df.select(f"{ROW}.*")
