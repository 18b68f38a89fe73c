"""Export steps that transform the mosquito exports of a first-nights delivery into a partner-specific layout.

A step is any function ``step(mosquitoes, collections)`` that can be passed to ``DataFrame.transform``. It receives the
selected, recoded rows for all methods at once, including ``label``, ``datasource`` and the internal columns. Its output
is partitioned into exports by ``label``, after ``datasource`` and the internal columns are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.analysis.species import SPECIES_CODES, SPECIES_CODE_SQL
from nightcatch.exports.first_nights import (
    drop_internal_columns,
    zero_fill_missing_hours,
)

ExportStep = Callable[[DataFrame, DataFrame], DataFrame]


def make_zero_fill_step(
    hours: Sequence[int], hours_by_label: Mapping[str, Sequence[int]] | None = None
) -> ExportStep:
    """Return a step that appends a zero-filled row for each expected hour in which a session has no catch."""

    def zero_fill(mosquitoes: DataFrame, collections: DataFrame) -> DataFrame:
        return zero_fill_missing_hours(
            collections, drop_internal_columns(mosquitoes), hours, hours_by_label
        )

    return zero_fill


def tally_species(mosquitoes: DataFrame, collections: DataFrame) -> DataFrame:
    """Count total ``mosquitoes`` and each species per method and session, including sessions with no catch."""
    session_key = ["label", "session_id"]
    species_df = mosquitoes.selectExpr(*session_key, f"{SPECIES_CODE_SQL} AS species")
    species_counts = (
        F.expr(f"count_if(species = {code}) AS species_{code or 'other'}")
        for code in (*SPECIES_CODES[1:], 0)
    )
    return (
        collections.where("session_id IS NOT NULL")
        .select(*session_key)
        .unionByName(species_df, allowMissingColumns=True)
        .groupBy(*session_key)
        .agg(F.count("species").alias("mosquitoes"), *species_counts)
    )
