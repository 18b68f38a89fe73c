"""Catch-size baselines for households with too few visits to be compared against their own history."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import INDOOR, LANDING_CATCH, OUTDOOR
from nightcatch.functions.text import day, integer, sql_literal
from nightcatch.operators.lookups import lookup_join
from nightcatch.operators.quantiles import histogram_with_quantiles
from nightcatch.protocol import Protocol
from nightcatch.quality.outliers import UNPIVOT_CATCHES_SQL, IQR_MULTIPLIER, MIN_CATCHES
from nightcatch.sites import filter_to_sites
from nightcatch.sources.workspace import materialize

# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000

# Columns that each contribute a multiplicative factor to the expected-catch model.
MODEL_TERMS = ("mrccode", "month", "clocation")

# The fit converges when the expected and observed totals of every month and location agree within these tolerances.
RELATIVE_TOLERANCE = 0.002
ABSOLUTE_TOLERANCE = 0.1
MAX_ITERATIONS = 1_000

# Catches more than this many standard deviations above the expected value are flagged for review.
ANOMALY_THRESHOLD = 4

# Ratio of the standard deviation to the median absolute deviation (MAD) of a normal distribution.
MAD_SCALE_FACTOR = 1.4826

# Catches above roughly this multiple of the site median are treated as data entry errors.
EXTREME_OUTLIER_FACTOR = 50

_HAS_KNOWN_LOCATION = f"clocation IN ('{OUTDOOR}', '{INDOOR}')"


def compute_outlier_fences(collections: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the upper outlier fence for each catch field, per site and location."""
    quartiles = F.percentile_approx("caught", [0.25, 0.75], SKETCH_ACCURACY)
    return (
        collections.where(f"mrccode IS NOT NULL AND {_HAS_KNOWN_LOCATION}")
        .selectExpr("*", UNPIVOT_CATCHES_SQL)
        .withColumn("caught", integer("typed"))
        .groupBy("mrccode", "clocation", "field")
        .agg(
            F.count("caught").alias("value_count"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .where(f"value_count >= {MIN_CATCHES}")
        .withColumn(
            "upper_fence", F.expr(f"q3 + {IQR_MULTIPLIER}D * (double(q3) - q1)")
        )
    )


def get_valid_landing_catches(
    collections: DataFrame, sites: DataFrame, protocol: Protocol
) -> DataFrame:
    """Return the landing catches that are valid for model fitting, with ``month`` and ``females`` columns."""
    catches = collections.where(
        f"datasource = '{LANDING_CATCH}' AND {_HAS_KNOWN_LOCATION}"
    ).withColumns(
        {
            "day": day("dateofcollection"),
            "month": F.expr("left(dateofcollection, 7)"),
            "females": integer("numfanoph"),
        }
    )
    in_study_period = (
        f"day >= DATE '{protocol.study_start}' AND day <= DATE '{protocol.as_of}'"
    )
    valid_catches = catches.where(f"females >= 0 AND {in_study_period}")
    return filter_to_sites(
        valid_catches.select(*MODEL_TERMS, "session_id", "hhid", "day", "females"),
        sites,
    )


def catch_totals(catches: DataFrame) -> DataFrame:
    """Aggregate ``records`` and ``observed`` females per site, month and location: the fit's sufficient statistics."""
    return catches.groupBy(*MODEL_TERMS).agg(
        F.count("*").alias("records"), F.sum("females").alias("observed")
    )


def fit_factors(totals: DataFrame) -> DataFrame:
    """Fit the Poisson maximum-likelihood ``factor`` for each ``term`` and ``level`` by iterative proportional fitting.

    Given the month and location factors, a site's factor depends only on its own totals. Each iteration therefore
    scans the sites once and reduces them to a small month-by-location table, which is scaled to its observed margins.

    Raises:
        ArithmeticError: If the fit does not converge.
    """
    cells = F.collect_list(F.struct("month", "clocation", "records", "observed"))
    sites = materialize(
        totals.groupBy("mrccode").agg(
            F.sum("observed").alias("site_total"), cells.alias("cells")
        )
    )
    month_factors = location_factors = pd.Series(dtype=float)
    for _ in range(MAX_ITERATIONS):
        fitted_sites = sites.withColumn(
            "factor", _site_factor_expr(month_factors, location_factors)
        )
        exposure, observed = _aggregate_by_month_and_location(fitted_sites)
        month_factors = month_factors.reindex(exposure.index, fill_value=1)
        location_factors = location_factors.reindex(exposure.columns, fill_value=1)
        if _margins_converged(
            exposure * np.outer(month_factors, location_factors), observed
        ):
            return _build_factor_table(
                fitted_sites, {"month": month_factors, "clocation": location_factors}
            )
        month_factors = (observed.sum(axis=1) / (exposure @ location_factors)).fillna(0)
        location_factors = (observed.sum(axis=0) / (month_factors @ exposure)).fillna(0)
    raise ArithmeticError(f"The catch model did not settle in {MAX_ITERATIONS} passes.")


def with_expected_catch(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``usual_catch``, the expected females per collection. It is null for a site or month not seen in the fit."""
    for term in MODEL_TERMS:
        term_factors = factors.where(f"term = '{term}'").selectExpr(
            f"level AS {term}", f"factor AS {term}_factor"
        )
        df = lookup_join(df, term_factors, [term])
    factor_cols = [f"{term}_factor" for term in MODEL_TERMS]
    return df.selectExpr(
        f"* EXCEPT ({', '.join(factor_cols)})",
        f"{' * '.join(factor_cols)} AS usual_catch",
    )


def drop_extreme_outliers(catches: DataFrame) -> DataFrame:
    """Drop catches so far above their site median that a single one would distort the baseline."""
    histogram = histogram_with_quantiles(
        catches, ["mrccode"], "females", {"median": 0.5}
    )
    inliers = histogram.where(f"females <= {EXTREME_OUTLIER_FACTOR} * (median + 1)")
    return lookup_join(
        catches,
        inliers.select("mrccode", "females"),
        ["mrccode", "females"],
        "left_semi",
    )


def find_anomalous_catches(catches: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the catches that are far above the expected value for their site, month and location.

    Residuals use a square-root transform to stabilize the variance of the counts. Mosquitoes swarm, so the counts are
    overdispersed relative to a Poisson distribution. ``excess`` is therefore measured in standard deviations estimated
    from the study-wide median absolute residual, which is robust to outliers.
    """
    residual = F.expr("2 * (sqrt(females) - sqrt(usual_catch))")
    scored = materialize(
        with_expected_catch(catches, factors).withColumn("residual", residual)
    )
    abs_residuals = scored.selectExpr("round(abs(residual), 2) AS distance")
    histogram = histogram_with_quantiles(abs_residuals, [], "distance", {"median": 0.5})
    robust_stddev = histogram.selectExpr(
        f"greatest(1, {MAD_SCALE_FACTOR} * max(median))"
    ).scalar()
    return (
        scored.withColumn("excess", F.col("residual") / robust_stddev)
        .where(f"excess > {ANOMALY_THRESHOLD}")
        .select(
            "mrccode",
            "site",
            "session_id",
            "hhid",
            "day",
            "clocation",
            "females",
            "usual_catch",
            "excess",
        )
    )


def _site_factor_expr(month_factors: pd.Series, location_factors: pd.Series) -> Column:
    def lookup_sql(factors: pd.Series, column: str) -> str:
        entries = ", ".join(
            f"{sql_literal(level)}, {float(value)!r}D"
            for level, value in factors.items()
        )
        return f"map({entries})[cell.{column}]" if entries else "1"

    weight = f"cell.records * {lookup_sql(month_factors, 'month')} * {lookup_sql(location_factors, 'clocation')}"
    return F.expr(
        f"coalesce(try_divide(site_total, aggregate(cells, 0D, (total, cell) -> total + {weight})), 0)"
    )


def _aggregate_by_month_and_location(
    fitted_sites: DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return month-by-location tables of records weighted by site factor and of observed females, over all sites."""
    totals = (
        fitted_sites.selectExpr("factor", "inline(cells)")
        .groupBy("month", "clocation")
        .agg(
            F.expr("sum(records * factor) AS exposure"),
            F.expr("sum(observed) AS observed"),
        )
        .toArrow()
        .to_pandas()
        .set_index(["month", "clocation"])
    )
    return totals["exposure"].unstack(fill_value=0), totals["observed"].unstack(
        fill_value=0
    )


def _margins_converged(expected: pd.DataFrame, observed: pd.DataFrame) -> bool:
    return all(
        np.allclose(
            expected.sum(axis),
            observed.sum(axis),
            RELATIVE_TOLERANCE,
            ABSOLUTE_TOLERANCE,
        )
        for axis in (0, 1)
    )


def _build_factor_table(
    fitted_sites: DataFrame, factors_by_term: dict[str, pd.Series]
) -> DataFrame:
    rows = [
        {"term": term, "level": level, "factor": factor}
        for term, factors in factors_by_term.items()
        for level, factor in factors.items()
    ]
    schema = pa.schema(
        {"term": pa.string(), "level": pa.string(), "factor": pa.float64()}
    )
    site_factors = fitted_sites.selectExpr(
        "'mrccode' AS term", "mrccode AS level", "factor"
    )
    return site_factors.unionByName(
        fitted_sites.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
    )
