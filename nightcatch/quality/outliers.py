"""Detect unusually high catch counts per household and location, using Tukey's rule on exact quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcatch.forms import CATCH_COLUMNS, LOCATION_NAMES
from nightcatch.functions.text import map_code_to_label, sql_literal, number
from nightcatch.operators.lookups import lookup_join
from nightcatch.operators.quantiles import histogram_with_quantiles
from nightcatch.sites import with_site_name
from nightcatch.sources.deliveries import Delivery
from nightcatch.sources.workspace import materialize

# A catch is an outlier if it exceeds Q3 + IQR_MULTIPLIER * IQR and its group has at least MIN_CATCHES catches.
IQR_MULTIPLIER = 1.5
MIN_CATCHES = 10

# Maximum number of example counts reported per issue, largest first.
MAX_EXAMPLES = 5

# Unpivots a collection into one row per catch column: the column name (``field``) and its raw value (``typed``).
UNPIVOT_CATCHES_SQL = f"explode(map({', '.join(f'{sql_literal(column)}, {column}' for column in CATCH_COLUMNS)})) AS (field, typed)"

# Grouping keys for computing quartiles and for reporting issues, respectively.
PEER_GROUP_KEY = ("mrccode", "hhid", "clocation", "location", "field")
_ISSUE_KEY = ("mrccode", "field", "location")


def unpivot_catches(collections_df: DataFrame) -> DataFrame:
    """Unpivot collections with a site, household and ``location`` to one row per ``field``, with its count in ``caught``."""
    return (
        collections_df.withColumn(
            "location", map_code_to_label("clocation", LOCATION_NAMES)
        )
        .where("mrccode IS NOT NULL AND hhid IS NOT NULL AND location IS NOT NULL")
        .selectExpr("*", UNPIVOT_CATCHES_SQL)
        .withColumn("caught", number("typed"))
    )


def find_outlier_counts(catches_df: DataFrame) -> DataFrame:
    """Return each ``caught`` value above the ``upper_fence`` of its ``PEER_GROUP_KEY`` group, with its ``frequency``."""
    return (
        histogram_with_quantiles(
            catches_df, PEER_GROUP_KEY, "caught", {"q1": 0.25, "q3": 0.75}
        )
        .withColumn("upper_fence", F.expr(f"q3 + {IQR_MULTIPLIER}D * (q3 - q1)"))
        .where(f"group_size >= {MIN_CATCHES} AND q3 > q1 AND caught > upper_fence")
        .select(*PEER_GROUP_KEY, "caught", "frequency", "upper_fence")
    )


def outlier_records(collections_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return one row per outlying collection and field, with its upper fence and, for examples, its ``example_rank``."""
    record_cols = ["session_id", "hhid", "dateofcollection", "uniqueid"]
    catches_df = unpivot_catches(
        materialize(
            collections_df.select("mrccode", "clocation", *record_cols, *CATCH_COLUMNS)
        )
    )
    outliers_df = materialize(find_outlier_counts(catches_df))
    rank_by_count = F.row_number().over(
        Window.partitionBy(*_ISSUE_KEY).orderBy(F.desc("caught"))
    )
    ranked_df = (
        outliers_df.select(*_ISSUE_KEY, "caught")
        .distinct()
        .withColumn("example_rank", rank_by_count)
    )
    with_rank_df = lookup_join(
        outliers_df,
        ranked_df.where(f"example_rank <= {MAX_EXAMPLES}"),
        [*_ISSUE_KEY, "caught"],
    )
    return lookup_join(
        catches_df,
        with_site_name(with_rank_df, sites_df),
        [*PEER_GROUP_KEY, "caught"],
        "inner",
    ).selectExpr(
        "mrccode",
        "site",
        "field",
        "location",
        *record_cols,
        "caught AS observed",
        "upper_fence",
        "example_rank",
    )


def outlier_messages(records_df: DataFrame) -> DataFrame:
    """Build one ``message`` per issue in :func:`outlier_records`, listing its examples as integers in descending order."""
    examples_sql = "sort_array(collect_set(observed) FILTER (WHERE example_rank IS NOT NULL), false)"
    formatted_examples_sql = f"array_join(transform({examples_sql}, n -> format_string('%.0f', n - n % 1)), ', ')"
    message_template = sql_literal(
        "%d %s catch(es) have a %s far above the household's usual. Largest: %s."
    )
    return records_df.groupBy("mrccode", "site", "field", "location").agg(
        F.count("*").alias("record_count"),
        F.expr(
            f"format_string({message_template}, count(*), location, field, {formatted_examples_sql}) AS message"
        ),
    )


def write_outliers(
    delivery: Delivery, collections_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Write the outlier messages and underlying records, largest first within each issue, and return the records."""
    records_df = materialize(outlier_records(collections_df, sites_df))
    delivery.write(
        "messages.csv",
        outlier_messages(records_df),
        order_by=_ISSUE_KEY,
        for_spreadsheets=True,
    )
    delivery.write(
        "records.csv",
        records_df,
        order_by=[*_ISSUE_KEY, F.desc("observed")],
        for_spreadsheets=True,
    )
    return records_df
