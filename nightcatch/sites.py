"""Joins with the enrolled sites table, and site-filtered reads. Site codes are compared as exact strings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightcatch.forms import COLLECTION, HOUSEHOLD, MOSQUITO, PERSON, Form
from nightcatch.operators.lookups import lookup_join, semi_join
from nightcatch.operators.sieve import BloomFilter, should_use_bloom_filter
from nightcatch.sources.layers import Version

# Clustering keys that co-locate a site's rows. Child records belong to their session's site regardless of their own
# site code, so they are clustered by the household ID prefix of the session ID.
_SESSION_HOUSEHOLD_ID_SQL = "substring_index(session_id, '-', 1)"
SITE_CLUSTERING_KEYS = {
    COLLECTION: "mrccode",
    HOUSEHOLD: "mrccode",
    MOSQUITO: _SESSION_HOUSEHOLD_ID_SQL,
    PERSON: _SESSION_HOUSEHOLD_ID_SQL,
}


def with_site_name(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add a ``site`` column with the name for each row's ``mrccode``, or '' if the site is not enrolled."""
    return lookup_join(df, sites_df.select("mrccode", "site"), ["mrccode"]).fillna(
        "", ["site"]
    )


def filter_to_sites(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``mrccode`` is in ``sites_df``, and add the site name as ``site``."""
    return lookup_join(df, sites_df.select("mrccode", "site"), ["mrccode"], "inner")


def read_forms_for_sites(silver: Version, sites_df: DataFrame) -> dict[Form, DataFrame]:
    """Read the collections and household nights whose ``mrccode`` is in ``sites_df``, and their sessions' child records.

    If the layer is clustered by site, only the partitions that may contain these records are read. Those partitions also
    hold other sites, and a long site list prunes nothing, so large child tables are Bloom-filtered before the join.
    """
    dfs_by_form = {}
    for parent, child in ((COLLECTION, MOSQUITO), (HOUSEHOLD, PERSON)):
        dfs_by_form[parent] = semi_join(
            silver.read(parent.name, parent.schema, near=sites_df),
            sites_df,
            ["mrccode"],
        )
        children_df = silver.read(child.name, child.schema, near=dfs_by_form[parent])
        if should_use_bloom_filter(children_df):
            children_df = BloomFilter.of_computed(
                dfs_by_form[parent], ["session_id"]
            ).catch(children_df, ["session_id"])
        dfs_by_form[child] = semi_join(children_df, dfs_by_form[parent], ["session_id"])
    return dfs_by_form
