"""Test that reading selected sites does not shuffle the child records of other sites. All records are synthetic."""

from __future__ import annotations

import pytest

from nightcatch.forms import COLLECTION, HOUSEHOLD, MOSQUITO, PERSON
from nightcatch.sites import SITE_CLUSTERING_KEYS, read_forms_for_sites
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    make_df,
    generate_wide_records,
)


@pytest.mark.parametrize(
    ("parent", "child"),
    [(COLLECTION, MOSQUITO), (HOUSEHOLD, PERSON)],
    ids=lambda form: form.name,
)
def test_child_records_of_other_sites_are_not_shuffled(
    spark, lake, whole_and_sifted, parent, child
):
    form_dfs = {
        parent: generate_wide_records(
            spark, parent, 1000, mrccode="id % 50", session_id="nullif(id, 0)"
        ),
        child: generate_wide_records(
            spark, child, 4000, session_id="nullif(id DIV 4, 0)"
        ),
    }
    with lake.silver.change() as silver:
        for form, df in form_dfs.items():
            silver.replace(form.name, df, SITE_CLUSTERING_KEYS[form])
    sites_df = make_df(spark, "mrccode string", ("0",))
    baseline_df, prefiltered_df = whole_and_sifted(
        lambda: read_forms_for_sites(silver, sites_df)[child]
    )
    assert (
        measure_shuffle_bytes(prefiltered_df) < measure_shuffle_bytes(baseline_df) / 10
    )
    assert prefiltered_df.count() == 76
    assert_same_rows(prefiltered_df, baseline_df)
