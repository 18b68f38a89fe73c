"""Tests that large batches are merged without copying bronze. The records are synthetic."""

from __future__ import annotations

from nightcatch.cleaning.corrections import Corrections
from nightcatch.cleaning.layer import update_silver
from nightcatch.cleaning.silver import clean_form
from nightcatch.forms import MOSQUITO
from tests.support import (
    assert_same_rows,
    generate_wide_records,
    make_rule,
    make_rules_df,
)


def test_incremental_merge_matches_full_rebuild_across_batch_sizes_and_rule_changes(
    spark, configure, lake
):
    configure({"spark.nightcatch.fewKeys": 20})
    rules = [
        make_rule("record", MOSQUITO, {"mosq_barcode": "tube 400"}, uniqueid="id1005")
    ]

    def merge_and_verify(row_count, day, **column_exprs):
        with lake.bronze.change() as bronze:
            bronze.append(
                MOSQUITO.name,
                generate_wide_records(
                    spark, MOSQUITO, row_count, file_name=str(day), **column_exprs
                ),
            )
        rules_df = make_rules_df(spark, *rules)
        silver = update_silver(lake, rules_df)
        expected = clean_form(
            bronze.read(MOSQUITO.name), Corrections.of(MOSQUITO, rules_df)
        ).toArrow()
        assert_same_rows(silver.read(MOSQUITO.name), expected)
        assert silver.tables[MOSQUITO.name].size == len(expected)
        return silver.paths(MOSQUITO.name)

    barcode_expr = "IF(id % 100 = 99, '', 'tube ' || (id DIV 2))"
    nullable_id_template = "IF(id % 70 = 69, NULL, 'id' || {})"
    (base_path,) = merge_and_verify(
        1000, 1, mosq_barcode=barcode_expr, uniqueid=nullable_id_template.format("id")
    )
    # Updated records change barcode: they supersede rows with the new barcode, and duplicates of the old one reappear.
    assert base_path in merge_and_verify(
        100,
        2,
        mosq_barcode=barcode_expr,
        uniqueid=nullable_id_template.format("(id * 7)"),
    )
    assert not lake.by_key.current().tables
    assert base_path in merge_and_verify(2, 3, mosq_barcode="'tube 300'")
    by_key_version = lake.by_key.current().number
    assert by_key_version
    assert base_path in merge_and_verify(
        50, 4, mosq_barcode="'tube ' || (id * 9)", uniqueid="'id' || (id + 980)"
    )
    assert lake.by_key.current().number == by_key_version
    rules.clear()
    merge_and_verify(1, 5, mosq_barcode="'tube 7'")
