"""Test that partition pruning and data skipping limit scans of large tables. All records are synthetic."""

from __future__ import annotations

import pytest

from nightcatch.cleaning.corrections import Corrections
from nightcatch.cleaning.layer import rebuild_silver, update_silver
from nightcatch.cleaning.silver import clean_form
from nightcatch.exports.deliver import VisitSelection, deliver_visits
from nightcatch.forms import COLLECTION, HOUSEHOLD, MOSQUITO, PERSON
from nightcatch.gold.publish import publish
from nightcatch.operators.frames import conform_to_schema
from nightcatch.sites import read_forms_for_sites
from nightcatch.sources.study import SITES_SCHEMA
from tests.support import (
    assert_same_rows,
    measure_bytes_read,
    make_df,
    local,
    records,
    make_rule,
    make_rules_df,
    get_stored_bytes,
    values,
)


@pytest.fixture(autouse=True)
def small_folders(configure):
    configure({"spark.nightcatch.folderRows": 500})


def generate_records(spark, form, count, **columns):
    column_exprs = {
        "uniqueid": "'id' || id",
        "starttime": "sha2(string(id), 512)",
        "file_name": "id DIV 20",
    } | columns
    return conform_to_schema(
        spark.range(count).selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        ),
        form.schema,
    )


def test_small_batch_with_new_rule_reads_under_a_tenth_of_bronze_and_matches_rebuild(
    spark, lake
):
    rules = [
        make_rule("record", MOSQUITO, {"mosq_barcode": "tube 5"}, uniqueid="id500")
    ]

    def measure_merge_bytes(batch_df):
        with lake.bronze.change() as bronze:
            bronze.append(MOSQUITO.name, batch_df)
        return measure_bytes_read(
            spark,
            lambda: update_silver(lake, make_rules_df(spark, *rules)).sizes(
                [MOSQUITO.name]
            ),
        )

    barcode_expr = "IF(id % 100 = 99, '', 'tube ' || (id DIV 2))"
    measure_merge_bytes(
        generate_records(
            spark,
            MOSQUITO,
            120_000,
            mosq_barcode=barcode_expr,
            uniqueid="IF(id % 70 = 69, NULL, 'id' || id)",
        )
    )
    bronze_bytes = get_stored_bytes(*lake.bronze.current().paths(MOSQUITO.name))
    assert (
        measure_merge_bytes(records(spark, MOSQUITO, {"uniqueid": "first merge"}))
        > bronze_bytes / 2
    )
    rekeyed_record = {"uniqueid": "id11", "mosq_barcode": "tube 9"}
    rules.append(make_rule("exclusion", MOSQUITO, uniqueid="id500"))
    assert (
        measure_merge_bytes(
            records(spark, MOSQUITO, rekeyed_record, {"mosq_barcode": ""})
        )
        < bronze_bytes / 10
    )

    merged_df = lake.silver.current().read(MOSQUITO.name)
    rebuilt_df = clean_form(
        lake.bronze.current().read(MOSQUITO.name),
        Corrections.of(MOSQUITO, make_rules_df(spark, *rules)),
    )
    assert values(
        merged_df.where("mosq_barcode IN ('tube 5', 'tube 9')"), "uniqueid"
    ) == ["id10", "id11"]
    assert_same_rows(*(df.selectExpr("xxhash64(*)") for df in (merged_df, rebuilt_df)))
    assert lake.silver.current().tables[MOSQUITO.name].size == merged_df.count()


def test_single_site_export_prunes_other_partitions(spark, lake):
    def generate_session_records(form, rows_per_session, **columns):
        session_expr = f"(id DIV {rows_per_session})"
        key_exprs = {
            "session_id": f"{session_expr} DIV 10 || '-' || {session_expr} % 10",
            "hhid": f"{session_expr} DIV 10",
        }
        site_date_exprs = {
            "mrccode": f"{session_expr} DIV 10",
            form.date_column: f"'2026-05-1' || {session_expr} % 10",
        }
        return generate_records(
            spark,
            form,
            8000 * rows_per_session,
            **key_exprs | site_date_exprs | columns,
        )

    with lake.bronze.change() as bronze:
        bronze.append(
            COLLECTION.name,
            generate_session_records(COLLECTION, 1, datasource="1", clocation="1"),
        )
        bronze.append(HOUSEHOLD.name, generate_session_records(HOUSEHOLD, 1))
        # A child record belongs to its session's site, regardless of its own mrccode.
        bronze.append(
            MOSQUITO.name, generate_session_records(MOSQUITO, 4, mrccode="'mistyped'")
        )
        bronze.append(PERSON.name, generate_session_records(PERSON, 3))
    silver = rebuild_silver(lake, make_rules_df(spark))
    site_df = make_df(spark, SITES_SCHEMA, ("12", "Twelve", True))
    form_dfs = read_forms_for_sites(silver, site_df)
    assert (
        "_cell"
        in form_dfs[MOSQUITO]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("PartitionFilters")[1][:40]
    )
    silver_bytes = get_stored_bytes(silver.folder)
    assert (
        measure_bytes_read(spark, lambda: [df.collect() for df in form_dfs.values()])
        < silver_bytes / 10
    )

    for form in form_dfs:
        stored_df = spark.read.parquet(*silver.paths(form.name))
        (site_partition,) = {
            f"_cell={cell}" for cell in values(stored_df.where("hhid = '12'"), "_cell")
        }
        for file in local(*silver.paths(form.name)).glob("*/*.parquet"):
            if file.parent.name != site_partition:
                file.write_text("corrupted on purpose, so that reading it would fail")
    delivery = deliver_visits(
        silver, site_df, VisitSelection(sites=["12"]), lake.deliveries, "one_site"
    )
    assert dict(values(delivery.contents, "export_name", "row_count")) == {
        "hlc_collection.csv": 3,
        "hlc_mosquito.csv": 12,
        "hbo_household.csv": 3,
        "hbo_person.csv": 9,
    }


def test_site_filter_on_published_form_skips_other_sites(spark, configure, lake):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with lake.gold.change() as gold:
        gold.replace(
            COLLECTION.name,
            generate_records(spark, COLLECTION, 40_000, mrccode="id % 400"),
        )
    stable = publish(lake)
    bytes_read = measure_bytes_read(
        spark, stable.read(COLLECTION.name).where("mrccode = '12'").collect
    )
    assert bytes_read < get_stored_bytes(stable.folder) / 3
