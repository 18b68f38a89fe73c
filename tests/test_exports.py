"""Tests for export deliveries, read back without Spark. Synthetic strings cover CSV quoting and escaping edge cases."""

from __future__ import annotations

from datetime import date

import pytest

from nightcatch.exports.deliver import VisitSelection, deliver_visits
from nightcatch.exports.first_nights import get_export_columns
from nightcatch.exports.queries import export_partner_tallies
from nightcatch.exports.steps import make_zero_fill_step
from nightcatch.forms import COLLECTION, HOUSEHOLD, MOSQUITO, PERSON
from nightcatch.sources.deliveries import (
    get_current_delivery,
    publish_delivery,
    sanitize_folder_name,
    escape_formulas,
)
from nightcatch.sources.layers import Layer
from nightcatch.sources.study import SITES_SCHEMA
from tests.support import (
    assert_same_rows,
    read_csv_records,
    get_delivery_path,
    make_df,
    local,
    records,
    values,
    write_study,
)

EDGE_CASE_STRINGS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "\r",
    "#1",
    " ",
    "Côte\N{LINE SEPARATOR}",
]


def test_rerun_replaces_delivery_and_failed_run_publishes_nothing(spark, tmp_path):
    for row_count in (3, 2):
        with publish_delivery(spark, str(tmp_path), "numbers") as delivery:
            delivery.write("ids.csv", spark.range(row_count))
    with pytest.raises(RuntimeError), publish_delivery(
        spark, str(tmp_path), "numbers"
    ) as failed_delivery:
        failed_delivery.write("ids.csv", spark.range(9))
        raise RuntimeError
    assert values(
        get_current_delivery(spark, str(tmp_path), "numbers").read("ids.csv"), "id"
    ) == ["0", "1"]
    assert not local(failed_delivery.folder).exists()
    (superseded_folder,) = Layer(spark, str(tmp_path / "numbers")).superseded_folders()
    assert len(read_csv_records(local(superseded_folder))) == 3
    assert get_current_delivery(spark, str(tmp_path), "other") is None


def test_spreadsheet_export_writes_bom_and_escapes_formulas(spark, tmp_path):
    formulas = ["=1", "+1", "-9", "@a", "\tx", "\rx"]
    safe_strings = [" =x", "'=x", "a=b"]
    df = make_df(
        spark, "note string, n int", *((text, -1) for text in formulas + safe_strings)
    )
    with publish_delivery(spark, str(tmp_path), "notes") as delivery:
        delivery.write("notes.csv", df, for_spreadsheets=True)
    assert all(
        part.read_bytes().startswith(b"\xef\xbb\xbfnote,n\n")
        for part in local(delivery.folder).rglob("part-*")
    )
    written_rows = [
        tuple(row.values()) for row in read_csv_records(local(delivery.folder))
    ]
    assert_same_rows(
        written_rows,
        [
            (text, "-1")
            for text in [f"'{formula}" for formula in formulas] + safe_strings
        ],
    )
    assert_same_rows(escape_formulas(escape_formulas(df)), escape_formulas(df))


def test_sanitized_folder_names_are_short_ascii_and_unique(spark):
    raw_names = ["C1", None, "", "..", "a/b", "a_b", "a b", "é" * 500, "é" * 501]
    names = values(
        make_df(spark, "t string", *((raw_name,) for raw_name in raw_names)).select(
            sanitize_folder_name("t").alias("n")
        ),
        "n",
    )
    assert len(set(names)) == len(raw_names) and "C1" in names
    assert all(
        name.isascii() and 0 < len(name) < 100 and "/" not in name for name in names
    )


def test_exports_first_nights_by_method_with_zero_fill(spark, tmp_path):
    def make_collection(hhid, day, datasource="1", site="1"):
        session_fields = {
            "session_id": f"{hhid}-{day}-{datasource}",
            "dateofcollection": f"2026-05-0{day}",
        }
        return session_fields | {
            "hhid": hhid,
            "datasource": datasource,
            "mrccode": site,
            "clocation": "1",
            "rain": "1.9",
        }

    collections = [
        *(make_collection("a", day) for day in (1, 2, 3)),
        make_collection("b", 1),
        make_collection("a", 9, "2"),
    ]
    silver = {
        COLLECTION: records(
            spark,
            COLLECTION,
            *collections,
            make_collection(None, 1, "7"),
            make_collection("c", 1, site="2"),
        ),
        MOSQUITO: records(
            spark,
            MOSQUITO,
            *(
                {"session_id": session_id, "chour": "3", "mosqnum": "1"}
                for session_id in ("a-1-1", "a-3-1")
            ),
        ),
        HOUSEHOLD: records(spark, HOUSEHOLD),
        PERSON: records(spark, PERSON, {"session_id": "lost"}),
    }
    selection = VisitSelection(nights=2, sites=["1"])
    step = make_zero_fill_step([3, 4], {"aspirations": [15]})
    sites_df = make_df(spark, SITES_SCHEMA, ("1", "One", True))
    contents = deliver_visits(
        silver, sites_df, selection, str(tmp_path), "visits", step
    ).contents
    assert dict(values(contents, "export_name", "row_count")) == {
        **{
            "hlc_collection.csv": 3,
            "aspirations_collection.csv": 1,
            "ds7_collection.csv": 0,
        },
        **{"hlc_mosquito.csv": 6, "aspirations_mosquito.csv": 1, "ds7_mosquito.csv": 0},
    }
    folder = get_delivery_path(spark, tmp_path, "visits")
    hlc_rows = read_csv_records(folder / "mosquito/export=hlc_mosquito.csv")
    assert [
        (row["session_id"], row["chour"], row["mosqnum"], row["aspirations_method"])
        for row in hlc_rows[:2]
    ] == [
        ("a-1-1", "3", "1", "-9"),
        ("a-1-1", "4", "0", "0"),
    ]
    (aspiration_row,) = read_csv_records(
        folder / "collection/export=aspirations_collection.csv"
    )
    assert (
        aspiration_row["clocation"],
        aspiration_row["rain"],
        aspiration_row["windforce"],
    ) == ("-9", "1", "-6")
    (header_only_file,) = (folder / "collection/export=ds7_collection.csv").glob(
        "part-*"
    )
    assert (
        header_only_file.read_text() == ",".join(get_export_columns(COLLECTION)) + "\n"
    )
    assert [
        (row["hhid"], row["nights"])
        for row in read_csv_records(folder / "partial_households.csv")
    ] == [("b", "2026-05-01")]


def test_custom_step_receives_internal_columns_and_invalid_step_publishes_nothing(
    spark, tmp_path
):
    base_row = {
        "hhid": "h",
        "dateofcollection": "2026-05-01",
        "clocation": "1",
        "swver": "2.1",
    }
    silver = {form: records(spark, form) for form in (HOUSEHOLD, PERSON)} | {
        COLLECTION: records(
            spark,
            COLLECTION,
            *(base_row | {"session_id": code, "datasource": code} for code in "12"),
        ),
        MOSQUITO: records(
            spark,
            MOSQUITO,
            *(
                base_row | {"session_id": code, "mosq_barcode_num": "7"}
                for code in "123"
            ),
        ),
    }

    def run_delivery(step):
        return deliver_visits(
            silver,
            make_df(spark, SITES_SCHEMA),
            VisitSelection(),
            str(tmp_path),
            "own",
            step,
        )

    def select_tube_columns(mosquitoes, collections):
        app_versions_df = collections.selectExpr("session_id", "swver AS app")
        select_exprs = (
            "label",
            "datasource",
            "lastmod",
            "datasource AS method",
            "clocation",
            "mosq_barcode_num AS tube",
            "app",
        )
        return mosquitoes.join(app_versions_df, "session_id").selectExpr(*select_exprs)

    with pytest.raises(ValueError, match="column label"):
        run_delivery(lambda mosquitoes, _: mosquitoes.drop("label"))
    assert get_current_delivery(spark, str(tmp_path), "own") is None
    run_delivery(select_tube_columns)
    folder = get_delivery_path(spark, tmp_path, "own")
    assert read_csv_records(folder / "mosquito") == [
        {"method": "2", "clocation": "-9", "tube": "7", "app": "2.1"},
        {"method": "1", "clocation": "1", "tube": "7", "app": "2.1"},
    ]
    assert [list(row) for row in read_csv_records(folder / "collection")] == [
        get_export_columns(COLLECTION)
    ] * 2


def test_partner_tallies_preserve_session_ids_and_avoid_join_fanout(spark, tmp_path):
    session_ids = [
        *EDGE_CASE_STRINGS,
        "",
        '""',
        "null",
        "a\0b",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
    ]
    base_row = {"hhid": "h", "dateofcollection": "2026-05-01", "datasource": "1"}
    collections = [
        base_row | {"session_id": session_id, "clocation": location}
        for session_id in [*session_ids, None]
        for location in "12"
    ]
    mosquitoes = [
        {"session_id": "", "grossspecies": species}
        for species in ("2", " 2.0", "9", "2.5", "10", None)
    ]
    folder = write_study(
        tmp_path, ento_collection=collections, ento_mosquito=mosquitoes
    )
    assert_same_rows(
        export_partner_tallies(spark, folder),
        [
            (
                "hlc",
                session_id,
                *([0] * 11 if session_id else [6, 0, 2, 0, 0, 0, 0, 0, 0, 1, 3]),
            )
            for session_id in session_ids
        ],
    )
