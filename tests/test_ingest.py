"""From the drop folder to bronze. The archives are made up, and some are corrupted on purpose."""

from __future__ import annotations

import zipfile

import pytest

from nightcatch.forms import ASSAY, FORMS_BY_NAME, MOSQUITO
from nightcatch.ingest import queries
from nightcatch.ingest.bronze import MANIFEST_TABLE, append_to_bronze, rebuild_bronze
from nightcatch.sources.archives import IS_ARCHIVE_ROW, RECORDS_PER_ROW, unpack_archives
from nightcatch.sources.files import UploadFolder
from tests import brute_force
from tests.support import (
    make_archive,
    make_archive_name,
    assert_same_rows,
    write_files,
    make_df,
    local,
    make_sqlite_bytes,
    values,
    write_study,
    make_zip,
)

SINGLE_MOSQUITO_ARCHIVE = make_archive(ento_mosquito=[{"uniqueid": "m"}])


def make_upload_folder(tmp_path, files) -> UploadFolder:
    return UploadFolder(
        write_files(tmp_path / "drop", files), "nowhere", "Nowhere Hills"
    )


def list_file_names(folder: str) -> list[str]:
    return sorted(file.name for file in local(folder).rglob("*") if file.is_file())


def test_unpack_casts_values_to_string_and_fills_missing_columns_with_null(spark):
    raw_values = ["", " a\0b", None, 5, 5.0, 0.1, 1e21, 1e-7, b"\xffx"]
    content = make_archive(
        pheno_assay=[{"NUMKD": 1, "numdead": value} for value in raw_values]
    )
    unpacked_df = unpack_archives(
        make_df(spark, "content binary", (content,)), {ASSAY.name: ["numdead", "numkd"]}
    )
    expected_strings = [
        "",
        " a\0b",
        None,
        "5",
        "5",
        "0.1",
        "1" + "0" * 21,
        "0.0000001",
        "\N{REPLACEMENT CHARACTER}x",
    ]
    assert unpacked_df.where("records IS NOT NULL").first().records == [
        [text, None] for text in expected_strings
    ]


def test_unpack_reads_all_records_across_multiple_chunks(spark):
    record_count = 2 * RECORDS_PER_ROW + 1
    content = make_archive(
        ento_mosquito=[{"mosqnum": number} for number in range(record_count)]
    )
    unpacked_df = unpack_archives(
        make_df(spark, "content binary", (content,)), {MOSQUITO.name: ["mosqnum"]}
    )
    assert values(
        unpacked_df.selectExpr("explode(records) AS r").selectExpr("int(r[0]) AS n"),
        "n",
    ) == list(range(record_count))


@pytest.mark.parametrize("wanted", [{}, {MOSQUITO.name: ["uniqueid"]}])
def test_archive_validation_is_independent_of_requested_tables(spark, wanted):
    db_bytes = make_sqlite_bytes(ento_mosquito=[{"uniqueid": "m" * 100}] * 500)
    files = {
        "nested": make_zip(
            {"a.log": b"", "../../up/forms.sqlite": db_bytes, "later.sqlite": b"junk"}
        ),
        "write-ahead": make_zip(
            {"forms.sqlite": db_bytes[:18] + b"\2\2" + db_bytes[20:]}
        ),
        "empty": b"",
        "cut": SINGLE_MOSQUITO_ARCHIVE[:-30],
        "no database": make_zip({"a.log": b""}),
        "empty member": make_zip({"forms.sqlite": b""}),
        "junk first": make_zip({"first.sqlite": b"junk", "forms.sqlite": db_bytes}),
        "damaged page": make_zip({"forms.sqlite": db_bytes[:-4096] + b"\xff" * 4096}),
        "garbled column": make_zip(
            {"forms.sqlite": db_bytes.replace(b"uniqueid", b"\xffniqueid")}
        ),
        "other member damaged": make_zip(
            {"forms.sqlite": db_bytes, "a.log": b"intact"}, zipfile.ZIP_STORED
        ).replace(b"intact", b"broken"),
    }
    status_df = unpack_archives(
        make_df(spark, "name string, content binary", *files.items()), wanted
    ).where(IS_ARCHIVE_ROW)
    assert status_df.count() == len(files)
    assert values(status_df.where("problem IS NULL"), "name") == [
        "garbled column",
        "nested",
        "write-ahead",
    ]


def test_recursive_listing_returns_each_file_once(spark, tmp_path):
    paths = [
        "top",
        *(
            f"a/{device}/{subpath}"
            for device in range(20)
            for subpath in ("x", "deep/er/y")
        ),
    ]
    assert values(
        make_upload_folder(tmp_path, dict.fromkeys(paths, b"")).list(spark),
        "relative_path",
    ) == sorted(paths)


def test_oversized_database_is_reported_without_blocking_other_archives(
    spark, monkeypatch
):
    monkeypatch.setattr("nightcatch.sources.archives.LARGEST_DATABASE", 100_000)
    files = {
        "large": make_archive(ento_mosquito=[{"uniqueid": "m" * 200_000}]),
        "small": SINGLE_MOSQUITO_ARCHIVE,
    }
    status_df = unpack_archives(
        make_df(spark, "name string, content binary", *files.items()), {}
    ).where(IS_ARCHIVE_ROW)
    assert values(status_df, "name", "problem") == [
        ("large", "member 'forms.sqlite' unpacks to more than 100000 bytes"),
        ("small", None),
    ]


def test_failed_load_writes_no_warnings(spark, lake, tmp_path):
    with lake.bronze.change() as draft:
        draft.replace(MOSQUITO.name, make_df(spark, "uniqueid string"))
    with pytest.raises(ValueError, match="widen it first"):
        append_to_bronze(
            lake,
            make_upload_folder(
                tmp_path, {make_archive_name(1): SINGLE_MOSQUITO_ARCHIVE}
            ).list(spark),
        )
    assert not lake.warnings.current().tables


def test_bronze_rebuild_is_idempotent_and_records_lineage_and_manifest(
    spark, lake, tmp_path
):
    drifted_archive = make_archive(
        ento_mosquito=[{"uniqueid": "m", "extra": 1}] * 2,
        larvae=[{"dips": 1}],
        hbo_person=[],
    )
    other_country_path = f"country=else%2Fwhere/community=/{make_archive_name(2)}"
    upload_folder = make_upload_folder(
        tmp_path,
        {
            make_archive_name(1): drifted_archive,
            other_country_path: SINGLE_MOSQUITO_ARCHIVE,
            make_archive_name(3): b"junk",
            "a.zip": drifted_archive,
        },
    )
    for _ in range(2):
        bronze = rebuild_bronze(lake, upload_folder.list(spark))
    assert {name: bronze.schema(name).simpleString() for name in FORMS_BY_NAME} == {
        name: form.schema.simpleString() for name, form in FORMS_BY_NAME.items()
    }
    mosquitoes_df = bronze.read(MOSQUITO.name)
    manifest_df = bronze.read(MANIFEST_TABLE)
    assert values(mosquitoes_df, "country", "community") == [
        ("else/where", ""),
        *[("nowhere", "Nowhere Hills")] * 2,
    ]
    assert values(manifest_df, "file_name", "loaded") == [
        (make_archive_name(1), True),
        (make_archive_name(2), True),
    ]
    assert len(set(values(manifest_df, "run_uuid"))) == 2
    lineage_columns = manifest_df.columns[:-2]
    assert_same_rows(
        mosquitoes_df.select(*lineage_columns).distinct(),
        manifest_df.select(*lineage_columns),
    )
    assert list_file_names(lake.quarantine) == [make_archive_name(3)]
    check_names = values(lake.warnings.current().read("bronze"), "check_name")
    assert check_names == [
        "corrupt_archive",
        "schema_drift",
        "schema_drift",
        "unsupported_table",
    ]


def test_append_loads_each_archive_once(spark, lake, tmp_path):
    for devices in ([1], [1, 2], [1, 2]):
        upload_folder = make_upload_folder(
            tmp_path,
            {make_archive_name(device): SINGLE_MOSQUITO_ARCHIVE for device in devices},
        )
        bronze = append_to_bronze(lake, upload_folder.list(spark))
    assert values(bronze.read(MOSQUITO.name), "file_name") == [
        make_archive_name(1),
        make_archive_name(2),
    ]
    assert bronze.number == 2


def test_bronze_rebuild_filters_by_country_code(spark, lake, tmp_path):
    rows = [
        {"uniqueid": str(code), "countrycode": code}
        for code in (1, " 1", "1.0", 2, "x", None)
    ]
    upload_folder = make_upload_folder(
        tmp_path,
        {
            make_archive_name(1): make_archive(ento_mosquito=rows),
            make_archive_name(2): SINGLE_MOSQUITO_ARCHIVE,
        },
    )
    bronze = rebuild_bronze(lake, upload_folder.list(spark), country_code=1)
    assert values(bronze.read(MOSQUITO.name), "uniqueid") == [" 1", "1", "1.0", "m"]


@pytest.mark.parametrize("study", ["sample", "hostile"])
def test_ingest_reports_match_brute_force(request, spark, study):
    folder = request.getfixturevalue(study)
    expected_warnings = []
    expected_missing_columns = []
    expected_country_counts = []
    for archive in brute_force.archives(folder):
        file_name = archive["file_name"]
        if archive["tables"] is None:
            expected_warnings.append(
                (file_name, "corrupt_archive", "ERROR", "archive", 1, [], [])
            )
        for table, rows in (archive["tables"] or {}).items():
            if table == "larvae":
                expected_warnings.append(
                    (
                        file_name,
                        "unsupported_table",
                        "WARNING",
                        table,
                        len(rows),
                        [],
                        [],
                    )
                )
            if form := FORMS_BY_NAME.get(table):
                actual_columns, declared_columns = set(rows[0]), set(form.declared)
                if actual_columns != declared_columns:
                    expected_warnings.append(
                        (
                            file_name,
                            "schema_drift",
                            "WARNING",
                            table,
                            len(rows),
                            sorted(actual_columns - declared_columns),
                            sorted(declared_columns - actual_columns),
                        )
                    )
                expected_missing_columns += [
                    (file_name, table, field, "missing_column", "ERROR", len(rows))
                    for field in set(form.required) - actual_columns
                ]
                retained_count = sum(
                    row.get("countrycode", "1") in ("1", " 1", "1.0") for row in rows
                )
                expected_country_counts.append(
                    (
                        file_name,
                        table,
                        "countrycode" in actual_columns,
                        retained_count,
                        len(rows) - retained_count,
                    )
                )
    assert_same_rows(queries.ingest_warnings(spark, folder), expected_warnings)
    assert_same_rows(
        queries.archive_missing_columns(spark, folder), expected_missing_columns
    )
    assert_same_rows(queries.country_filter(spark, folder), expected_country_counts)


def test_empty_upload_folder_reports_only_no_new_files_warning(spark, tmp_path):
    assert values(queries.ingest_warnings(spark, write_study(tmp_path))) == [
        ("", "no_new_files", "WARNING", "archive", 0, [], [])
    ]
