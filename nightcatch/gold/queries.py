"""Gold jobs that run on a study folder. Each takes an ``output`` folder for its lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightcatch.cleaning.corrections import Corrections
from nightcatch.cleaning.layer import rebuild_silver
from nightcatch.cleaning.silver import clean_form
from nightcatch.forms import (
    ASSAY,
    ASSAY_SITE,
    COLLECTION,
    FORMS,
    HOUSEHOLD,
    MOSQUITO,
    PERSON,
    Form,
)
from nightcatch.gold.layer import (
    STANDARD_TRANSFORMS,
    summarize_date_coverage,
    rebuild_gold,
    typed,
)
from nightcatch.gold.rejects import REJECTS
from nightcatch.operators.frames import union_all
from nightcatch.sources.lake import Lake
from nightcatch.sources.sql_files import SqlFolder
from nightcatch.sources.study import Study
from nightcatch.sources.workspace import materialize, resolve_output_folder


def gold_collection(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned collections with a typed date and the total catch."""
    return _build_gold_table(spark, folder, COLLECTION, output)


def gold_mosquito(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned mosquitoes with a typed date and a corrected serial number."""
    return _build_gold_table(spark, folder, MOSQUITO, output)


def gold_household(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned household nights with a typed date and typed counts."""
    return _build_gold_table(spark, folder, HOUSEHOLD, output)


def gold_person(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned, typed persons with a corrected serial number and unobserved hours marked."""
    return _build_gold_table(spark, folder, PERSON, output)


def gold_pheno_site(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned insecticide test sites with a typed date and test count."""
    return _build_gold_table(spark, folder, ASSAY_SITE, output)


def gold_pheno_assay(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned insecticide tests with a typed date, counts and percentages."""
    return _build_gold_table(spark, folder, ASSAY, output)


def gold_rebuild(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    transforms: SqlFolder = STANDARD_TRANSFORMS,
    strict: bool = False,
) -> DataFrame:
    """Rebuild silver, run the SQL files in ``transforms``, and return each gold form's row count and date coverage."""
    study = Study(spark, folder)
    lake = Lake.over(study, output)
    rebuild_silver(lake, study.rules())
    gold = rebuild_gold(lake, transforms, strict=strict)
    return union_all(
        summarize_date_coverage(form, gold.read(form.name, form.gold_schema))
        for form in FORMS
    )


def gold_cast_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build gold with its reject tables and return every entered value that failed to cast, with the reason."""
    study = Study(spark, folder)
    lake = Lake.over(study, output)
    rebuild_silver(lake, study.rules())
    return rebuild_gold(lake, rejects=True).read(REJECTS)


def _build_gold_table(
    spark: SparkSession, folder: str, form: Form, output: str | None
) -> DataFrame:
    study = Study(spark, folder)
    silver_df = clean_form(study.raw(form), Corrections.of(form, study.rules()))
    with Lake(
        spark, resolve_output_folder(spark, "lake", output)
    ).gold.change() as gold:
        gold.replace(
            form.name,
            typed(form, materialize(silver_df) if form.serial_column else silver_df),
        )
    return gold.read(form.name)
