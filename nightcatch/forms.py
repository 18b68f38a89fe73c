"""Definitions of the six tablet forms: their columns, keys and the typed columns added in the gold layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns that the tablet app appends to every form.
APP_COLUMNS = ("uniqueid", "swver", "survey_id", "starttime", "stoptime", "lastmod")

# Columns added at ingestion to trace a row back to its source archive.
LINEAGE_COLUMNS = (
    "run_uuid",
    "file_name",
    "file_path",
    "country",
    "community",
    "extracted_at",
)

# A resident's location in each hour from 4 pm to 10 am; the first column is hour 1.
HOUR_COLUMNS = (
    "obs_4_5pm",
    "obs_5_6pm",
    "obs_6_7pm",
    "obs_7_8pm",
    "obs_8_9pm",
    "obs_9_10pm",
    "obs_10_11pm",
    "obs_11pm_12am",
    "obs_12_1am",
    "obs_1_2am",
    "obs_2_3am",
    "obs_3_4am",
    "obs_4_5am",
    "obs_5_6am",
    "obs_6_7am",
    "obs_7_8am",
    "obs_8_9am",
    "obs_9_10am",
)

# Mosquito counts per collection: female Anopheles, male Anopheles and Culex.
CATCH_COLUMNS = ("numfanoph", "nummanoph", "numculex")

# Codes used on the forms.
NOT_APPLICABLE = "-6"
SKIPPED = "-9"
LANDING_CATCH = "1"
ASPIRATION = "2"
OUTDOOR = "1"
INDOOR = "2"
LOCATION_NAMES = {OUTDOOR: "outdoor", INDOOR: "indoor"}

# Collection method labels used in exports and analyses.
HLC, ASPIRATIONS = "hlc", "aspirations"
METHOD_LABELS = {LANDING_CATCH: HLC, ASPIRATION: ASPIRATIONS}


@dataclass(frozen=True)
class Form:
    """A form definition. Each form maps to a table of the same name in every layer.

    Attributes:
        questions: The columns that field staff fill in. All are strings until the gold layer.
        date_column: The question that holds the record's date.
        derived: The typed columns added in the gold layer.
        physical_key: Deduplication key for repeated uploads of the same record.
        logical_key: Business key that identifies the entity, even if it was re-entered under a different id.
        required: Columns that must not be blank.
        late_questions: Questions missing from early app versions, where null means not applicable.
        serial_column: The column that holds a record's sequence number within its session.
        closes_gaps: Whether a session's records are renumbered after one of them is excluded.
    """

    name: str
    questions: tuple[str, ...]
    date_column: str
    derived: tuple[tuple[str, DataType], ...]
    physical_key: tuple[str, ...] = ("uniqueid",)
    logical_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    late_questions: tuple[str, ...] = ()
    serial_column: str | None = None
    closes_gaps: bool = False

    @property
    def declared(self) -> tuple[str, ...]:
        """The columns expected in a tablet upload."""
        return self.questions + APP_COLUMNS

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of the bronze and silver tables."""
        return self.declared + LINEAGE_COLUMNS

    @property
    def schema(self) -> StructType:
        """The schema of the bronze and silver tables."""
        return StructType(
            [
                StructField(
                    name, TimestampType() if name == "extracted_at" else StringType()
                )
                for name in self.columns
            ]
        )

    @property
    def gold_schema(self) -> StructType:
        """The schema of the gold and stable tables."""
        return StructType(
            [
                *self.schema,
                *(StructField(name, data_type) for name, data_type in self.derived),
            ]
        )


COLLECTION = Form(
    name="ento_collection",
    questions=(
        "session_id",
        "dateofcollection",
        "clocation",
        "mrccode",
        "hhid",
        "datasource",
        *CATCH_COLUMNS,
        "aspirations_method",
        "rain",
        "windforce",
    ),
    date_column="dateofcollection",
    derived=(("collection_date", DateType()), ("total_mosquito_count", IntegerType())),
    physical_key=("uniqueid", "clocation"),
    logical_key=("session_id", "clocation", "datasource"),
    required=(
        "uniqueid",
        "session_id",
        "mrccode",
        "hhid",
        "dateofcollection",
        "starttime",
        "stoptime",
    ),
    late_questions=("aspirations_method", "rain", "windforce"),
)

MOSQUITO = Form(
    name="ento_mosquito",
    questions=(
        "session_id",
        "hhid",
        "dateofcollection",
        "clocation",
        "mrccode",
        "sitecode",
        "mosqnum",
        "chour",
        "grossspecies",
        "abdstatus",
        "mosq_barcode_num",
        "mosq_barcode_num2",
        "mosq_barcode",
        "aspirations_method",
    ),
    date_column="dateofcollection",
    derived=(("collection_date", DateType()), ("mosquito_number", IntegerType())),
    logical_key=("mosq_barcode",),
    required=(
        "uniqueid",
        "session_id",
        "mosqnum",
        "chour",
        "grossspecies",
        "mosq_barcode",
        "starttime",
        "stoptime",
    ),
    late_questions=("aspirations_method",),
    serial_column="mosqnum",
)

ASSAY_SITE = Form(
    name="pheno_site",
    questions=("site_id", "district", "subcounty", "village", "assaydate", "nassays"),
    date_column="assaydate",
    derived=(("assay_date", DateType()), ("assay_count", IntegerType())),
)

ASSAY = Form(
    name="pheno_assay",
    questions=(
        "site_id",
        "assaydate",
        "assaynum",
        "mosqspecies",
        "insecticidename",
        "numtested",
        "numdead",
        "numkd",
        "pctmortality",
        "pctkd",
    ),
    date_column="assaydate",
    derived=(
        ("assay_date", DateType()),
        ("num_tested", IntegerType()),
        ("num_dead", IntegerType()),
        ("num_knockdown", IntegerType()),
        ("pct_mortality_value", DoubleType()),
        ("pct_knockdown_value", DoubleType()),
    ),
    required=(
        "uniqueid",
        "site_id",
        "assaynum",
        "mosqspecies",
        "numtested",
        "numdead",
        "numkd",
    ),
)

HOUSEHOLD = Form(
    name="hbo_household",
    questions=(
        "session_id",
        "mrccode",
        "hhid",
        "dateofobservation",
        "numsleeprooms",
        "numsleepareas",
        "numhangbednets",
        "numpeople",
    ),
    date_column="dateofobservation",
    derived=(
        ("observation_date", DateType()),
        ("sleeping_rooms_count", IntegerType()),
        ("sleeping_areas_count", IntegerType()),
        ("hanging_bednets_count", IntegerType()),
        ("people_count", IntegerType()),
    ),
    logical_key=("session_id",),
    required=("uniqueid", "session_id", "mrccode", "hhid", "dateofobservation"),
)

PERSON = Form(
    name="hbo_person",
    questions=(
        "session_id",
        "hhid",
        "dateofobservation",
        "individualnum",
        "age",
        "gender",
        *HOUR_COLUMNS,
    ),
    date_column="dateofobservation",
    derived=(
        ("observation_date", DateType()),
        ("individual_number", IntegerType()),
        ("age_years", DoubleType()),
    ),
    logical_key=("session_id", "individualnum"),
    required=("uniqueid", "session_id", "individualnum"),
    serial_column="individualnum",
    closes_gaps=True,
)

FORMS = (COLLECTION, MOSQUITO, ASSAY_SITE, ASSAY, HOUSEHOLD, PERSON)
FORMS_BY_NAME = {form.name: form for form in FORMS}
