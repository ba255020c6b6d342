"""Schema definitions for the jobs' input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

DATE = "statis_date"
PROJECT = "project_name"
TABLE_KEY = (PROJECT, "table_name")
TABLE_DAY = (*TABLE_KEY, DATE)
COUNT_COLUMNS = ("row_cnt", "distinct_cnt", "null_cnt")
SCORE_COLUMNS = ("null_score", "uniq_score", "stab_score", "time_score")
VALUE_COLUMNS = ("bvi_score", "ivi_score", "cvi_score")

PERSON_KEY = "jmsfzh"
PERSON_ATTRIBUTES = ("sjhm", "cysjhm", "xm", "cyxm", "hzhm", "jkkh", "jkdabh")
PERSON_COLUMNS = (PERSON_KEY, *PERSON_ATTRIBUTES)
PERSON_DOCUMENTS = ("hzhm", "jkkh", "jkdabh")

COLUMN_COMMENTS = {
    "statis_date": "snapshot or load day",
    "cols_cnt": "columns, partition columns included",
    "toal_num_files": "data files",
    "total_fize_size": "bytes in the data files",
    "last_access_time": "last read, in epoch seconds",
    "last_update_time": "last write, in epoch seconds",
    "freq": "declared update frequency: 10 daily, 20 weekly, 30 monthly, 50 quarterly, 80 none",
    "row_cnt": "rows, repeats included",
    "distinct_cnt": "different whole rows",
    "null_cnt": "cells that are null or empty text",
    "null_score": "share of blank cells; higher is worse",
    "uniq_score": "share of different rows",
    "stab_score": "1 for a row count that never moves, towards 0 as it varies",
    "time_score": "1 when updated as declared; lower when staler, higher when fresher",
    "bvi_score": "business value index",
    "ivi_score": "intrinsic value index",
    "cvi_score": "cost value index",
    "jmsfzh": "national id, the match key",
    "sjhm": "phone",
    "cysjhm": "former phone",
    "xm": "name",
    "cyxm": "former name",
    "hzhm": "passport",
    "jkkh": "health card",
    "jkdabh": "health record",
    "oneid": "unified person id",
    "prior_oneid": "unified id before this merge; null for a new person",
    "added_on": "day on which a merge added the person; null for imported people",
    "last_seen": "last day on which a load brought the person",
}


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``columns``, adding column comments where defined."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    for name, data_type in columns.items():
        metadata = {"comment": COLUMN_COMMENTS[name]} if name in COLUMN_COMMENTS else {}
        fields.append(StructField(name, data_type, metadata=metadata))
    return StructType(fields)


TABLE_KEY_SCHEMA = schema(project_name=TEXT, table_name=TEXT)
COUNTS_SCHEMA = schema(**dict.fromkeys(COUNT_COLUMNS, BIGINT))
PERSON_SCHEMA = schema(**dict.fromkeys(PERSON_COLUMNS, TEXT))


def metadata_fields(file_count_type: DataType) -> StructType:
    """Return the daily table metadata fields. Older archives use a 32-bit file count."""
    return schema(
        owner=TEXT,
        partitioned=TEXT,
        cols_cnt=INT,
        toal_num_files=file_count_type,
        total_fize_size=BIGINT,
        last_access_time=BIGINT,
        last_update_time=BIGINT,
        freq=INT,
    )


CATALOG_LINES_SCHEMA = schema(
    project_name=TEXT, statis_date=DAY, line_no=BIGINT, result=TEXT
)
TABLE_PROPS_SCHEMA = schema(TABLE_KEY_SCHEMA, prop_key=TEXT, prop_value=TEXT)
TABLE_META_SCHEMA = schema(TABLE_KEY_SCHEMA, metadata_fields(INT), statis_date=DAY)
TABLE_COUNTS_SCHEMA = schema(TABLE_KEY_SCHEMA, COUNTS_SCHEMA, statis_date=DAY)
TABLE_SCORES_SCHEMA = schema(
    TABLE_KEY_SCHEMA, **dict.fromkeys(SCORE_COLUMNS, DOUBLE), statis_date=DAY
)
PERSON_RECORD_SCHEMA = schema(
    schema(record_id=BIGINT),
    PERSON_SCHEMA,
    source_system=TEXT,
    updated_at=TIMESTAMP_NTZ,
)
PERSON_STAGING_SCHEMA = schema(PERSON_RECORD_SCHEMA, statis_date=DAY)
PERSON_MASTER_SCHEMA = schema(PERSON_SCHEMA, oneid=TEXT, statis_date=DAY)
CHECKUPS_SCHEMA = schema(
    check_id=BIGINT,
    clinic_id=BIGINT,
    jkkh=TEXT,
    checked_at=TIMESTAMP_NTZ,
    age=INT,
    height_cm=DOUBLE,
    weight_kg=DOUBLE,
    systolic=INT,
    glucose=DOUBLE,
    form_version=INT,
    fee=DecimalType(10, 2),
    findings=ArrayType(TEXT),
    device=schema(model=TEXT, calibrated=BOOLEAN),
    note=TEXT,
    risk_class=TEXT,
    statis_date=DAY,
)
CORPS_SCHEMA = schema(
    corp_id=BIGINT,
    corp_name=TEXT,
    rep_jmsfzh=TEXT,
    district=TEXT,
    industry=TEXT,
    founded=TEXT,
    capital=DecimalType(16, 2),
    staff_cnt=INT,
    revenue=DOUBLE,
    is_active=BOOLEAN,
    business_scope=TEXT,
    fax=TEXT,
)
CLINICS_SCHEMA = schema(
    clinic_id=BIGINT, clinic_name=TEXT, district=TEXT, grade=INT, opened_on=DAY
)

INPUT_SCHEMAS = {
    "catalog_lines": CATALOG_LINES_SCHEMA,
    "table_props": TABLE_PROPS_SCHEMA,
    "table_meta": TABLE_META_SCHEMA,
    "table_counts": TABLE_COUNTS_SCHEMA,
    "table_scores": TABLE_SCORES_SCHEMA,
    "person_staging": PERSON_STAGING_SCHEMA,
    "person_master": PERSON_MASTER_SCHEMA,
    "checkups_d": CHECKUPS_SCHEMA,
    "corps_m": CORPS_SCHEMA,
    "clinics": CLINICS_SCHEMA,
}
