"""Source table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_DATE = DateType()
_MONEY = DecimalType(18, 2)
_INGEST_METADATA_COLUMNS = {"_source_file": _STRING, "_ingest_dt": TimestampType()}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECEIPTS = _build_schema(
    rec_no=_STRING,
    job_id=_STRING,
    mid=_STRING,
    data_date=_DATE,
    total_sm_of_mny=_MONEY,
    **_INGEST_METADATA_COLUMNS,
)

INVOICES = _build_schema(
    invoice_number=_STRING,
    gid=_STRING,
    place_name=_STRING,
    invoice_date=_DATE,
    amount=_MONEY,
    **_INGEST_METADATA_COLUMNS,
)

DETAILS = _build_schema(
    invoice_number=_STRING, seq_number=_STRING, **_INGEST_METADATA_COLUMNS
)

TRANSACTIONS = _build_schema(
    gid=_STRING,
    affiliation_type=_STRING,
    merchant_category=_STRING,
    merchant_name=_STRING,
    sales_channel=_STRING,
    place_name=_STRING,
    transaction_date=_DATE,
    transaction_id=_STRING,
    transaction_amount=_MONEY,
    **_INGEST_METADATA_COLUMNS,
)

# The subset of transaction columns used to build facts and marts.
REPORTED_TRANSACTIONS = StructType(
    [
        field
        for field in TRANSACTIONS
        if field.name not in ("sales_channel", "place_name", *_INGEST_METADATA_COLUMNS)
    ]
)

RULES = _build_schema(
    rule_order=LongType(),
    place_pattern=_STRING,
    merchant_name=_STRING,
    affiliation_type=_STRING,
    merchant_category=_STRING,
    sales_channel=_STRING,
)

RULE_DRAFTS = StructType([StructField("draft_no", LongType()), *RULES])

ERASURE_REQUESTS = _build_schema(
    request_no=LongType(), gid=_STRING, requested_at=TimestampType()
)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def check_schema(
    actual_schema: StructType, expected_schema: StructType, table: str
) -> None:
    """Raise an error listing any missing columns and type mismatches. Extra columns and column order are ignored."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
