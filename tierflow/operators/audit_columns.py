"""Audit columns added during ingestion. They hold load metadata rather than source data."""

from pyspark.sql.types import DateType, StructField, StructType

LOAD_DATE = "ingestion_date"
CORRUPT_RECORD = "_corrupt_record"
MALFORMED = "_malformed"
SOURCE_FILE = "_source_file"
BATCH_NO = "_batch_no"

AUDIT_COLUMNS = (LOAD_DATE, CORRUPT_RECORD, MALFORMED, SOURCE_FILE, BATCH_NO)


def get_payload_schema(schema: StructType) -> StructType:
    """Return the schema without its audit columns."""
    return StructType([field for field in schema if field.name not in AUDIT_COLUMNS])


def with_load_date(schema: StructType) -> StructType:
    return StructType([*schema, StructField(LOAD_DATE, DateType())])
