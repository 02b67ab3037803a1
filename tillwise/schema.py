"""Input table schemas and DataFrame schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def _build_struct_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


INVOICE_LINES_SCHEMA = StructType(
    _build_struct_fields(
        invoice_no=StringType(),
        stock_code=StringType(),
        description=StringType(),
        quantity=LongType(),
        invoice_date=TimestampNTZType(),
        unit_price=DoubleType(),
        customer_id=StringType(),
        country=StringType(),
    )
)
INVOICE_FEED_SCHEMA = StructType(
    _build_struct_fields(line_id=LongType(), sent_at=TimestampNTZType())
    + INVOICE_LINES_SCHEMA.fields
)
INVOICE_FILES_SCHEMA = StructType(
    _build_struct_fields(
        file_id=LongType(),
        file_name=StringType(),
        received_at=TimestampNTZType(),
        content=BinaryType(),
    )
)
FUNNEL_EVENTS_SCHEMA = StructType(
    _build_struct_fields(
        event_id=LongType(),
        visitor_id=LongType(),
        customer_id=StringType(),
        stage=StringType(),
        occurred_at=TimestampNTZType(),
        country=StringType(),
    )
)

LINE_COLUMNS = tuple(INVOICE_LINES_SCHEMA.names)

# Maps till export headers to canonical column names.
HEADER_TO_COLUMN = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim column names and rename till export headers to their canonical names."""
    stripped_names = [name.strip() for name in df.columns]
    return df.toDF(*[HEADER_TO_COLUMN.get(name, name) for name in stripped_names])


def require_columns(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` listing all missing, duplicate or mistyped columns."""
    errors = []
    for field in expected_schema:
        actual_types = [
            actual.dataType for actual in df.schema if actual.name == field.name
        ]
        if not actual_types:
            errors.append(f"{field.name} is missing")
        elif len(actual_types) > 1:
            errors.append(f"{field.name} occurs {len(actual_types)} times")
        elif actual_types[0] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[0].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("unusable input: " + "; ".join(errors))
    return df
