"""Input table schemas and the column names shared by the operators."""

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LINE_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("unit_price", DecimalType(12, 4)),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("posted_at", TimestampNTZType()),
        *LINE_SCHEMA,
    ]
)

UPLOAD_SCHEMA = StructType(
    [
        StructField("workbook_id", LongType()),
        StructField("file_name", StringType()),
        StructField("uploaded_at", TimestampNTZType()),
        StructField("file_bytes", BinaryType()),
    ]
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("recency", LongType()),
        StructField("frequency", LongType()),
        StructField("monetary_value", DoubleType()),
    ]
)

LINE_COLUMNS = tuple(LINE_SCHEMA.names)

# The three customer features in the order in which outliers are trimmed, and their scaled counterparts.
RFM_FEATURES = ("recency", "frequency", "monetary_value")
SCALED_FEATURES = ("z_recency", "z_frequency", "z_monetary")
RFM_COLUMNS = ("customer_id", *RFM_FEATURES)
RFM_TABLE_COLUMNS = (*RFM_COLUMNS, "reference_date")
