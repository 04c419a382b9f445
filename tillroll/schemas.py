"""Schemas of the warehouse layers.

All columns are nullable and no table has a key: duplicate lines are kept in
every layer, because the source delivers them and revenue counts them.
"""

from pyspark.sql import types as T

# One row per raw invoice line, as loaded (the bronze form) with its load time.
RAW_LINE = T.StructType(
    [
        T.StructField("invoiceno", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoicedate", T.StringType()),
        T.StructField("unitprice", T.DecimalType(10, 2)),
        T.StructField("customerid", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

BRONZE_COLUMNS = [f.name for f in RAW_LINE.fields if f.name != "ingested_at"]

# The stored bronze table: the eight CSV fields of a record.
BRONZE = T.StructType([f for f in RAW_LINE.fields if f.name != "ingested_at"])

# Bronze rows still tagged with the landed file they came from.
BRONZE_WITH_FILE = T.StructType([T.StructField("file_id", T.LongType())] + BRONZE.fields)

# One physical line of a landed CSV file.
LANDING_LINE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.BinaryType()),
    ]
)

# One landed file.
LANDING_FILE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SILVER_CLEAN = T.StructType(
    [
        T.StructField("invoiceno", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("unitprice", T.DecimalType(10, 2)),
        T.StructField("customerid", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

SILVER_CLASSIFIED = T.StructType(
    SILVER_CLEAN.fields
    + [
        T.StructField("is_cancelled", T.BooleanType()),
        T.StructField("is_return", T.BooleanType()),
        T.StructField("is_non_product", T.BooleanType()),
    ]
)

SILVER = T.StructType(SILVER_CLASSIFIED.fields + [T.StructField("load_timestamp", T.TimestampNTZType())])

FACT_SALES = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("revenue", T.DecimalType(12, 2)),
    ]
)

DIM_CUSTOMER = T.StructType(
    [T.StructField("customer_id", T.IntegerType()), T.StructField("country", T.StringType())]
)

DIM_PRODUCT = T.StructType(
    [T.StructField("stock_code", T.StringType()), T.StructField("description", T.StringType())]
)

# Width limits of the stored tables, enforced before a table is published.
BRONZE_WIDTHS = {"invoiceno": 20, "stockcode": 20, "country": 100}
FACT_WIDTHS = {"invoice_number": 20, "stock_code": 20}
DIM_CUSTOMER_WIDTHS = {"country": 30}
DIM_PRODUCT_WIDTHS = {"stock_code": 50}
