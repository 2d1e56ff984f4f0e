"""Schemas and readers of the input tables.

Every table is read with an explicit schema, so a file whose column types
drift fails loudly at the scan instead of deep inside a job.  The wide sales
table has one column per day; its day columns are found by name prefix and
given an explicit integer type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("wm_yr_wk", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("wday", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("d", T.StringType()),
        T.StructField("event_name_1", T.StringType()),
        T.StructField("event_type_1", T.StringType()),
    ]
)

SELL_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("wm_yr_wk", T.IntegerType()),
        T.StructField("sell_price", T.DoubleType()),
    ]
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("stock_on_hand", T.IntegerType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("daily_holding_cost", T.DoubleType()),
    ]
)

RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("posted_at", T.TimestampNTZType()),
    ]
)

FORECAST_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("actual_sales", T.DoubleType()),
        T.StructField("predicted_sales", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("sales", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

HORIZON = 28
TEMPLATE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(f"F{n}", T.DoubleType()) for n in range(1, HORIZON + 1)]
)

# Id columns of the wide sales table, in stored order.
WIDE_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
DAY_PREFIX = "d_"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_calendar(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "calendar_days", CALENDAR_SCHEMA)


def read_sell_prices(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "sell_prices", SELL_PRICES_SCHEMA)


def read_inventory(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "warehouse_inventory", INVENTORY_SCHEMA)


def read_receipts(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "stock_receipts", RECEIPTS_SCHEMA)


def read_forecast_rows(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "forecast_rows", FORECAST_ROWS_SCHEMA)


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "sales_feed", FEED_SCHEMA)


def read_template(spark: SparkSession, base: str) -> DataFrame:
    """Submission template with its stored row order as ``row_order``.

    Row order is the file path, then the row's position inside its Parquet
    file, both taken from the scan's hidden metadata column.
    """
    from pyspark.sql import functions as F

    df = spark.read.schema(TEMPLATE_SCHEMA).parquet(table_path(base, "submission_template"))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def day_columns(columns: list[str], prefix: str = DAY_PREFIX) -> list[str]:
    """Day columns of a wide table, found by name prefix, in stored order."""
    return [c for c in columns if c.startswith(prefix) and c[len(prefix):].isdigit()]


def wide_schema(day_cols: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in WIDE_ID_COLUMNS]
        + [T.StructField(c, T.IntegerType()) for c in day_cols]
    )


def read_sales_wide(spark: SparkSession, base: str) -> DataFrame:
    """Wide sales with id columns and the day columns ``d_1 .. d_N``.

    The day columns are discovered from the file footer; the scan then runs with
    an explicit schema that pins ids to string and days to int.
    """
    path = table_path(base, "sales_wide")
    discovered = spark.read.parquet(path).columns
    return spark.read.schema(wide_schema(day_columns(discovered))).parquet(path)
