"""Declared schemas of the stored and landed tables."""

from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("exdividend", T.DoubleType()),
        T.StructField("split_ratio", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("lakehouse_load_ts", T.TimestampType()),
        T.StructField("lakehouse_pk", T.StringType()),
        T.StructField("source_system", T.StringType()),
    ]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

# Columns only the paginated dataset feeds carry; bronze keeps them after its own.
DATASET_EXTRA_COLUMNS = ["adj_open", "adj_high", "adj_low", "adj_volume"]
LOADED_BRONZE_COLUMNS = BRONZE_COLUMNS + DATASET_EXTRA_COLUMNS
LOADED_BRONZE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in DATASET_EXTRA_COLUMNS]
)

INDICATOR_COLUMNS = ["percentage_change_1d", "7_day_moving_avg", "30_day_volatility"]
SILVER_COLUMNS = BRONZE_COLUMNS + INDICATOR_COLUMNS
SILVER_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS])

CONFORMED_COLUMNS = ["stock_name", "date"] + PRICE_COLUMNS + INDICATOR_COLUMNS

INTEGRATIONS_SCHEMA = T.StructType(
    [
        T.StructField("source_system", T.StringType()),
        T.StructField("target_schema", T.StringType()),
        T.StructField("source_database", T.StringType()),
    ]
)

FEED_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("primary_key", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("incremental_key", T.StringType()),
    ]
)

LANDED_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("exchange_tz", T.StringType()),
    ]
)

LANDED_DATASETS_SCHEMA = T.StructType(
    [
        T.StructField("database_code", T.StringType()),
        T.StructField("dataset_code", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("exdividend", T.DoubleType()),
        T.StructField("split_ratio", T.DoubleType()),
        T.StructField("adj_open", T.DoubleType()),
        T.StructField("adj_high", T.DoubleType()),
        T.StructField("adj_low", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("adj_volume", T.DoubleType()),
    ]
)

FETCH_FAILURES_SCHEMA = T.StructType(
    [
        T.StructField("failure_id", T.LongType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("final", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "bronze_bars": BRONZE_SCHEMA,
    "integrations": INTEGRATIONS_SCHEMA,
    "feed_objects": FEED_OBJECTS_SCHEMA,
    "landed_history_a": LANDED_HISTORY_SCHEMA,
    "landed_history_b": LANDED_DATASETS_SCHEMA,
    "fetch_failures": FETCH_FAILURES_SCHEMA,
}
