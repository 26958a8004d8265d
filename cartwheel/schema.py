"""Column names and types shared by every job."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six event columns, in their published order.
EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]
# Two events repeat each other when these five columns agree (NULL equals NULL).
EVENT_KEY = ["event_type", "product_id", "price", "user_id", "user_session"]
TIME = "event_time"
ITEM_KEY = "product_id"
ITEM_ATTRIBUTES = ["category_id", "category_code", "brand"]
ITEM_COLUMNS = [ITEM_KEY] + ITEM_ATTRIBUTES
ENRICHED_COLUMNS = EVENT_COLUMNS + ITEM_ATTRIBUTES

# The monthly exports united into the customers table, in month order.
MONTH_TABLES = ["data_2022_oct", "data_2022_nov", "data_2022_dec", "data_2023_jan"]

EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", IntegerType()),
        StructField("price", DecimalType(10, 2)),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
    ]
)

ITEM_SCHEMA = StructType(
    [
        StructField("product_id", IntegerType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
    ]
)
