"""Schemas for landed files, stored tables, feeds and reports. Every field is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `field_types`, deduplicated by name."""
    base_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | field_types).items()
        ]
    )


ORDERS = columns(
    order_id=LongType(),
    customer_id=LongType(),
    product_id=LongType(),
    quantity=IntegerType(),
    price=DoubleType(),
    order_date=DateType(),
)
CUSTOMERS = columns(
    customer_id=LongType(),
    first_name=StringType(),
    last_name=StringType(),
    email=StringType(),
    signup_date=DateType(),
    age=IntegerType(),
)
PRODUCTS = columns(
    product_id=LongType(),
    product_name=StringType(),
    category=StringType(),
    price=DoubleType(),
)

PROCESSED_ORDERS = columns(
    ORDERS,
    total_amount=DoubleType(),
    order_year=IntegerType(),
    order_month=IntegerType(),
    order_day=IntegerType(),
)
PROCESSED_CUSTOMERS = columns(
    CUSTOMERS, full_name=StringType(), signup_year=IntegerType(), is_adult=BooleanType()
)
PROCESSED_PRODUCTS = columns(PRODUCTS, is_premium=BooleanType())

DELIVERY = columns(delivery_id=LongType(), sent_at=TimestampNTZType())
ORDER_FEED = columns(DELIVERY, ORDERS)
CUSTOMER_FEED = columns(DELIVERY, CUSTOMERS)
PRODUCT_FEED = columns(DELIVERY, PRODUCTS)

LANDED_FILES = columns(
    file_id=LongType(),
    file_name=StringType(),
    landed_at=TimestampNTZType(),
    file_text=StringType(),
)
LANDED_LINES = columns(
    line_id=LongType(),
    file_name=StringType(),
    landed_at=TimestampNTZType(),
    line_text=StringType(),
)

REPAIRED_FILES = columns(
    repair_id=LongType(),
    file_id=LongType(),
    landed_at=TimestampNTZType(),
    file_text=StringType(),
)
REPAIRED_LINES = columns(
    repair_id=LongType(),
    line_id=LongType(),
    landed_at=TimestampNTZType(),
    line_text=StringType(),
)

# Common output type of all parsers: one map of field name to raw string value per record.
RECORDS = ArrayType(MapType(StringType(), StringType()))

REJECTS = columns(
    origin=StringType(),
    origin_id=LongType(),
    file_name=StringType(),
    raw_text=StringType(),
)
REPLAYED_ORDERS = columns(
    columns(
        origin=StringType(),
        origin_id=LongType(),
        status=StringType(),
        repair_id=LongType(),
    ),
    ORDERS,
)

_TOTALS = columns(order_count=LongType(), total_revenue=DoubleType())
DAILY_TOTALS = columns(columns(order_date=DateType()), _TOTALS)
CATEGORY_TOTALS = columns(columns(category=StringType()), _TOTALS)
DASHBOARD = columns(
    daily_totals=ArrayType(DAILY_TOTALS),
    category_totals=ArrayType(CATEGORY_TOTALS),
    age_statistics=columns(average_age=DoubleType()),
)
MODEL_METRICS = columns(
    auc=DoubleType(), large_order_threshold=DoubleType(), record_count=LongType()
)
FEED_MONITOR = columns(
    hour_start=TimestampNTZType(),
    delivery_count=LongType(),
    late_count=LongType(),
    incomplete_count=LongType(),
    total_revenue=DoubleType(),
)
LARGE_ORDERS = columns(
    delivery_id=LongType(),
    order_id=LongType(),
    customer_id=LongType(),
    product_id=LongType(),
    total_amount=DoubleType(),
    email=StringType(),
    is_adult=BooleanType(),
    category=StringType(),
    is_premium=BooleanType(),
)

KEY_COLUMNS = ("order_id", "customer_id", "product_id")


def with_text_keys(schema: StructType) -> StructType:
    """Return `schema` with string key columns, for shops with non-numeric ids."""
    return columns(
        **{
            f.name: StringType() if f.name in KEY_COLUMNS else f.dataType
            for f in schema
        }
    )
