"""Schema definitions for the input tables and the tables that jobs write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT, LONG = IntegerType(), LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Types that may be cast to a declared type. Zoned timestamps are read in the session time zone.
_COMPATIBLE_TYPES = {
    LONG: (ByteType, ShortType, IntegerType),
    DOUBLE: (FloatType, DecimalType),
    TIMESTAMP: (TimestampType,),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage settings.

    ``key`` identifies a row in upserts. ``optional`` columns may be absent from the data. A
    stored table is partitioned by the first column of its ``layout`` and sorted by the others.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    file_format: str = "parquet"
    layout: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def require_columns(self, actual_columns: list[str]) -> None:
        missing = [
            name
            for name in self.columns
            if name not in (*actual_columns, *self.optional)
        ]
        if missing:
            raise SchemaError(
                f"{self.name} lacks required column(s): {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and cast it to exactly the declared schema without running a job."""
        actual = {field.name: field.dataType for field in df.schema}
        declared = {field.name: field.dataType for field in self.schema}
        if list(actual.items()) == list(declared.items()):
            return df
        self.require_columns(list(actual))
        for name, expected in declared.items():
            dtype = actual.get(name, expected)
            if dtype != expected and not isinstance(
                dtype, _COMPATIBLE_TYPES.get(expected, ())
            ):
                raise SchemaError(
                    f"{self.name}.{name} is {dtype.simpleString()}, expected {expected.simpleString()}"
                )
        return df.selectExpr(
            *(
                f"CAST({name if name in actual else 'NULL'} AS {dtype.simpleString()}) AS {name}"
                for name, dtype in declared.items()
            )
        )


def columns(*fields: StructField, **types: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


# Input tables.

ORDER_ITEMS = Table(
    "order_items",
    columns(order_id=STRING, order_item_id=LONG, product_id=STRING, price=DOUBLE),
)
ORDER_HEADERS = Table(
    "order_headers",
    columns(order_id=STRING, order_status=STRING, order_purchase_timestamp=TIMESTAMP),
    optional=("order_status",),
)
ORDER_FILE_LINES = Table(
    "order_file_lines", columns(file_name=STRING, line_no=LONG, line_text=STRING)
)
PRODUCTS = Table("products", columns(product_id=STRING, product_category_name=STRING))
CATEGORY_TRANSLATION = Table(
    "category_translation",
    columns(product_category_name=STRING, product_category_name_english=STRING),
)
SALES_HISTORY = Table(
    "sales_history",
    columns(
        sale_id=LONG,
        sale_date=DATE,
        product_id=STRING,
        units_sold=LONG,
        price=DOUBLE,
        promotion_status=STRING,
    ),
    key=("sale_id",),
    optional=("promotion_status",),
)
COMPETITOR_INTELLIGENCE = Table(
    "competitor_intelligence",
    columns(
        intel_id=LONG,
        product_id=STRING,
        competitor_name=STRING,
        competitor_price=DOUBLE,
        recorded_at=TIMESTAMP,
    ),
    optional=("competitor_name",),
)
INVENTORY_COST = Table(
    "inventory_cost",
    columns(
        product_id=STRING, current_stock=LONG, base_cost=DOUBLE, reorder_threshold=LONG
    ),
    key=("product_id",),
    optional=("reorder_threshold",),
)
INVENTORY_UPDATES = Table(
    "inventory_updates",
    columns(
        update_id=LONG,
        product_id=STRING,
        changed_at=TIMESTAMP,
        is_deleted=BOOLEAN,
        current_stock=LONG,
        base_cost=DOUBLE,
        reorder_threshold=LONG,
    ),
)
QUOTE_REQUESTS = Table(
    "quote_requests",
    columns(
        request_id=LONG, requested_at=TIMESTAMP, product_id=STRING, current_price=DOUBLE
    ),
    optional=("requested_at", "current_price"),
)
QUOTE_MESSAGES = Table(
    "quote_messages", columns(message_id=LONG, received_at=TIMESTAMP, body_text=STRING)
)

ORDER_TABLES = (ORDER_ITEMS, ORDER_HEADERS)
CATALOG_TABLES = (PRODUCTS, CATEGORY_TRANSLATION)
CORE_TABLES = (SALES_HISTORY, COMPETITOR_INTELLIGENCE, INVENTORY_COST)

# Intermediate tables, written by one job and read by another.

DAILY_SALES = Table(
    "daily_sales",
    columns(product_id=STRING, sale_date=DATE, units_sold=LONG, price=DOUBLE),
    key=("product_id", "sale_date"),
)
DEMAND_CURVES = Table(
    "demand_curves",
    columns(
        product_id=STRING,
        a=DOUBLE,
        b=DOUBLE,
        r2=DOUBLE,
        avg_price=DOUBLE,
        base_demand=DOUBLE,
        is_fallback=BOOLEAN,
    ),
    key=("product_id",),
)
PRICING_FEATURES = Table(
    "pricing_features",
    columns(
        sale_id=LONG,
        product_id=STRING,
        sale_date=DATE,
        cost_price=DOUBLE,
        price=DOUBLE,
        avg_price=DOUBLE,
        base_demand=DOUBLE,
        price_ratio=DOUBLE,
        price_elasticity=DOUBLE,
        price_gap=DOUBLE,
    ),
    optional=("cost_price",),
    file_format="csv",
)
# The last known value of each feature per product. A pricing run reads no other feature values.
LATEST_FEATURES = Table(
    "latest_features", columns(*PRICING_FEATURES.schema[1:]), optional=("cost_price",)
)
# Externally supplied features, which have a date but no sale id.
FEATURE_FILE = Table(
    "feature_file",
    columns(*PRICING_FEATURES.schema[3:], product_id=STRING, date=DATE),
    optional=("cost_price",),
)
RECOMMENDATIONS = Table(
    "recommendations",
    columns(
        product_id=STRING,
        current_price=DOUBLE,
        optimal_price=DOUBLE,
        predicted_demand=DOUBLE,
        optimal_revenue=DOUBLE,
        decision=STRING,
        demand_signal=STRING,
        inventory_signal=STRING,
        competition_signal=STRING,
        risk_signal=STRING,
    ),
    key=("product_id",),
    file_format="csv",
)
REVENUE_IMPACT = Table(
    "revenue_impact",
    columns(
        *RECOMMENDATIONS.schema,
        base_demand=DOUBLE,
        old_revenue=DOUBLE,
        new_revenue=DOUBLE,
        revenue_change=DOUBLE,
        revenue_change_pct=DOUBLE,
        price_change_pct=DOUBLE,
    ),
    file_format="csv",
)
TRAINING_DATASET = Table(
    "training_dataset",
    columns(
        sale_id=LONG,
        product_id=STRING,
        sale_date=DATE,
        price=DOUBLE,
        units_sold=LONG,
        price_elasticity=DOUBLE,
        inventory_velocity=DOUBLE,
        price_gap=DOUBLE,
        demand_trend=DOUBLE,
        units_sold_next_7_days=LONG,
    ),
)
