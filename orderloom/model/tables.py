"""Table definitions for the marketplace's seven dimensions, two facts, three feeds and revenue snapshot history."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from orderloom.model.business import ORDER_STATUSES
from orderloom.model.declarations import (
    CheckConstraint,
    Field,
    ForeignKey,
    Table,
    UniqueKey,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
RATING = DecimalType(2, 1)
STORED_MONEY = DecimalType(12, 2)
REPORTED_MONEY = DecimalType(18, 2)

BRAND = Table(
    "brand",
    fields=(
        Field("brand_id", ID),
        Field("brand_name", TEXT, max_length=100),
        Field("country", TEXT, optional=True, max_length=50),
        Field("created_at", TIME),
    ),
    unique_keys=(UniqueKey("pk_brand", ("brand_id",)),),
)

CATEGORY = Table(
    "category",
    fields=(
        Field("category_id", ID),
        Field("category_name", TEXT, max_length=100),
        Field("parent_category_id", ID, optional=True),
        Field("level", ShortType()),
        Field("created_at", TIME),
    ),
    unique_keys=(UniqueKey("pk_category", ("category_id",)),),
    foreign_keys=(
        ForeignKey(
            "category_parent", ("parent_category_id",), "category", ("category_id",)
        ),
    ),
    checks=(CheckConstraint("category_level", "level", "level IN (1, 2)"),),
)

SELLER = Table(
    "seller",
    fields=(
        Field("seller_id", ID),
        Field("seller_name", TEXT, max_length=150),
        Field("join_date", DAY),
        Field("seller_type", TEXT, max_length=50),
        Field("rating", RATING),
        Field("country", TEXT, max_length=50),
    ),
    unique_keys=(UniqueKey("pk_seller", ("seller_id",)),),
    checks=(CheckConstraint("seller_rating", "rating", "rating BETWEEN 0 AND 5"),),
)

CUSTOMER = Table(
    "shop_customer",
    fields=(
        Field("customer_id", ID),
        Field("customer_name", TEXT, max_length=150),
        Field("email", TEXT, max_length=180),
        Field("phone", TEXT, optional=True, max_length=20),
        Field("join_date", DAY),
        Field("country", TEXT, max_length=50),
        Field("created_at", TIME),
        Field("is_active", BooleanType(), default="true"),
    ),
    unique_keys=(
        UniqueKey("pk_shop_customer", ("customer_id",)),
        UniqueKey("uq_email", ("email",)),
    ),
)

PRODUCT = Table(
    "product",
    fields=(
        Field("product_id", ID),
        Field("product_name", TEXT, max_length=200),
        Field("category_id", ID),
        Field("brand_id", ID),
        Field("seller_id", ID),
        Field("price", STORED_MONEY),
        Field("discount_price", STORED_MONEY),
        Field("stock_qty", IntegerType()),
        Field("rating", RATING),
        Field("created_at", TIME),
        Field("is_active", BooleanType()),
    ),
    unique_keys=(UniqueKey("pk_product", ("product_id",)),),
    foreign_keys=(
        ForeignKey("product_category", ("category_id",), "category"),
        ForeignKey("product_brand", ("brand_id",), "brand"),
        ForeignKey("product_seller", ("seller_id",), "seller"),
    ),
    checks=(
        CheckConstraint("product_price", "price", "price > 0"),
        CheckConstraint(
            "product_discount_price",
            "discount_price",
            "discount_price > 0 AND discount_price <= price",
        ),
        CheckConstraint("product_stock_qty", "stock_qty", "stock_qty >= 0"),
        CheckConstraint("product_rating", "rating", "rating BETWEEN 0 AND 5"),
    ),
)

PROMOTION = Table(
    "promotion",
    fields=(
        Field("promotion_id", ID),
        Field("promotion_name", TEXT, max_length=100),
        Field("promotion_type", TEXT, max_length=50),
        Field("discount_type", TEXT, max_length=20),
        Field("discount_value", DecimalType(10, 2)),
        Field("start_date", DAY),
        Field("end_date", DAY),
    ),
    unique_keys=(UniqueKey("pk_promotion", ("promotion_id",)),),
    checks=(
        CheckConstraint(
            "promotion_discount_type",
            "discount_type",
            "discount_type IN ('percentage', 'fixed_amount')",
        ),
        CheckConstraint(
            "promotion_discount_value", "discount_value", "discount_value > 0"
        ),
        CheckConstraint("promotion_dates", "end_date", "end_date >= start_date"),
    ),
)

PROMOTION_PRODUCT = Table(
    "promotion_product",
    fields=(
        Field("promo_product_id", ID),
        Field("promotion_id", ID),
        Field("product_id", ID),
        Field("created_at", TIME),
    ),
    unique_keys=(
        UniqueKey("pk_promotion_product", ("promo_product_id",)),
        UniqueKey("uq_promotion_product", ("promotion_id", "product_id")),
    ),
    foreign_keys=(
        ForeignKey("link_promotion", ("promotion_id",), "promotion"),
        ForeignKey("link_product", ("product_id",), "product"),
    ),
)

ORDER = Table(
    "shop_order",
    fields=(
        Field("order_id", ID),
        Field("customer_id", ID),
        Field("order_date", TIME),
        Field("status", TEXT, max_length=20),
        Field("total_amount", STORED_MONEY, default="0"),
        Field("created_at", TIME),
    ),
    unique_keys=(
        UniqueKey("pk_order", ("order_id",)),
        UniqueKey("pk_order_partitioned", ("order_id", "order_date")),
    ),
    foreign_keys=(ForeignKey("order_customer", ("customer_id",), "shop_customer"),),
    checks=(
        CheckConstraint("order_status", "status", f"status IN {ORDER_STATUSES}"),
        CheckConstraint("order_total_amount", "total_amount", "total_amount >= 0"),
        CheckConstraint("order_created_at", "created_at", "created_at >= order_date"),
    ),
)

LINE = Table(
    "order_item",
    fields=(
        Field("order_item_id", ID),
        Field("order_id", ID),
        Field("product_id", ID),
        Field("order_date", TIME),
        Field("quantity", IntegerType()),
        Field("unit_price", STORED_MONEY),
        Field("subtotal", STORED_MONEY),
        Field("created_at", TIME),
    ),
    unique_keys=(
        UniqueKey("pk_line", ("order_item_id",)),
        UniqueKey("pk_line_partitioned", ("order_item_id", "order_date")),
    ),
    foreign_keys=(
        ForeignKey("line_product", ("product_id",), "product"),
        ForeignKey("line_order", ("order_id",), "shop_order"),
        ForeignKey("line_order_date", ("order_id", "order_date"), "shop_order"),
    ),
    checks=(
        CheckConstraint("line_quantity", "quantity", "quantity > 0"),
        CheckConstraint("line_unit_price", "unit_price", "unit_price > 0"),
        CheckConstraint(
            "line_subtotal", "subtotal", "subtotal = quantity * unit_price"
        ),
        CheckConstraint("line_created_at", "created_at", "created_at >= order_date"),
    ),
)

REVENUE_SNAPSHOT = Table(
    "monthly_revenue_snapshot",
    fields=(
        Field("snapshot_at", TIME, default="localtimestamp()"),
        Field("month_start", DAY),
        Field("order_count", LongType()),
        Field("units_sold", LongType()),
        Field("revenue", REPORTED_MONEY),
    ),
    unique_keys=(
        UniqueKey("pk_monthly_revenue_snapshot", ("snapshot_at", "month_start")),
    ),
)

# Every feed message has an arrival sequence number and timestamp. A redelivered message is an exact duplicate.
_ENVELOPE_FIELDS = (Field("feed_id", ID), Field("received_at", TIME))

ORDER_FEED = Table(
    "order_feed", (*_ENVELOPE_FIELDS, Field("changed_at", TIME), *ORDER.fields)
)
LINE_FEED = Table(
    "order_item_feed",
    (*_ENVELOPE_FIELDS, Field("order_item_id", ID, optional=True), *LINE.fields[1:]),
)
DIMENSION_FEED = Table(
    "dimension_feed",
    (
        *_ENVELOPE_FIELDS,
        Field("target_table", TEXT, optional=True),
        Field("product_id", ID, optional=True),
        Field("category_id", ID, optional=True),
        Field("brand_id", ID, optional=True),
        Field("seller_id", ID, optional=True),
        Field("payload", TEXT, optional=True),
    ),
)

# A table references only itself and tables in earlier tiers, so tables within a tier can be loaded concurrently.
DIMENSION_TIERS = (
    (BRAND, CATEGORY, SELLER, CUSTOMER, PROMOTION),
    (PRODUCT,),
    (PROMOTION_PRODUCT,),
)
DIMENSIONS = tuple(table for tier in DIMENSION_TIERS for table in tier)
FACTS = (ORDER, LINE)
STORED_TABLES = DIMENSIONS + FACTS
FEEDS = (ORDER_FEED, LINE_FEED, DIMENSION_FEED)
TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS, REVENUE_SNAPSHOT)}

# The monetary column summed as a control total to check a copy of the table for data loss.
CONTROL_TOTAL_COLUMNS = {
    ORDER.name: "total_amount",
    LINE.name: "subtotal",
    PRODUCT.name: "price",
}
