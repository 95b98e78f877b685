"""Helpers for building small test exports from row dicts. All names, emails and phone numbers are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from orderloom.model.tables import TABLES

NOON = "2025-03-10 12:00:00"
ARRIVAL = "2025-06-10 12:00:00"

# Valid defaults for columns that a test omits. Other columns default to 1.
_DEFAULTS = {
    **dict.fromkeys(
        ["brand_name", "category_name", "seller_name", "customer_name"], "Sample"
    ),
    **dict.fromkeys(
        ["product_name", "promotion_name", "promotion_type", "seller_type", "country"],
        "Sample",
    ),
    **dict.fromkeys(["join_date", "start_date", "end_date"], "2025-01-01"),
    **dict.fromkeys(["received_at", "changed_at"], ARRIVAL),
    **dict.fromkeys(["parent_category_id", "phone", "target_table", "payload"]),
    "order_date": NOON,
    "status": "PAID",
    "discount_type": "percentage",
    "is_active": True,
}
_PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def fill_row_defaults(table: str, rows: list[dict]) -> list[dict]:
    """Fill missing columns with defaults and parse dates, timestamps and decimals. Default IDs start at 1."""
    filled_rows = []
    for row_number, overrides in enumerate(rows, 1):
        row_defaults = {
            TABLES[table].id_column: row_number,
            "email": f"shopper{row_number}@shop.example",
            "created_at": overrides.get("order_date") or NOON,
        }
        values = {**_DEFAULTS, **row_defaults, **overrides}
        row = {}
        for field in TABLES[table].fields:
            value = values.get(field.name, 1)
            parser = _PARSERS_BY_TYPE.get(type(field.type))
            row[field.name] = (
                parser(str(value)) if parser and value is not None else value
            )
        filled_rows.append(row)
    return filled_rows


def add_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to an export table so streaming readers never see a partial write."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        fill_row_defaults(table, rows), to_arrow_schema(TABLES[table].schema)
    )
    pq.write_table(arrow_table, table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_shop_export(folder: Path, **tables: list[dict]) -> str:
    """Write an export from the given rows, creating empty tables for any that are omitted."""
    for table in TABLES:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def product_payload(**overrides) -> str:
    defaults = {
        "product_name": "Lamp",
        "price": "10.00",
        "discount_price": "9.00",
        "stock_qty": "5",
        "rating": "4.0",
    }
    return json.dumps(
        {**defaults, "created_at": NOON, "is_active": "true", **overrides}
    )


def customer_payload(email: str, **overrides) -> str:
    defaults = {
        "customer_name": "Sample",
        "join_date": "2025-06-01",
        "country": "Sample",
        "created_at": ARRIVAL,
    }
    return json.dumps({**defaults, "email": email, **overrides})


def make_small_shop() -> dict[str, list[dict]]:
    """Build a consistent five-order dataset that is small enough to verify by hand.

    Covers month boundaries, ties and half-cent rounding.
    """
    prices = {1: "10.00", 2: "10.00", 3: "5.01", 4: "100.00", 5: "7.00"}
    products = rows_to_dicts(
        "seller_id brand_id category_id",
        (1, 1, 1),
        (1, 1, 6),
        (2, 1, 6),
        (2, 2, 1),
        (3, 2, 6),
    )
    orders = rows_to_dicts(
        "order_id customer_id order_date status total_amount",
        (1, 1, "2025-01-31 23:59:59", "PAID", "45.01"),
        (2, 2, "2025-02-01 00:00:00", "DELIVERED", "50.02"),
        (3, 1, "2025-03-01 00:00:00", "CANCELLED", "107.00"),
        (4, 2, "2025-03-31 23:59:59", "PLACED", "20.00"),
        (5, 1, "2025-06-01 00:00:00", "SHIPPED", "107.00"),
    )
    baskets = [{1: 4, 3: 1}, {2: 4, 3: 2}, {4: 1, 5: 1}, {1: 1, 2: 1}, {4: 1, 5: 1}]
    return {
        "brand": [{}, {}],
        "seller": [{}, {}, {}],
        "shop_customer": [{}, {}],
        "category": [{}, {"category_id": 6, "parent_category_id": 1, "level": 2}],
        "product": [
            {**product, "price": price}
            for product, price in zip(products, prices.values())
        ],
        "shop_order": orders,
        "order_item": [
            {
                "order_id": order["order_id"],
                "order_date": order["order_date"],
                "product_id": product_id,
                "quantity": quantity,
                "unit_price": prices[product_id],
                "subtotal": quantity * Decimal(prices[product_id]),
            }
            for order, basket in zip(orders, baskets)
            for product_id, quantity in basket.items()
        ],
    }
