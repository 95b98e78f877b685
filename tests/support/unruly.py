"""Generate an export that violates as many rules as possible. All data, including corrupt payloads, is synthetic.

IDs are sparse, negative or wider than 32 bits. The data is heavily skewed towards a single order, product,
customer, phone and message. Timestamps fall on month boundaries and in the US daylight saving time gap.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from orderloom.model.business import ORDER_STATUSES
from tests.support.shop import customer_payload, product_payload

NAMES = [
    "plain",
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "dos\r\nend",
    "tab\t",
    "é",
    "é",
    "🛒" * 50,
    "\\N",
]
STATUSES = [*ORDER_STATUSES, *["PAID", "DELIVERED", "PLACED"] * 2, "paid", "PAID ", ""]
EDGE_TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
    datetime(2025, 5, 31, 23, 59, 59, 500000),
    datetime(2025, 6, 1),
    datetime(1969, 12, 31, 23),
    datetime(2052, 2, 29),
]
BAD_NUMBERS = ["", " 1", "1\n", "1e2", "+1", ".5", "1.", "١٢"]
BAD_NUMBERS += ["-5", "0", "2.5", "0.004", "9.95", "9999999999.995", None]
BAD_TIMES = ["2025-02-30 00:00:00", "2025-03-09 02:30:00", "2025-01-01T00:00:00"]
BAD_TIMES += ["2025-01-01 24:00:00", "2025-01-01", None]
BAD_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "{}",
    "{'price': '1'}",
    product_payload()[:-1],
    product_payload() + " x",
]
UNKNOWN_ID = 777_777


class DirtyShopGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.ids = {
            entity: [
                -3,
                0,
                *sorted(self.random.sample(range(1, 5000), count - 3)),
                2**40,
            ]
            for entity, count in dict(
                brand=5, seller=7, promotion=12, customer=90, product=170, order=600
            ).items()
        }
        self.ids["category"] = list(range(1, 9))

    def one_in(self, odds: int) -> bool:
        return self.random.randrange(odds) == 0

    def mostly(self, default, *alternatives, odds: int = 12):
        return self.random.choice(alternatives) if self.one_in(odds) else default

    def some_id(self, entity: str) -> int:
        """Sample a skewed ID: the lowest ID a third of the time, and occasionally an unknown ID."""
        ids = self.ids[entity]
        return (
            ids[0]
            if self.one_in(3)
            else self.mostly(self.random.choice(ids), UNKNOWN_ID, odds=25)
        )

    def name(self) -> str:
        return self.random.choice(NAMES)

    def price(self) -> Decimal:
        return Decimal(self.random.randrange(100, 90_000)) / 100

    def moment(
        self, start: datetime = datetime(2024, 12, 1), days: int = 200
    ) -> datetime:
        return start + timedelta(minutes=30 * self.random.randrange(48 * days))

    def dimensions(self) -> dict[str, list[dict]]:
        parent_ids = {1: None, 2: None, 3: 1, 4: 1, 5: 3, 6: 6, 7: UNKNOWN_ID, 8: None}
        start_dates = [
            date(2025, 1, 1) + timedelta(days=12 * index) for index in range(12)
        ]
        return {
            "brand": [
                {
                    "brand_id": brand_id,
                    "brand_name": self.name() if brand_id else "x" * 101,
                    "country": self.mostly("A", None, odds=2),
                }
                for brand_id in self.ids["brand"]
            ],
            "category": [
                {
                    "category_id": category_id,
                    "category_name": self.name(),
                    "parent_category_id": parent_id,
                    "level": 3 if category_id == 5 else 2,
                }
                for category_id, parent_id in parent_ids.items()
            ],
            "seller": [
                {
                    "seller_id": seller_id,
                    "seller_name": self.name(),
                    "rating": 5 if seller_id else "5.1",
                }
                for seller_id in self.ids["seller"]
            ],
            "shop_customer": [
                self.customer(index, key)
                for index, key in enumerate(self.ids["customer"])
            ],
            "product": [self.product(product_id) for product_id in self.ids["product"]],
            "promotion": [
                {
                    "promotion_id": promotion_id,
                    "discount_type": [
                        "percentage",
                        "fixed_amount",
                        "percentage",
                        "Percentage",
                    ][index % 4],
                    "discount_value": ["12.50", "150.00", "50.00", "12.50", "0.00"][
                        index % 5
                    ],
                    "start_date": start_date,
                    "end_date": start_date
                    + timedelta(days=[45, 60, 0, 30, 40, -3][index % 6]),
                }
                for index, (promotion_id, start_date) in enumerate(
                    zip(self.ids["promotion"], start_dates)
                )
            ],
            "promotion_product": [
                {
                    "promotion_id": self.some_id("promotion"),
                    "product_id": self.some_id("product"),
                }
                for _ in range(200)
            ],
        }

    def customer(self, index: int, customer_id: int) -> dict:
        """Generate a customer sharing an email with one adjacent account and a phone with the other, forming chains."""
        email = f"person{index // 2}@shop.example"
        phone = f"{(index + 1) // 2:04d}"
        email_variant = f" {email.upper()}" if index % 2 else email
        return {
            "customer_id": customer_id,
            "customer_name": self.name(),
            "email": self.mostly(
                email_variant, email, "", "  ", "É@x.example", "é@x.example"
            ),
            "phone": (
                "555"
                if index > 60
                else self.mostly(
                    f"({phone})" if index % 2 else phone, None, "", "00-00"
                )
            ),
            "country": self.mostly("A", "B", "x" * 51),
            "is_active": self.one_in(2),
        }

    def product(self, product_id: int) -> dict:
        price = self.mostly(self.price(), 0, -1)
        return {
            "product_id": product_id,
            "product_name": self.name(),
            **{
                f"{entity}_id": self.some_id(entity)
                for entity in ("category", "brand", "seller")
            },
            "price": price,
            "discount_price": self.mostly(price, price + 1, 0),
            "stock_qty": self.mostly(self.random.randrange(500), -7, 2**31 - 1),
            "rating": self.mostly("4.5", "-0.1", "9.9"),
        }

    def line(self, order: dict, product_id: int, quantity: int) -> dict:
        price = self.mostly(self.price(), 0, Decimal("-2.50"), odds=30)
        date_offset = self.mostly(
            timedelta(), timedelta(microseconds=1), timedelta(days=-1), odds=30
        )
        order_date = order["order_date"] + date_offset
        return {
            "order_id": order["order_id"],
            "product_id": product_id,
            "order_date": order_date,
            "quantity": quantity,
            "unit_price": price,
            "subtotal": self.mostly(price * quantity, Decimal("1.01"), odds=30),
            "created_at": order_date + timedelta(days=self.mostly(0, 50, -1)),
        }

    def facts(self) -> dict[str, list[dict]]:
        orders, lines, basket = [], [], []
        for index, order_id in enumerate(self.ids["order"]):
            customer_id = self.some_id("customer")
            order_date = self.mostly(self.moment(), *EDGE_TIMES, odds=8)
            if index > 5 and self.one_in(8):
                gap = timedelta(seconds=self.random.choice([0, 30, 60, 60.000001]))
                customer_id = orders[-1]["customer_id"]
                order_date = orders[-1]["order_date"] + gap
            else:
                products = [
                    self.some_id("product") for _ in range(self.random.randrange(6))
                ]
                products += self.mostly(
                    [], self.ids["product"][5:9], self.ids["product"][7:10], odds=4
                )
                products = self.ids["product"][index * 5 :] if index < 4 else products
                basket = [
                    (product, self.mostly(self.random.randint(1, 4), 0, -2, odds=30))
                    for product in products
                ]
            order = {
                "order_id": order_id,
                "customer_id": customer_id,
                "order_date": order_date,
            }
            order_lines = [self.line(order, *item) for item in basket]
            order["status"] = "PAID" if index < 4 else self.random.choice(STATUSES)
            order["total_amount"] = self.mostly(
                sum(line["subtotal"] for line in order_lines), -1, 0, "9999999999.99"
            )
            order["created_at"] = order_date + timedelta(days=self.mostly(0, 45, -1))
            orders.append(order)
            lines += order_lines
        lines += [
            {**line, "order_id": order_id}
            for line in lines[:3]
            for order_id in (-99, UNKNOWN_ID, 2**41)
        ]
        lines += [
            {**lines[0], "subtotal": "9999999999.99", "order_item_id": 2**35 + offset}
            for offset in range(2)
        ]
        return {"shop_order": orders, "order_item": lines}

    def deliver(self, messages: list[dict], optional: list[str]) -> list[dict]:
        """Assign feed IDs, inject nulls, add duplicates heavily skewed towards one message, and shuffle."""
        for index, message in enumerate(messages):
            message["feed_id"] = 3 * index + (2**33 if index % 2 else 0)
            message.setdefault(
                "received_at", self.moment(datetime(2025, 6, 30, 18), days=1)
            )
            if self.one_in(8):
                message[self.random.choice(optional)] = None
        deliveries = (
            messages
            + self.random.sample(messages, 20)
            + messages[:1] * (len(messages) // 2)
        )
        return self.random.sample(deliveries, len(deliveries))

    def order_message(self, orders: list[dict]) -> dict:
        order = orders[0] if self.one_in(3) else self.random.choice(orders)
        return {
            **order,
            "changed_at": self.moment(datetime(2025, 6, 28), days=4)
            + timedelta(microseconds=self.mostly(0, 1)),
            "order_date": self.mostly(
                order["order_date"], order["order_date"] - timedelta(days=40), odds=6
            ),
            "status": self.mostly(self.random.choice(STATUSES), "x" * 3000, odds=40),
        }

    def line_message(self, orders: list[dict]) -> dict:
        line = self.line(
            orders[0] if self.one_in(3) else self.random.choice(orders),
            self.some_id("product"),
            2,
        )
        candidate_ids = [
            None,
            self.random.randrange(9000, 9200),
            self.mostly(2**36, 5, odds=2),
        ]
        return {
            **line,
            "order_item_id": self.random.choice(candidate_ids),
            "quantity": self.mostly(2, 0, 2**31 - 1),
            "order_id": self.mostly(line["order_id"], -99, odds=30),
        }

    def product_message(self) -> dict:
        overrides = [
            {name: self.random.choice(BAD_NUMBERS)}
            for name in ("price", "discount_price", "stock_qty", "rating")
        ]
        overrides += [
            {"created_at": self.random.choice(BAD_TIMES)},
            {"note": "ignored"},
        ]
        overrides += [{"product_name": "🛒" * self.random.choice([200, 201])}]
        overrides += [{"is_active": self.random.choice(["FALSE", "1", None])}]
        payload = product_payload(
            **{"price": str(self.price()), **self.mostly({}, *overrides, odds=2)}
        )
        return {
            "target_table": self.mostly("product", "Product"),
            "received_at": self.mostly(self.moment(), *EDGE_TIMES, odds=3),
            **{
                f"{entity}_id": self.some_id(entity)
                for entity in ("product", "category", "brand", "seller")
            },
            "payload": self.mostly(payload, *BAD_PAYLOADS),
        }

    def customer_message(self) -> dict:
        overrides = [
            {"is_active": None},
            {"is_active": "False"},
            {"phone": ""},
            {"phone": "1" * 21},
            {"phone": None},
        ]
        overrides += [
            {"join_date": "2025-6-1"},
            {"country": None},
            {"created_at": self.random.choice(BAD_TIMES)},
        ]
        email = f"person{self.random.randrange(35, 110)}@shop.example"
        payload = customer_payload(email, **self.mostly({}, *overrides, odds=2))
        null_ids = dict.fromkeys(["product_id", "category_id", "brand_id", "seller_id"])
        return {
            "target_table": "customer",
            **null_ids,
            "payload": self.mostly(payload, *BAD_PAYLOADS),
        }

    def tables(self) -> dict[str, list[dict]]:
        base_tables = {**self.dimensions(), **self.facts()}
        feed_orders = base_tables["shop_order"][10:70]
        feed_orders += [
            {**order, "order_id": order["order_id"] + 10_000} for order in feed_orders
        ]
        dimension_messages = [
            self.customer_message() if self.one_in(3) else self.product_message()
            for _ in range(500)
        ]
        line_columns = list(base_tables["order_item"][0])
        return {
            **base_tables,
            "order_feed": self.deliver(
                [self.order_message(feed_orders) for _ in range(400)],
                list(feed_orders[0]),
            ),
            "order_item_feed": self.deliver(
                [self.line_message(feed_orders) for _ in range(400)], line_columns
            ),
            "dimension_feed": self.deliver(
                dimension_messages, ["target_table", "product_id", "brand_id"]
            ),
        }
