"""A small synthetic shop dataset covering the edge cases that the library must handle.

The data is skewed: one product has a third of the rows, half of those on a single day. IDs exercise
CSV escaping and sort order, every nullable column has nulls, and amounts may be zero or negative.
"""

import json
import random

from pricewright import schemas
from tests.support import day, make_timestamp, write_table

HOT_PRODUCT_ID = "best seller"
PRODUCTS = [
    HOT_PRODUCT_ID,
    "",
    " padded ",
    "007",
    "1e3",
    'a,"b"',
    "two\r\nlines",
    "Zoë",
    "Ａ",
    "😀",
    "null",
]
PRODUCTS += [f"p{i:02d}" for i in range(14)]
INPUT_TABLES = (
    *schemas.ORDER_TABLES,
    *schemas.CATALOG_TABLES,
    *schemas.CORE_TABLES,
    schemas.ORDER_FILE_LINES,
    schemas.INVENTORY_UPDATES,
    schemas.QUOTE_REQUESTS,
    schemas.QUOTE_MESSAGES,
)


class _EdgeCaseShopGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.level = {product: self.random.uniform(4, 300) for product in PRODUCTS}
        self.volume = {product: self.random.uniform(3, 130) for product in PRODUCTS}
        self.exponent = {
            product: self.random.uniform(-2.6, 0.2) for product in PRODUCTS
        }

    def rarely(self, default, *edge_cases, chance=0.03):
        return (
            self.random.choice(edge_cases) if self.random.random() < chance else default
        )

    def product(self):
        return (
            HOT_PRODUCT_ID
            if self.random.random() < 1 / 3
            else self.random.choice(PRODUCTS)
        )

    def price(self, product, digits=2):
        multiplier = self.random.choice([0.85, 0.93, 1, 1, 1.06, 1.15])
        return round(self.level[product] * multiplier, digits)

    def with_copies(self, rows):
        return rows + self.random.sample(rows, len(rows) // 10)

    def sales_history(self):
        rows = []
        for sale_id in self.random.sample(range(-(10**15), 10**15), 2400):
            product = self.product()
            price = self.price(product, self.rarely(2, 4, chance=0.2))
            units = (
                self.volume[product]
                * (price / self.level[product]) ** self.exponent[product]
            )
            units = self.rarely(
                round(units * self.random.uniform(0.85, 1.15)), 0, -2, chance=0.01
            )
            if product in ("p00", "p01", "p02"):
                price = self.rarely(price, None, 0.0, -price)
                units = self.rarely(units, None)
            price = 25.0 if product == "p03" else price
            units = 4 if product == "p04" else units
            is_peak_day = product == HOT_PRODUCT_ID and self.random.random() < 0.5
            launch_day = 385 if product == "p05" else 0
            sale_date = day(
                200 if is_peak_day else self.random.randrange(launch_day, 400)
            )
            status = self.rarely("no", "yes", " YES ", "", None, chance=0.3)
            rows.append(
                (
                    sale_id,
                    self.rarely(sale_date, None),
                    self.rarely(product, None),
                    units,
                    price,
                    status,
                )
            )
        duplicates = [(10**16 + i, *row[1:]) for i, row in enumerate(rows[:60])]
        return [
            *rows,
            *duplicates,
            (1, day(1), "given away", 3, 2.0, "no"),
            (2, day(2), "given away", 9, 0.004, "no"),
            (3, None, "never dated", 1, 5.0, "no"),
            (4, day(399), "never priced", None, None, None),
        ]

    def competitor_intelligence(self):
        names = ["Acme", " ACME ", "Écho", "ÉCHO", "echo", "Жар", "", "  ", None]
        rows = []
        for intel_id in self.random.sample(range(10**6), 450):
            product = self.product()
            price = round(self.price(product) * self.random.uniform(0.9, 1.1), 2)
            price = (
                None
                if product == "p06"
                else self.rarely(price, None, 0.0, -1.0, price * 100)
            )
            observed_at = self.rarely(
                make_timestamp(self.random.randrange(1600) / 4), None
            )
            product = self.rarely(product, None, "unheard of")
            rows.append(
                (intel_id, product, self.random.choice(names), price, observed_at)
            )
        return [row for row in rows if row[1] != "p07"]

    def stock(self, product):
        cost = round(self.level[product] * self.random.uniform(0.4, 1.05), 2)
        return (
            self.rarely(self.random.randrange(1, 900), None, 0, -5, chance=0.2),
            self.rarely(cost, None, 0.0, chance=0.15),
            self.rarely(300, None, chance=0.2),
        )

    def inventory_cost(self):
        return [(product, *self.stock(product)) for product in PRODUCTS[:-2]]

    def inventory_updates(self):
        rows = []
        for update_id in range(60):
            product = self.product()
            is_deleted = self.rarely(False, True, None, chance=0.3)
            updated_at = self.rarely(
                make_timestamp(self.random.randrange(5)), None, chance=0.1
            )
            stock = (None, None, None) if is_deleted else self.stock(product)
            product = self.rarely(product, None, "brand new", chance=0.1)
            rows.append((update_id, product, updated_at, is_deleted, *stock))
        return self.with_copies(rows)

    def products(self):
        categories = ["casa", "lar", "CASA", "casa ", "jardim", "sem nome", None]
        return [
            (product, self.random.choice(categories))
            for product in [*PRODUCTS[:-1], "unsold"]
        ]

    def category_translation(self):
        return [
            ("casa", "home"),
            ("lar", "home"),
            ("jardim", "garden"),
            ("sem nome", None),
        ]

    def order_headers(self):
        return [
            (
                f"o{i}",
                self.rarely("delivered", None),
                self.rarely(make_timestamp(i / 7.3), None),
            )
            for i in range(2000)
        ]

    def order_items(self):
        rows = []
        for _ in range(2500):
            product = self.product()
            rows.append(
                (
                    f"o{self.random.randrange(2050)}",
                    self.rarely(self.random.randrange(1, 3), None),
                    self.rarely(product, None),
                    self.rarely(self.price(product), None, 0.0, -3.5, chance=0.004),
                )
            )
        return self.with_copies(rows) + [("o5", 1, HOT_PRODUCT_ID, 9.99)] * 1200

    def order_file_lines(self):
        malformed_lines = [
            "",
            "\r",
            "o1,1,p08",
            "o1,x,p08,1,",
            ",1,p08,1,",
            'o1,1,"p08,1,',
            "o1,1,p08,1,5,",
        ]
        rows = []
        for i in range(240):
            product = self.random.choice(PRODUCTS[-8:])
            fields = [
                f"o{self.random.randrange(150)}",
                self.random.randrange(1, 4),
                product,
            ]
            fields += [self.rarely(self.price(product, 3), ""), '"a, ""b"""']
            line = self.rarely(",".join(map(str, fields)), *malformed_lines, chance=0.2)
            rows.append((f"drop_{i % 3}.csv", i // 3 + 1, line))
        return rows

    def request(self):
        product = self.product()
        price = self.rarely(
            self.price(product, 3), None, None, 0.0, -4.0, 0.004, chance=0.5
        )
        return self.rarely(product, None, None, "P00", "given away", chance=0.3), price

    def quote_requests(self):
        return self.with_copies(
            [(i, make_timestamp(i), *self.request()) for i in range(400)]
        )

    def quote_messages(self):
        rows = []
        for i in range(400):
            body = json.dumps(
                dict(zip(("product_id", "current_price"), self.request()))
            )
            truncated_body = body[:-3]
            invalid_price_body = '{"product_id": "p00", "current_price": "ten"}'
            body = self.rarely(
                body,
                None,
                "",
                f"[{body}]",
                truncated_body,
                invalid_price_body,
                chance=0.15,
            )
            rows.append((i, make_timestamp(i), body))
        return self.with_copies(rows)


def write_edge_case_shop(data_dir) -> None:
    generator = _EdgeCaseShopGenerator()
    for table in INPUT_TABLES:
        rows = getattr(generator, table.name)()
        generator.random.shuffle(rows)
        write_table(data_dir, table, rows[::2], "even")
        write_table(data_dir, table, rows[1::2], "odd")


def write_empty_shop(data_dir) -> None:
    for table in INPUT_TABLES:
        write_table(data_dir, table, [])
