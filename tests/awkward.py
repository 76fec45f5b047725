"""A small dataset with a high rate of edge cases.

All data is synthetic, and the malformed text is intentional. Ties, nulls, duplicates and
late-arriving rows are common, and many orders have the same timestamp as a dimension change.
Keys are skewed: customer 1, product 1 and order 1 each account for about a third of their table.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from chronomart.functions.times import DAY_MS, midnight_ms

LOAD_DATES = [
    f"2025-{day}"
    for day in ("03-01", "03-02", "03-09", "04-23", "04-30", "05-01", "05-31")
]
NAMES = ["Ann", "ann", " Ann", "Zoë", "Zoë", "", None]
ADDRESSES = [
    "1 Elm, Ayr",
    "2 Oak,  AYR ",
    'Flat "A", 3\nAsh, Bude',
    "4 Yew, Élan",
    "no town",
    "5 Fir,",
    None,
]
TIERS = ["Basic", " basic", "Premium", "PREMIUM ", "Platinum", "Gold", " ", None]
CATEGORIES = ["Books", "books ", "Toys", "all", "", None]
PRICES = ["10.00", "12.00", "8.00", "11.99", "0.00", "-0.50", "0.05", "19999.00", None]
QUANTITIES = [1, 2, 3, 5, 40, 0, -2, None]
DAYS = [
    "2024-12-31",
    "2025-01-01",
    "2025-03-01",
    "2025-03-31",
    "2025-04-01",
    "2025-05-01",
    "2025-06-01",
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_id(max_id):
        return 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)

    def random_epoch_ms():
        if rng.random() < 0.05:
            return None
        small_offset = rng.randint(-9, 9) * 1000
        large_offset = rng.randint(-20, 20) * DAY_MS
        return midnight_ms(choice(DAYS)) + choice(
            [0, small_offset, small_offset, large_offset]
        )

    def random_timestamp():
        epoch_ms = random_epoch_ms()
        return epoch_ms and datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)

    def random_amount(numeric_type):
        value = choice(PRICES)
        return value and numeric_type(value)

    def random_customer():
        email = choice(
            [f"p{rng.randint(1, 400)}@shop.example"] * 9
            + [" P1@shop.example", "", None]
        )
        return (
            choice(NAMES),
            choice(NAMES[:2]),
            choice([email, None]),
            choice(ADDRESSES),
            choice(TIERS),
        )

    def random_customer_id():
        return choice([skewed_id(70)] * 9 + [None])

    def generate_rows(count, make_row):
        rows = [(*make_row(), choice(LOAD_DATES)) for _ in range(count)]
        duplicates = [
            (*row[:-1], choice([row[-1], *LOAD_DATES[:2]]))
            for row in rng.sample(rows, count // 8)
        ]
        return rows + duplicates

    def random_legacy_row():
        end_ms = random_epoch_ms() or 2534022144000
        return (
            rng.randint(1, 900),
            skewed_id(60),
            *random_customer(),
            random_epoch_ms(),
            end_ms,
            rng.random() < 0.3,
        )

    line_keys = sorted({(rng.randint(1, 330), skewed_id(45)) for _ in range(700)})
    return {
        "source_customers": [
            (key, *random_customer(), random_timestamp())
            for key in range(1, 66)
            if key % 7
        ],
        "source_products": [
            (
                key,
                choice(NAMES),
                choice(CATEGORIES),
                random_amount(Decimal),
                random_timestamp(),
            )
            for key in range(1, 44)
            if key % 7
        ],
        "source_orders": [
            (key, random_customer_id(), random_timestamp(), random_amount(Decimal))
            for key in range(1, 320)
        ],
        "source_order_details": [
            (*key, choice(QUANTITIES), random_amount(Decimal)) for key in line_keys
        ],
        "staging_customers": generate_rows(
            900, lambda: (skewed_id(60), *random_customer(), random_epoch_ms())
        ),
        "staging_products": generate_rows(
            900,
            lambda: (
                skewed_id(40),
                choice(NAMES[:2]),
                choice(CATEGORIES),
                random_amount(float),
                random_epoch_ms(),
            ),
        ),
        "staging_orders": generate_rows(
            600,
            lambda: (
                skewed_id(300),
                random_customer_id(),
                random_epoch_ms(),
                random_amount(float),
            ),
        ),
        "staging_order_details": generate_rows(
            1500,
            lambda: (
                skewed_id(310),
                skewed_id(45),
                choice(QUANTITIES),
                random_amount(float),
            ),
        ),
        "legacy_dim_customers": generate_rows(700, random_legacy_row),
        "import_tracking": [
            ("customers", "2025-05-01 00:00:00", "2025-05-29"),
            ("products", "last tuesday", "2025-05-29"),
            ("orders", "2025-04-01 00:00:00", "2025-05-29"),
            ("order_details", "99", "2025-05-29"),
        ],
    }
