"""A small shop dataset covering edge cases. All names, addresses and corrupt values are synthetic.

Includes nulls, ties, orphan rows, negative and 64-bit IDs, months without sales, and hot customer, product and order keys.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal
from random import Random

from ordermill.schema import BASE_TABLES, ORDERS
from tests.support import Tables

CUSTOMER_NAMES = [
    "Ann Lee",
    " ann lee ",
    "Bo, Jr.",
    'Cy "Doc"',
    "Di\nc/o",
    "Ed\r\nEast",
    "Fé 🌿",
    "FÉ 🌿",
    "G\\",
    "NULL",
    "",
    " ",
]
LABELS = ["North", "North", "South", "north", "North ", "Île", "𝒳", "ｚ", "", None]
STATUSES = (
    ["Completed"] * 12 + ["Returned"] * 3 + ["Cancelled", "completed", "Completed "]
)
AMOUNTS = [
    Decimal(text)
    for text in (
        "0.00",
        "0.01",
        "10.00",
        "10.00",
        "19.99",
        "20.05",
        "-10.00",
        "1234567.89",
    )
]
CORRUPT_VALUES = [
    "",
    None,
    "n/a",
    " 7",
    "7\n",
    "+7",
    "1e3",
    "12,50",
    "9.999",
    "5.",
    "NaN",
    "４２",
    "9" * 20,
    "2147483648",
]
CORRUPT_VALUES += [
    "2025-02-30",
    "2025-3-7",
    "0000-01-01",
    "2025-03-07 10:15:00",
    "007",
    "-0",
    '"',
]
HEADERS = [
    ORDERS.columns,
    ORDERS.columns[::-1],
    ORDERS.columns[:-1],
    ORDERS.columns[1:],
    ["note, if any", *ORDERS.columns[:4], "discount_pct"],
]
MONTHS = [(2023, 2), (2024, 2), (2024, 6), (2024, 7), (2024, 8)]
MONTHS += [(2025, month) for month in (1, 3, 6, 7, 9, 10, 11, 12)]
CUSTOMER_IDS = [-(2**63), -5, 0, *range(1, 58), 2**63 - 1]
PRODUCT_IDS = [-3, *range(1, 24), 2**40]
UNKNOWN_ID = 7777
BUNDLES = [
    [1],
    [1],
    [1, 2, 3],
    [1, 2, 3, 4],
    [5, 6],
    [6, 7],
    [7, 7],
    [-3, 10, UNKNOWN_ID],
    [],
]


def generate_edge_case_tables(seed: int = 7) -> Tables:
    rng = Random(seed)
    choice = rng.choice
    categories = ["Electronics", "electronics", "A, B", ""]
    orders, lines = _generate_orders_and_lines(rng)
    tables = {
        "customers": _generate_customers(rng),
        "products": [
            (
                key,
                choice(CUSTOMER_NAMES),
                choice(categories),
                choice(AMOUNTS),
                choice(AMOUNTS),
            )
            for key in PRODUCT_IDS
        ],
        "shop_orders": orders,
        "order_items": lines,
    }
    tables |= {
        table.export_name: _generate_raw_export(tables[table.name], rng)
        for table in BASE_TABLES
    }
    costs = [
        (
            key,
            choice([1, choice(PRODUCT_IDS), UNKNOWN_ID]),
            _random_date(rng),
            choice(AMOUNTS),
        )
        for key in range(60)
    ]
    changed_ids = [
        choice([3, rng.randrange(40), rng.randrange(320, 340)]) for _ in range(240)
    ]
    return tables | {
        "order_csv": _generate_csv_records(tables["raw_orders"], rng),
        "order_changes": _generate_change_events(
            [_generate_order(key, rng) for key in changed_ids], rng
        ),
        "cost_changes": costs + costs[:5],
    }


def _random_date(rng: Random) -> dt.date:
    return dt.date(*rng.choice(MONTHS), 1) + dt.timedelta(
        days=rng.choice([0, 0, 1, 6, 7, 27])
    )


def _generate_customers(rng: Random) -> list[tuple]:
    choice = rng.choice
    emails = ["", " ", "no+at.example.com", *["shared@example.com"] * 3]
    emails += [
        f"{choice(['user', 'USER', ' user'])}{tag // 2}+{tag}@example.com"
        for tag in range(len(CUSTOMER_IDS))
    ]
    return [
        (
            customer_id,
            choice(CUSTOMER_NAMES),
            email,
            choice([None, -1, 30, 30]),
            *rng.choices(LABELS, k=3),
            signup_date,
        )
        for customer_id, email in zip(CUSTOMER_IDS, emails)
        for signup_date in rng.choices([_random_date(rng), None], [6, 1])
    ]


def _generate_order(order_id: int, rng: Random) -> tuple:
    choice = rng.choice
    customer_id = choice([1, choice([*CUSTOMER_IDS, UNKNOWN_ID]), choice(CUSTOMER_IDS)])
    return (
        order_id,
        customer_id,
        _random_date(rng),
        choice(STATUSES),
        choice(LABELS),
        choice([None, 0, 0, 5, 100]),
    )


def _generate_orders_and_lines(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate orders and line items. Order 1 is a bulk order; duplicates of earlier orders get IDs starting at 1000."""
    choice = rng.choice
    orders = [_generate_order(key, rng) for key in [-1, *range(2, 330), 2**62]]
    baskets = {
        order[0]: choice(BUNDLES) + rng.sample(PRODUCT_IDS[:-2], choice([0, 0, 1, 2]))
        for order in orders
    }
    orders.append((1, 2, _random_date(rng), "Completed", None, 0))
    baskets |= {1: [*PRODUCT_IDS[1:], *range(100, 300)], UNKNOWN_ID: [1, 2]}
    lines = [
        (
            order_id,
            product_id,
            choice([1, 1, 2, 0, -1]),
            choice(AMOUNTS),
            choice([None, 0, 5]),
            choice(AMOUNTS),
        )
        for order_id, product_ids in baskets.items()
        for product_id in product_ids
    ]
    for duplicate_id, original in enumerate(orders[:12] + orders[:3], start=1000):
        orders.append((duplicate_id, *original[1:3], choice(STATUSES), *original[4:]))
        lines += [
            (duplicate_id, *line[1:])
            for line in reversed(lines)
            if line[0] == original[0]
        ]
    return orders, [(item_id, *line) for item_id, line in enumerate(lines, start=-2)]


def _generate_raw_export(rows: list[tuple], rng: Random) -> list[tuple]:
    """Convert values to strings, corrupting some and duplicating some rows under the same, another row's or a new key."""

    def to_raw_value(value: object) -> str | None:
        if rng.random() < 0.03:
            return rng.choice(CORRUPT_VALUES)
        return None if value is None else str(value)

    duplicates = rng.sample(rows, len(rows) // 5)
    rows = rows + [
        (rng.choice([row[0], rng.choice(rows)[0], 4242]), *row[1:])
        for row in duplicates
    ]
    return [
        (row_no, *map(to_raw_value, row))
        for row_no, row in zip(rng.sample(range(10**6), len(rows)), rows)
    ]


def _generate_csv_records(raw_orders: list[tuple], rng: Random) -> list[tuple]:
    def format_csv_row(fields: list, quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = []
    for row_no, *values in raw_orders:
        header, quoting = rng.choice(HEADERS), rng.choice(
            [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        )
        fields = [
            dict(zip(ORDERS.columns, values)).get(name, rng.choice(CUSTOMER_NAMES))
            for name in header
        ]
        fields = rng.choice([fields] * 12 + [fields[1:], [*fields, ""], [], header])
        file_name = rng.choice(["a.csv", "a.csv", "A.csv", "b.csv"])
        records.append(
            (
                row_no,
                file_name,
                format_csv_row(header, quoting),
                format_csv_row(fields, quoting),
            )
        )
    return records


def _generate_change_events(orders: list[tuple], rng: Random) -> list[tuple]:
    """Generate CDC events with tied timestamps, gaps of exactly and just over 24 and 720 hours, and redeliveries."""
    microsecond = dt.timedelta(microseconds=1)
    events = []
    for change_id, order in enumerate(orders):
        hours = rng.choice([0, 0, 1, 24, 360, 720, 721, 1440])
        changed_at = (
            dt.datetime(2025, 3, 9, 2, 30)
            + dt.timedelta(hours=hours)
            + rng.choice([0, 0, 1]) * microsecond
        )
        delay = (
            dt.timedelta(hours=rng.choice([0, 0, 24, 400]))
            + rng.choice([0, 1]) * microsecond
        )
        op = rng.choice(["insert", "insert", "update", "update", "delete", "DELETE"])
        status = "Returned" if op == "update" and rng.random() < 0.5 else order[3]
        events.append(
            (
                change_id,
                op,
                *order[:3],
                status,
                *order[4:],
                changed_at,
                changed_at + delay,
            )
        )
    events += rng.choices(events, k=30) + events[:1] * 20
    rng.shuffle(events)
    return events
