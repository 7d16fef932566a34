"""Synthetic shop dataset, small enough to calculate expected results by hand.

Covers these edge cases: a customer without orders, a null region, a Completed order without line items, a fully
discounted line item, a month without sales, tied purchase frequencies, and a Cancelled order dated after the last sale.
"""

from __future__ import annotations

from decimal import Decimal

from tests.support import day

EXAMPLE_TABLES = {
    "customers": [
        (1, "Ada", "ada@example.com", 30, "F", "North", "Email", day("2024-01-05")),
        (2, "Ben", "ben@example.com", 41, "M", "North", "Direct", day("2024-01-20")),
        (3, "Cy", "cy@example.com", 25, "Other", "South", "Email", day("2024-02-02")),
        (4, "Di", "di@example.com", 58, "F", "South", "Direct", day("2024-02-10")),
        (5, "Ed", "ed@example.com", 36, "M", None, "Email", day("2024-04-01")),
        (6, "Flo", "flo@example.com", 19, "F", "West", "Referral", day("2024-04-03")),
    ],
    "products": [
        (1, "Lamp", "Home", Decimal(100), Decimal(60)),
        (2, "Mug", "Home", Decimal(10), Decimal(4)),
        (3, "Atlas", "Books", Decimal(20), Decimal(14)),
    ],
    "shop_orders": [
        (1, 1, day("2024-01-10"), "Completed", "Card", 0),
        (2, 2, day("2024-01-25"), "Completed", "Wallet", 10),
        (3, 1, day("2024-02-14"), "Completed", "Card", 0),
        (4, 3, day("2024-02-20"), "Completed", "Wallet", 0),
        (5, 4, day("2024-03-05"), "Returned", "Wallet", 0),
        (6, 4, day("2024-04-02"), "Completed", "Card", 100),
        (7, 5, day("2024-04-10"), "Completed", "Wallet", 0),
        (8, 1, day("2024-04-30"), "Completed", "Card", 0),
        (9, 2, day("2024-05-01"), "Cancelled", "Wallet", 0),
    ],
    "order_items": [
        (1, 1, 1, 1, Decimal(100), 0, Decimal(100)),
        (2, 1, 2, 2, Decimal(10), 0, Decimal(20)),
        (3, 2, 1, 2, Decimal(100), 10, Decimal(180)),
        (4, 3, 3, 1, Decimal(20), 0, Decimal(20)),
        (5, 4, 2, 3, Decimal(10), 0, Decimal(30)),
        (6, 4, 3, 2, Decimal(20), 0, Decimal(40)),
        (7, 5, 1, 1, Decimal(100), 0, Decimal(100)),
        (8, 6, 2, 1, Decimal(10), 100, Decimal(0)),
        (9, 7, 3, 3, Decimal(20), 0, Decimal(60)),
        (10, 9, 2, 1, Decimal(10), 0, Decimal(10)),
    ],
}
