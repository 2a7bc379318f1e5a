"""A small garden shop, made up for the tests; its results can be worked out by hand.

It has orders in three months, ties, a customer without orders and a product never ordered.
"""

import datetime as dt
from decimal import Decimal

PEOPLE = ["Ada", "Ben", "Cleo", "Dov", "Eli"]

CATALOGUE = [
    ("Spade", "tools", Decimal("24.50")),
    ("Rake", "tools", Decimal("18.00")),
    ("Tulip", "bulbs", Decimal("3.20")),
    ("Fern", "plants", Decimal("12.75")),
    ("Pot", "pots", Decimal("7.00")),
    ("Moss", "plants", Decimal("12.75")),
]

FEB_3, FEB_14 = dt.datetime(2025, 2, 3, 9), dt.datetime(2025, 2, 14)
APR_1, APR_20 = dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 20, 17, 30)
MAY_5, MAY_31 = dt.datetime(2025, 5, 5), dt.datetime(2025, 5, 31, 23, 59)

#: (who, what, how many, when)
SALES = [
    ("Ada", "Spade", 1, FEB_3), ("Ada", "Tulip", 10, FEB_3), ("Ada", "Fern", 2, APR_20),
    ("Ben", "Rake", 2, FEB_14), ("Ben", "Rake", 1, APR_1),
    ("Cleo", "Moss", 2, APR_20), ("Cleo", "Tulip", 5, MAY_5),
    ("Eli", "Spade", 1, MAY_31), ("Eli", "Fern", 1, MAY_31),
]

SPEND = {"Ada": Decimal("82.00"), "Ben": Decimal("54.00"), "Cleo": Decimal("41.50"), "Dov": None,
         "Eli": Decimal("37.25")}

REVENUE = [(dt.datetime(2025, 2, 1), Decimal("92.50")), (dt.datetime(2025, 4, 1), Decimal("69.00")),
           (dt.datetime(2025, 5, 1), Decimal("53.25"))]
