"""Small raw tables built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from walletlens.sources.tables import SCHEMAS, RawTables

# Lookups made up for the tests; code 3 is the focal card.
CATEGORIES = [(1, "Grocery"), (2, "Electronics"), (3, "Apparel"), (4, "Travel")]
PAYMENTS = [(1, "Debit Card"), (2, "Other Bank Credit Card"), (3, "ABC Bank Credit Card"), (4, "Cash/UPI"), (5, "XYZ Wallet")]


def ts(i: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)


def transaction(i, customer, date, ttype, amount, count, payment, category=1, tid=None, loaded=None):
    return (
        tid or f"TX{i:013d}",
        customer,
        date,
        ttype,
        None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01")),
        count,
        category,
        payment,
        loaded or ts(i),
    )


def customer(cid, open_date, close_date=None, age=40, gender="Female", membership="Prime", limit=100000.0, apr=30.0):
    return (cid, age, gender, membership, open_date, close_date, limit, apr)


def raw_tables(spark, transactions, customers, categories=CATEGORIES, payments=PAYMENTS, playbook=None) -> RawTables:
    return RawTables(
        transactions=spark.createDataFrame(transactions, SCHEMAS["transactions"]),
        customers=spark.createDataFrame(customers, SCHEMAS["customers"]),
        category_codes=spark.createDataFrame(categories, SCHEMAS["category_codes"]),
        payment_codes=spark.createDataFrame(payments, SCHEMAS["payment_codes"]),
        segment_playbook=None if playbook is None else spark.createDataFrame(playbook, SCHEMAS["segment_playbook"]),
    )
