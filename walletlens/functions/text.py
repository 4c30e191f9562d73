"""Naming helpers for columns built from lookup labels."""

from __future__ import annotations

import re


def slug(label: str) -> str:
    """Lower case; every run of characters other than a-z and 0-9 becomes one
    underscore; leading and trailing underscores are removed."""
    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")


def method_column_name(label: str) -> str:
    """Payment-mix column name for a payment method label ('Cash/UPI' -> payment_pct_cash_upi)."""
    return f"payment_pct_{slug(label)}"
