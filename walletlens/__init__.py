"""walletlens: share-of-wallet analytics for card-spend data on Apache Spark.

The package turns raw card transactions and cardholder records into validated
tables, share-of-wallet measures at four grains (card lifetime, window halves,
calendar months, fiscal quarters), a customer feature table, customer segments,
a decline-risk model with per-customer drivers, and the report tables behind
the usual charts. Every step is a DataFrame transformation planned by Catalyst.
"""

from walletlens.config import WalletConfig

__all__ = ["WalletConfig"]
