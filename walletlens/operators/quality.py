"""Input validation: every raw row is either clean or quarantined with reasons.

Transactions
------------
A raw row is valid when all of these hold (names are the quarantine reasons):

* ``duplicate_id``      no *different* row carries the same ``transaction_id``
                        (exact re-deliveries are collapsed, not rejected);
* ``bad_date``          ``transaction_date`` is a real ``d-M-yyyy`` date;
* ``bad_type``          the type is exactly ``Sale``, ``Return`` or null;
* ``bad_amount``        the amount is present and above zero;
* ``missing_count``     the purchase count is present unless the type is ``Return``;
* ``unknown_category``, ``unknown_payment``  both codes are present in their lookups.

One aggregate per transaction id collapses exact repeats and finds conflicts
with a single shuffle of the raw rows. The set of conflicting ids is counted and
broadcast only below a bound; otherwise the flagging join shuffles on the id.

Customers
---------
Customers with conflicting rows for one id, or with a malformed non-blank card
date, are quarantined. Of the rest, those without an open date are dropped and
counted; the others become the cardholder table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.config import WalletConfig
from walletlens.functions.dates import is_blank, parse_day_first, parse_iso_date
from walletlens.functions.fiscal import fiscal_month, fiscal_quarter, fiscal_year
from walletlens.operators.broadcast import bounded_broadcast

TRANSACTION_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_type",
    "transaction_amount",
    "number_of_transactions",
    "category_code",
    "payment_code",
    "loaded_at",
]

CUSTOMER_COLUMNS = [
    "customer_id",
    "age",
    "gender",
    "membership_type",
    "credit_card_open_date",
    "credit_card_closed_date",
    "credit_card_limit",
    "credit_card_apr",
]

ACCEPTED_TYPES = ("Sale", "Return")


# --------------------------------------------------------------------------- ids


def distinct_raw_rows(transactions: DataFrame) -> DataFrame:
    """One row per distinct raw row with ``copies``, the number of raw rows equal to it."""
    return transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def id_versions(transactions: DataFrame) -> DataFrame:
    """Per transaction id: raw rows (``row_count``) and different rows (``distinct_rows``)."""
    return (
        distinct_raw_rows(transactions)
        .groupBy("transaction_id")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    )


def check_unique_ids(transactions: DataFrame) -> DataFrame:
    """Ids carried by two or more raw rows; ``distinct_rows`` = 1 means exact re-delivery."""
    return (
        id_versions(transactions)
        .where(F.col("row_count") > 1)
        .select("transaction_id", "row_count", "distinct_rows")
    )


def _row_hashes(columns: list[str] = TRANSACTION_COLUMNS) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole row.

    Hashing skips nulls, so each column's null flag is hashed along with it;
    otherwise a value moved to a neighbouring empty column would go unseen.
    """
    cols = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit("row-a"), *cols), F.xxhash64(F.lit("row-b"), *cols)


def transactions_by_id(transactions: DataFrame, focal_codes: list[int] | None = None) -> DataFrame:
    """One typed row per transaction id, from a single shuffle of the raw rows.

    Exact repeats and conflicts are told apart by two independent 64-bit row
    fingerprints: an id ``has_conflict`` when its rows do not all share one.
    Otherwise all its rows are equal, so the smallest value of each column is
    the row. Two different rows of one id are missed only if both 64-bit hashes
    collide.

    Nearly every id is new, so rows are dealt by id before they are grouped: a
    task then holds its share of the ids, not all those of the file part it
    reads. The aggregates have a fixed width, so copies take no room.

    ``raw_rows`` counts the rows behind an id, ``focal_rows`` those paid with
    one of ``focal_codes``. Types other than the accepted ones become ``other``.
    Rows without an id are told apart by their fingerprint.
    """
    h1, h2 = _row_hashes()
    ttype = F.col("transaction_type")
    kind = F.when(ttype.isNull(), None)
    for code, accepted in enumerate(ACCEPTED_TYPES):
        kind = kind.when(ttype == accepted, code)
    values = {
        "transaction_date": parse_day_first(F.col("transaction_date")),
        "_kind": kind.otherwise(len(ACCEPTED_TYPES)),
        **{c: F.col(c) for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "transaction_date", "transaction_type")},
    }
    no_id = F.when(F.col("transaction_id").isNull(), h1).alias("_no_id")
    rows = transactions.select("transaction_id", no_id, h1.alias("_h1"), h2.alias("_h2"), *[v.alias(c) for c, v in values.items()])
    per_id = rows.repartition("transaction_id", "_no_id").groupBy("transaction_id", "_no_id").agg(
        ((F.min("_h1") != F.max("_h1")) | (F.min("_h2") != F.max("_h2"))).alias("has_conflict"),
        *[F.min(c).alias(c) for c in values],
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("payment_code").isin(list(focal_codes or []))).alias("focal_rows"),
    )
    labels = F.array(*map(F.lit, [*ACCEPTED_TYPES, "other"]))
    return per_id.withColumn("transaction_type", F.get(labels, F.col("_kind"))).drop("_no_id", "_kind")


def conflicting_ids(by_id: DataFrame, config: WalletConfig) -> DataFrame:
    """Ids carried by two or more *different* rows, ready to join (broadcast when small).

    Taken from a frame that is not materialized, only the fingerprints travel.
    """
    return bounded_broadcast(by_id.where("has_conflict").select("transaction_id", "has_conflict"), config.max_broadcast_rows)


# ------------------------------------------------------------------ row checks


def lookup_keys(lookup: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Distinct keys of a lookup table, broadcast when their count is within ``max_rows``."""
    return bounded_broadcast(lookup.select(key).where(F.col(key).isNotNull()).distinct(), max_rows)


def with_row_checks(df: DataFrame, category_keys: DataFrame, payment_keys: DataFrame, day: Column) -> DataFrame:
    """Add one boolean column per row-local check (true = the check fails).

    ``category_keys`` and ``payment_keys`` come from :func:`lookup_keys`;
    ``day`` is the parsed transaction date.
    """
    df = df.join(category_keys.withColumn("_known_category", F.lit(True)), "category_code", "left")
    df = df.join(payment_keys.withColumn("_known_payment", F.lit(True)), "payment_code", "left")
    ttype = F.col("transaction_type")
    return df.withColumns(
        {
            "bad_date": day.isNull(),
            "bad_type": ttype.isNotNull() & ~ttype.isin(*ACCEPTED_TYPES),
            "bad_amount": F.coalesce(F.col("transaction_amount") <= 0, F.lit(True)),
            "missing_count": F.col("number_of_transactions").isNull()
            & ~F.coalesce(ttype == F.lit("Return"), F.lit(False)),
            "unknown_category": F.col("_known_category").isNull(),
            "unknown_payment": F.col("_known_payment").isNull(),
        }
    )


def reasons_column(duplicate: Column) -> Column:
    """Sorted names of the failed checks of a flagged row."""
    named = [
        F.when(F.col("bad_amount"), F.lit("bad_amount")),
        F.when(F.col("bad_date"), F.lit("bad_date")),
        F.when(F.col("bad_type"), F.lit("bad_type")),
        F.when(duplicate, F.lit("duplicate_id")),
        F.when(F.col("missing_count"), F.lit("missing_count")),
        F.when(F.col("unknown_category"), F.lit("unknown_category")),
        F.when(F.col("unknown_payment"), F.lit("unknown_payment")),
    ]
    return F.array_sort(F.filter(F.array(*named), lambda r: r.isNotNull()))


def quarantine_transactions(
    transactions: DataFrame, conflicts: DataFrame, category_keys: DataFrame, payment_keys: DataFrame
) -> DataFrame:
    """Every raw row (copies included) that fails a check, with its sorted reasons."""
    rows = transactions.join(conflicts, "transaction_id", "left")
    flagged = with_row_checks(rows, category_keys, payment_keys, parse_day_first(F.col("transaction_date")))
    reasons = reasons_column(F.coalesce(F.col("has_conflict"), F.lit(False)))
    return (
        flagged.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select(*TRANSACTION_COLUMNS, "reasons")
    )


def with_validity(by_id: DataFrame, category_keys: DataFrame, payment_keys: DataFrame) -> DataFrame:
    """The rows of :func:`transactions_by_id` with ``is_valid``: no conflict and no failed row check."""
    checked = with_row_checks(by_id, category_keys, payment_keys, F.col("transaction_date"))
    failed = F.col("has_conflict")
    for check in ("bad_date", "bad_type", "bad_amount", "missing_count", "unknown_category", "unknown_payment"):
        failed = failed | F.col(check)
    return checked.select(*by_id.columns, (~failed).alias("is_valid"))


def valid_transactions(checked: DataFrame, config: WalletConfig) -> DataFrame:
    """Distinct valid rows, typed: signed ``net_amount``, ``txn_count``, fiscal fields."""
    is_sale = F.coalesce(F.col("transaction_type") == F.lit("Sale"), F.lit(False))
    is_return = F.coalesce(F.col("transaction_type") == F.lit("Return"), F.lit(False))
    start = config.fiscal_year_start_month
    return (
        checked.where("is_valid")
        .withColumns(
            {
                "net_amount": F.when(is_sale, F.col("transaction_amount")).otherwise(-F.col("transaction_amount")),
                "txn_count": F.when(is_return, F.lit(0).cast("bigint")).otherwise(F.col("number_of_transactions")),
            }
        )
        .withColumns(
            {
                "fiscal_year": fiscal_year(F.col("transaction_date"), start),
                "fiscal_month": fiscal_month(F.col("transaction_date"), start),
            }
        )
        .withColumn("fiscal_quarter", fiscal_quarter(F.col("fiscal_month")))
        .select(
            "transaction_id",
            "customer_id",
            "transaction_date",
            "transaction_type",
            "transaction_amount",
            "net_amount",
            "txn_count",
            "category_code",
            "payment_code",
            "loaded_at",
            "fiscal_year",
            "fiscal_month",
            "fiscal_quarter",
        )
    )


# ------------------------------------------------------------- single checks


def check_positive_amount(transactions: DataFrame) -> DataFrame:
    amount = F.col("transaction_amount")
    return transactions.where(amount.isNull() | (amount <= 0)).select("transaction_id", "transaction_amount")


def check_conditional_null(transactions: DataFrame) -> DataFrame:
    is_return = F.coalesce(F.col("transaction_type") == F.lit("Return"), F.lit(False))
    return transactions.where(F.col("number_of_transactions").isNull() & ~is_return).select(
        "transaction_id", "transaction_type"
    )


def check_accepted_values(transactions: DataFrame) -> DataFrame:
    ttype = F.col("transaction_type")
    return (
        transactions.where(ttype.isNotNull() & ~ttype.isin(*ACCEPTED_TYPES))
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_foreign_keys(transactions: DataFrame, category_codes: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Distinct orphan codes (null included) with their raw row counts.

    Codes are counted first (a partial aggregate of at most a few thousand
    values), so the anti-join only sees distinct codes.
    """

    def orphans(column: str, lookup: DataFrame) -> DataFrame:
        counts = transactions.groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("row_count"))
        keys = lookup.select(F.col(column).alias("code")).distinct()
        return counts.join(keys, "code", "left_anti").select(
            F.lit(column).alias("column_name"), "code", "row_count"
        )

    return orphans("category_code", category_codes).unionByName(orphans("payment_code", payment_codes))


def check_date_formats(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Date texts that do not parse in the layout their column requires."""
    tx_date = F.col("transaction_date")
    bad_tx = (
        transactions.where(parse_day_first(tx_date).isNull())
        .groupBy(tx_date.alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("transactions").alias("table_name"), F.lit("transaction_date").alias("column_name"), "value", "row_count")
    )

    def bad_card_dates(column: str) -> DataFrame:
        text = F.col(column)
        return (
            customers.where(~is_blank(text) & parse_iso_date(text).isNull())
            .groupBy(text.alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("customers").alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
        )

    return bad_tx.unionByName(bad_card_dates("credit_card_open_date")).unionByName(
        bad_card_dates("credit_card_closed_date")
    )


def check_primary_key(customers: DataFrame, category_codes: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Key values that are null or carried by more than one raw row."""

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        return (
            copies.groupBy(F.col(key).cast("bigint").alias("key_value"))
            .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table).alias("table_name"), "key_value", "row_count", "distinct_rows")
        )

    return (
        repeated(customers, "customers", "customer_id")
        .unionByName(repeated(category_codes, "category_codes", "category_code"))
        .unionByName(repeated(payment_codes, "payment_codes", "payment_code"))
    )


# ------------------------------------------------------------------ customers


def distinct_customers(customers: DataFrame) -> DataFrame:
    """The different rows of the customer table, all rows of one id in one partition.

    Nearly every row is different, so rows are dealt by id before they are
    compared: a task then holds its share of the ids, not all rows of the file
    part it reads, and grouping by id needs no further shuffle.
    """
    return customers.repartition("customer_id").groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def customer_status(customers: DataFrame) -> DataFrame:
    """One row per customer id with its parsed card dates and a ``status``.

    ``status`` is ``quarantined`` (conflicting rows or a malformed non-blank
    date), ``dropped`` (no open date) or ``clean``.
    """
    per_id = distinct_customers(customers).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        *[F.first(c).alias(c) for c in CUSTOMER_COLUMNS if c != "customer_id"],
    )
    open_text = F.col("credit_card_open_date")
    close_text = F.col("credit_card_closed_date")
    open_date = parse_iso_date(open_text)
    close_date = parse_iso_date(close_text)
    malformed = (~is_blank(open_text) & open_date.isNull()) | (~is_blank(close_text) & close_date.isNull())
    status = (
        F.when((F.col("_versions") > 1) | malformed, F.lit("quarantined"))
        .when(is_blank(open_text), F.lit("dropped"))
        .otherwise(F.lit("clean"))
    )
    return per_id.select(
        "customer_id",
        "age",
        "gender",
        "membership_type",
        F.when(~is_blank(open_text), open_date).alias("credit_card_open_date"),
        F.when(~is_blank(close_text), close_date).alias("credit_card_closed_date"),
        "credit_card_limit",
        "credit_card_apr",
        status.alias("status"),
    )


def clean_customers(status: DataFrame) -> DataFrame:
    return status.where(F.col("status") == F.lit("clean")).select(*CUSTOMER_COLUMNS)


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """One row (rows, expected_rows, matches): whether a table has the expected size."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(expected).cast("bigint").alias("expected_rows"), (F.col("rows") == F.lit(expected)).alias("matches")
    )


def compare_tables(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row (first_rows, second_rows, same_rows): the sizes of two tables with equal
    columns, and whether each row occurs equally often in both.

    Each table is read once and no row travels: equal rows add up to equal
    sums of two independent 64-bit hashes, in any order. One changed row
    always shows unless both its hashes collide; several cancel each other
    out only by the same chance.
    """
    sums = [F.sum(h.cast("decimal(20,0)")) for h in _row_hashes(first.columns)]
    digest = [F.count(F.lit(1)).alias("rows"), F.struct(*sums).alias("sums")]
    a, b = first.agg(*digest).alias("a"), second.agg(*digest).alias("b")
    same = (F.col("a.rows") == F.col("b.rows")) & F.col("a.sums").eqNullSafe(F.col("b.sums"))
    return a.crossJoin(b).select(F.col("a.rows").alias("first_rows"), F.col("b.rows").alias("second_rows"), same.alias("same_rows"))


def quarantine_customers(customers: DataFrame) -> DataFrame:
    """Raw customer rows whose id is quarantined, with sorted reasons:
    ``conflicting_rows`` (the id carries different rows), ``bad_open_date`` and
    ``bad_close_date`` (non-blank text that is not a real yyyy-M-d date)."""
    versions = (
        distinct_customers(customers)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_versions"))
    )
    open_text = F.col("credit_card_open_date")
    close_text = F.col("credit_card_closed_date")
    reasons = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("_versions") > 1, F.lit("conflicting_rows")),
                F.when(~is_blank(open_text) & parse_iso_date(open_text).isNull(), F.lit("bad_open_date")),
                F.when(~is_blank(close_text) & parse_iso_date(close_text).isNull(), F.lit("bad_close_date")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    flagged = customers.join(versions, "customer_id", "left").withColumn("reasons", reasons)
    # Every row of a quarantined id goes to quarantine, with its own reasons.
    bad_ids = flagged.where(F.size("reasons") > 0).select("customer_id").distinct()
    return flagged.join(bad_ids, "customer_id", "left_semi").select(*CUSTOMER_COLUMNS, "reasons")
