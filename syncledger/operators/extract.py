"""Entries to transactions, errors and balance-sync failures.

Two rule sets exist. ``parity`` reproduces the established report rules: field names are
not anchored (``paid: 'x'`` counts as a transaction id), numbers have no sign, and balances
lose their fraction. ``exact`` anchors every field name at a word boundary and keeps the
sign and fraction of every number, so overdrafts are not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import first_match, money
from syncledger.functions.patterns import (
    ERROR_WORD,
    SYNC_ERROR_EXACT,
    SYNC_ERROR_PARITY,
    TRANSACTION_FIELDS_EXACT,
    TRANSACTION_FIELDS_PARITY,
)

MODES = ("parity", "exact")
NUMBER_FIELDS = ("payment_balance", "amount", "vat", "old_balance", "new_balance")
TRANSACTION_OUTPUT = (
    "transaction_id", "type", "source", "action", "user_id", "payment_balance",
    "update_payment_balance", "metadata", "currency", "amount", "vat", "old_balance",
    "new_balance", "request_id", "time", "source_file", "entry_index",
)


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def transaction_fields(mode: str) -> dict[str, str]:
    """Field name -> Java pattern (group 1 is the value) of the given rule set."""
    _check_mode(mode)
    fields = TRANSACTION_FIELDS_PARITY if mode == "parity" else TRANSACTION_FIELDS_EXACT
    return {name: "(?U)" + p for name, p in fields.items()}


def transaction_values(mode: str) -> dict[str, object]:
    """Column expressions of the transaction fields, read from an entry's message."""
    msg = F.col("message")
    values = {}
    for name, pattern in transaction_fields(mode).items():
        value = first_match(msg, pattern)
        if name in NUMBER_FIELDS:
            value = money(value)
        elif name == "update_payment_balance":
            value = value == F.lit("true")
        values[name] = value
    return values


def is_transaction(mode: str):
    """The entry's message carries a transaction id."""
    return F.col("message").rlike(transaction_fields(mode)["transaction_id"])


def extract_transactions(entries: DataFrame, mode: str = "parity", keep: tuple[str, ...] = ()) -> DataFrame:
    """One transaction per entry whose message carries a transaction id.

    Every field is the first match of its pattern in the message, NULL when absent; an entry
    with two transaction dumps still gives one row. ``request_id`` is the entry's
    ``secondary_req_id`` and ``time`` its time. Entry columns named in ``keep`` are carried along.
    """
    cols = [value.alias(name) for name, value in transaction_values(mode).items()]
    return (
        entries.where(is_transaction(mode))
        .select(
            *cols,
            F.col("secondary_req_id").alias("request_id"),
            "time",
            "source_file",
            "entry_index",
            *keep,
        )
        .select(*TRANSACTION_OUTPUT, *keep)
    )


def is_error():
    """Level ERROR in any case, or the whole word "error" in the message in any case."""
    return (F.upper(F.coalesce(F.col("level"), F.lit(""))) == "ERROR") | F.col("message").rlike(ERROR_WORD)


def extract_errors(entries: DataFrame) -> DataFrame:
    """The error entries, as (time, request_id, message, source_file, entry_index)."""
    return entries.where(is_error()).select(
        "time",
        F.col("secondary_req_id").alias("request_id"),
        "message",
        "source_file",
        "entry_index",
    )


def sync_error_pattern(mode: str) -> str:
    """The balance-sync failure pattern of the given rule set."""
    _check_mode(mode)
    return SYNC_ERROR_PARITY if mode == "parity" else SYNC_ERROR_EXACT


def extract_sync_errors(errors: DataFrame, mode: str = "parity") -> DataFrame:
    """Balance-sync failures: user and both balances parsed from an error's message.

    The fields must appear in the order userId, subscriptionBalance, paymentBalance; errors
    that do not match give no row. In ``parity`` a negative balance gives no row.
    """
    pattern = sync_error_pattern(mode)
    whole = F.regexp_substr(F.col("message"), F.lit(pattern))
    return (
        errors.select("*", whole.alias("_sync"))
        .where(F.col("_sync").isNotNull())
        .select(
            "request_id",
            F.regexp_extract("_sync", pattern, 1).alias("user_id"),
            money(F.regexp_extract("_sync", pattern, 2)).alias("subscription_balance"),
            money(F.regexp_extract("_sync", pattern, 3)).alias("payment_balance"),
            "time",
            "source_file",
            "entry_index",
        )
    )


RECORD_FIELDS = ("kind", "request_id", "user_id", "currency", "type", "action", "amount", "time", "source_file", "entry_index")


def link_records(entries: DataFrame, mode: str = "parity", kinds: str = "tes", keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions (``t``), errors (``e``) and sync errors (``s``) of the entries as one table
    of tagged records, made in a single pass over the entries.

    Each record has ``RECORD_FIELDS``; fields a kind does not have are NULL. An entry can give
    several records (a transaction dump inside an error message is both). The reports that
    link transactions to errors aggregate these records instead of joining separate tables.
    """
    msg = F.col("message")
    request = F.col("secondary_req_id")
    nothing = F.lit(None).cast("string")
    options = []
    if "t" in kinds:
        tx = transaction_values(mode)
        options.append(F.when(is_transaction(mode), F.struct(
            F.lit("t").alias("kind"), request.alias("request_id"), tx["user_id"].alias("user_id"),
            tx["currency"].alias("currency"), tx["type"].alias("type"), tx["action"].alias("action"),
            tx["amount"].alias("amount"),
        )))
    if "e" in kinds:
        options.append(F.when(is_error(), F.struct(
            F.lit("e").alias("kind"), request.alias("request_id"), nothing.alias("user_id"),
            nothing.alias("currency"), nothing.alias("type"), nothing.alias("action"),
            F.lit(None).cast("decimal(20,6)").alias("amount"),
        )))
    if "s" in kinds:
        pattern = sync_error_pattern(mode)
        whole = F.regexp_substr(msg, F.lit(pattern))
        options.append(F.when(is_error() & whole.isNotNull(), F.struct(
            F.lit("s").alias("kind"), request.alias("request_id"), F.regexp_extract(whole, pattern, 1).alias("user_id"),
            nothing.alias("currency"), nothing.alias("type"), nothing.alias("action"),
            F.lit(None).cast("decimal(20,6)").alias("amount"),
        )))
    return entries.select(
        F.explode(F.array_compact(F.array(*options))).alias("r"), "time", "source_file", "entry_index", *keep
    ).select("r.*", "time", "source_file", "entry_index", *keep)


def records_of(transactions: DataFrame | None = None, errors: DataFrame | None = None,
               sync_errors: DataFrame | None = None) -> DataFrame:
    """Tagged records from already extracted tables (see ``link_records``)."""
    nothing = F.lit(None).cast("string")
    parts = []
    if transactions is not None:
        parts.append(transactions.select(
            F.lit("t").alias("kind"), "request_id", "user_id", "currency", "type", "action", "amount",
            "time", "source_file", "entry_index"))
    if errors is not None:
        parts.append(errors.select(
            F.lit("e").alias("kind"), "request_id", nothing.alias("user_id"), nothing.alias("currency"),
            nothing.alias("type"), nothing.alias("action"), F.lit(None).cast("decimal(20,6)").alias("amount"),
            "time", "source_file", "entry_index"))
    if sync_errors is not None:
        parts.append(sync_errors.select(
            F.lit("s").alias("kind"), "request_id", "user_id", nothing.alias("currency"), nothing.alias("type"),
            nothing.alias("action"), F.lit(None).cast("decimal(20,6)").alias("amount"),
            "time", "source_file", "entry_index"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
