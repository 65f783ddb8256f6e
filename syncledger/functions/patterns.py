"""Regular expressions of the log grammar and of the transaction and sync-error bodies.

All patterns are Java regular expressions as Spark evaluates them. ``(?U)`` gives
Unicode ``\\w``, ``\\d``, ``\\s`` and ``\\b``; ``(?d)`` makes ``\\n`` the only line end.
"""

# Timestamp that opens an entry, e.g. 2024-01-05T09:15:00.250Z.
TIMESTAMP = r"\d{4}-\d{2}-\d{2}T[0-9:.]+Z"

# Splits a whole log text before every line that starts with a timestamp.
ENTRY_SPLIT = r"(?dmU)(?=^" + TIMESTAMP + r")"

# A line that starts with a timestamp (the first line of an entry).
ENTRY_START = r"(?U)^" + TIMESTAMP

# The default header grammar of an entry's first line. Groups, in order:
# time, category, req_id, ver, secondary_time, secondary_req_id, level.
HEADER = (
    r"(?U)^(" + TIMESTAMP + r")"
    r"(?:\s+(\S+))?"
    r"(?:\s+RequestId:\s*([\w-]+))?"
    r"(?:\s+Version:\s*(\S+))?"
    r"(?:\t(" + TIMESTAMP + r"))?"
    r"(?:\t([\w-]+))?"
    r"(?:\t(\w+))?"
)

# Header field name -> capture group number in HEADER.
HEADER_GROUPS = {
    "time": 1,
    "category": 2,
    "req_id": 3,
    "ver": 4,
    "secondary_time": 5,
    "secondary_req_id": 6,
    "level": 7,
}

# White space as Python's str.strip() sees it: Unicode white space plus the
# information separators U+001C to U+001F.
PY_SPACE = r"[\s\x1c-\x1f]"

# Transaction body fields, parity rules: names are not anchored, numbers are
# unsigned and balances are whole numbers. Output column -> pattern (group 1 is the value).
TRANSACTION_FIELDS_PARITY = {
    "transaction_id": r"id: '([^']*)'",
    "type": r"type: '([^']*)'",
    "source": r"source: '([^']*)'",
    "action": r"action: '([^']*)'",
    "user_id": r"userId: '([^']*)'",
    "payment_balance": r"paymentBalance: (\d+)",
    "update_payment_balance": r"updatePaymentBalance: (true|false)",
    "metadata": r"metadata: '([^']*)'",
    "currency": r"currency: '([^']*)'",
    "amount": r"amount: (\d+\.?\d*)",
    "vat": r"vat: (\d+\.?\d*)",
    "old_balance": r"oldBalance: (\d+)",
    "new_balance": r"newBalance: (\d+)",
}

# Transaction body fields, exact rules: every name starts at a word boundary and
# every number keeps its sign and fraction.
SIGNED_NUMBER = r"(-?\d+(?:\.\d+)?)"
TRANSACTION_FIELDS_EXACT = {
    "transaction_id": r"\bid: '([^']*)'",
    "type": r"\btype: '([^']*)'",
    "source": r"\bsource: '([^']*)'",
    "action": r"\baction: '([^']*)'",
    "user_id": r"\buserId: '([^']*)'",
    "payment_balance": r"\bpaymentBalance: " + SIGNED_NUMBER,
    "update_payment_balance": r"\bupdatePaymentBalance: (true|false)",
    "metadata": r"\bmetadata: '([^']*)'",
    "currency": r"\bcurrency: '([^']*)'",
    "amount": r"\bamount: " + SIGNED_NUMBER,
    "vat": r"\bvat: " + SIGNED_NUMBER,
    "old_balance": r"\boldBalance: " + SIGNED_NUMBER,
    "new_balance": r"\bnewBalance: " + SIGNED_NUMBER,
}

# A message mentions the word "error" in any case (not TypeError, not error_code).
ERROR_WORD = r"(?iU)\berror\b"

# Balance-sync failure body: user, then subscription balance, then payment balance,
# possibly across lines. Groups: user_id, subscription_balance, payment_balance.
SYNC_ERROR_PARITY = (
    r"(?sU)userId:\s*'([^']+)'.*?subscriptionBalance:\s*(\d+).*?paymentBalance:\s*(\d+)"
)
SYNC_ERROR_EXACT = (
    r"(?sU)userId:\s*'([^']+)'.*?subscriptionBalance:\s*" + SIGNED_NUMBER
    + r".*?paymentBalance:\s*" + SIGNED_NUMBER
)
