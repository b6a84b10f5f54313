"""Code dictionaries of the raw bank tables and their translation.

Translation is a whole-value, case-sensitive lookup: a value that is not a
listed code exactly (``' '``, ``'vydaj'``, ``'PRIJEM '``) passes through
unchanged, and so does null.  The English labels keep the bank's own spelling,
including "payed", because downstream rules match on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statement frequency of an account (account.frequency).
FREQUENCY_LABELS = {
    "POPLATEK MESICNE": "Monthly Issuance",
    "POPLATEK TYDNE": "Weekly Issuance",
    "POPLATEK PO OBRATU": "Issuance after Transaction",
}

# Loan status (loan.status).
LOAN_STATUS_LABELS = {
    "A": "Contract finished, no problems",
    "B": "Contract finished, loan not payed",
    "C": "Running contract, OK so far",
    "D": "Running contract, client in debt",
}

# Payment purpose of a standing order (standing_order.k_symbol).
ORDER_PURPOSE_LABELS = {
    "POJISTNE": "Insurance Payment",
    "SIPO": "Household Payment",
    "LEASING": "Leasing",
    "UVER": "Loan Payment",
}

# Direction of a transaction (trans.type).
TRANS_TYPE_LABELS = {
    "PRIJEM": "Credit",
    "VYDAJ": "Withdrawal",
}

# Kind of transaction (trans.operation).
TRANS_OPERATION_LABELS = {
    "VYBER KARTOU": "Credit card withdrawal",
    "VKLAD": "Credit in cash",
    "PREVOD Z UCTU": "Collection from another bank",
    "VYBER": "Withdrawal in cash",
    "PREVOD NA UCET": "Remittance to another bank",
}

# Purpose of a transaction (trans.k_symbol).
TRANS_PURPOSE_LABELS = {
    "POJISTNE": "Insurance Payment",
    "SLUZBY": "Payment for statement",
    "UROK": "Interest credited",
    "SANKC. UROK": "Sanction interest if negative balance",
    "SIPO": "Household Payment",
    "DUCHOD": "Old-age pension",
    "UVER": "Loan Payment",
}

# Loan statuses that count as risky: finished unpaid (B) and running in debt (D).
RISKY_STATUSES = ("B", "D")

# The raw credit code of trans.type; every other type text is money going out.
CREDIT_TYPE = "PRIJEM"
# The raw withdrawal code that the risk features count as a withdrawal.
WITHDRAWAL_TYPE = "VYDAJ"
# The raw purpose code of a loan instalment.
LOAN_PAYMENT_PURPOSE = "UVER"

# Which dictionary cleans which raw column.
CODE_DICTIONARIES = {
    ("account", "frequency"): FREQUENCY_LABELS,
    ("loan", "status"): LOAN_STATUS_LABELS,
    ("standing_order", "k_symbol"): ORDER_PURPOSE_LABELS,
    ("trans", "type"): TRANS_TYPE_LABELS,
    ("trans", "operation"): TRANS_OPERATION_LABELS,
    ("trans", "k_symbol"): TRANS_PURPOSE_LABELS,
}


def translate(c: Column | str, mapping: dict[str, str]) -> Column:
    """Exact whole-value lookup; unlisted values and nulls pass through."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == code, F.lit(label)) if expr is None
                else expr.when(col == code, F.lit(label)))
    return expr.otherwise(col)


def is_risky(status: Column | str) -> Column:
    """1 when the raw status is exactly B or D, else 0 (null and unknown included)."""
    col = F.col(status) if isinstance(status, str) else status
    return F.when(col.isin(*RISKY_STATUSES), 1).otherwise(0)


def sql_translate(expr: str, mapping: dict[str, str]) -> str:
    """DuckDB twin of :func:`translate`."""
    arms = " ".join(
        f"WHEN {expr} = '{code}' THEN '{label}'" for code, label in mapping.items()
    )
    return f"(CASE {arms} ELSE {expr} END)"
