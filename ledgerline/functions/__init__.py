"""Column expressions: packed-date and birth-number decoders, code dictionaries."""

from ledgerline.functions.codes import (
    FREQUENCY_LABELS,
    LOAN_STATUS_LABELS,
    ORDER_PURPOSE_LABELS,
    RISKY_STATUSES,
    TRANS_OPERATION_LABELS,
    TRANS_PURPOSE_LABELS,
    TRANS_TYPE_LABELS,
    translate,
)
from ledgerline.functions.dates import (
    age_in_year,
    birth_date,
    completed_months,
    completed_years,
    gender,
    packed_date,
    packed_text_date,
)

__all__ = [
    "FREQUENCY_LABELS",
    "LOAN_STATUS_LABELS",
    "ORDER_PURPOSE_LABELS",
    "RISKY_STATUSES",
    "TRANS_OPERATION_LABELS",
    "TRANS_PURPOSE_LABELS",
    "TRANS_TYPE_LABELS",
    "translate",
    "age_in_year",
    "birth_date",
    "completed_months",
    "completed_years",
    "gender",
    "packed_date",
    "packed_text_date",
]
