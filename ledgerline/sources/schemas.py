"""Declared schemas and keys of the eight raw bank tables.

Money is ``decimal(18,2)`` so that sums do not depend on row order; ids,
counts and packed dates are ``long``; ratios are ``double``; codes and the
district columns that may hold a ``'?'`` marker are text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, S, D = T.LongType(), T.StringType(), T.DoubleType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "district": _schema(
        ("A1", L), ("A2", S), ("A3", S), ("A4", L), ("A5", L), ("A6", L), ("A7", L),
        ("A8", L), ("A9", L), ("A10", D), ("A11", L), ("A12", S), ("A13", D),
        ("A14", L), ("A15", S), ("A16", L),
    ),
    "account": _schema(("account_id", L), ("district_id", L), ("frequency", S), ("date", L)),
    "client": _schema(("client_id", L), ("birth_number", L), ("district_id", L)),
    "disp": _schema(("disp_id", L), ("client_id", L), ("account_id", L), ("type", S)),
    "card": _schema(("card_id", L), ("disp_id", L), ("type", S), ("issued", S)),
    "loan": _schema(
        ("loan_id", L), ("account_id", L), ("date", L), ("amount", L), ("duration", L),
        ("payments", MONEY), ("status", S),
    ),
    "standing_order": _schema(
        ("order_id", L), ("account_id", L), ("bank_to", S), ("account_to", L),
        ("amount", MONEY), ("k_symbol", S),
    ),
    "trans": _schema(
        ("trans_id", L), ("account_id", L), ("date", L), ("type", S), ("operation", S),
        ("amount", MONEY), ("balance", MONEY), ("k_symbol", S), ("bank", S), ("account", L),
    ),
}

RAW_TABLES: tuple[str, ...] = (
    "district", "account", "client", "disp", "card", "loan", "standing_order", "trans",
)


@dataclass(frozen=True)
class PrimaryKey:
    name: str
    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    name: str
    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def parent_key(self) -> str:
        return f"{self.parent}_pkey"


PRIMARY_KEYS: tuple[PrimaryKey, ...] = (
    PrimaryKey("district_pkey", "district", "A1"),
    PrimaryKey("account_pkey", "account", "account_id"),
    PrimaryKey("client_pkey", "client", "client_id"),
    PrimaryKey("disp_pkey", "disp", "disp_id"),
    PrimaryKey("loan_pkey", "loan", "loan_id"),
    PrimaryKey("card_pkey", "card", "card_id"),
    PrimaryKey("standing_order_pkey", "standing_order", "order_id"),
    PrimaryKey("trans_pkey", "trans", "trans_id"),
)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fk_account_district", "account", "district_id", "district", "A1"),
    ForeignKey("fk_client_district", "client", "district_id", "district", "A1"),
    ForeignKey("fk_disp_account", "disp", "account_id", "account", "account_id"),
    ForeignKey("fk_disp_client", "disp", "client_id", "client", "client_id"),
    ForeignKey("fk_loan_account", "loan", "account_id", "account", "account_id"),
    ForeignKey("fk_order_account", "standing_order", "account_id", "account", "account_id"),
    ForeignKey("fk_trans_account", "trans", "account_id", "account", "account_id"),
    ForeignKey("fk_card_disp", "card", "disp_id", "disp", "disp_id"),
)

# Columns holding packed dates or birth numbers, checked by the date quarantine.
PACKED_DATE_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("account", "account_id", "date"),
    ("loan", "loan_id", "date"),
    ("trans", "trans_id", "date"),
    ("card", "card_id", "issued"),
)
BIRTH_NUMBER_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("client", "client_id", "birth_number"),
)
