"""Declared schemas of the settlement tables.

Tables are always read with these schemas, never with an inferred one, so a
changed column type or a missing column is caught at the edge (see
``tables.read_table``).  Money is held in whole cents as ``bigint``; dollars
appear only as ``decimal(18,2)``.  Timestamps carry no time zone.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten columns of one downloaded transaction, in feed order.  Two feed or
# ledger rows are "the same transaction" when they agree on all ten, NULL
# counting as equal to NULL.
FEED_COLUMNS = [
    "transaction_nr",
    "download_date",
    "terminal_id",
    "card_id",
    "transaction_date",
    "card_old_value",
    "amount_cents",
    "card_new_value",
    "status",
    "error_code",
]

RAW_TRANSACTIONS = StructType(
    [
        StructField("transaction_nr", LongType()),
        StructField("download_date", TimestampNTZType()),
        StructField("terminal_id", StringType()),
        StructField("card_id", StringType()),
        StructField("transaction_date", TimestampNTZType()),
        StructField("card_old_value", LongType()),
        StructField("amount_cents", LongType()),
        StructField("card_new_value", LongType()),
        StructField("status", StringType()),
        StructField("error_code", StringType()),
    ]
)

LEDGER = StructType(RAW_TRANSACTIONS.fields + [StructField("lodgement_ref", StringType())])

TERMINALS = StructType(
    [StructField("terminal_id", StringType()), StructField("merchant_id", LongType())]
)

MERCHANTS = StructType(
    [
        StructField("merchant_id", LongType()),
        StructField("account_title", StringType()),
        StructField("bsb", StringType()),
        StructField("account_nr", StringType()),
    ]
)

SETTLEMENTS = StructType(
    [
        StructField("lodgement_ref", StringType()),
        StructField("merchant_id", LongType()),
        StructField("amount_cents", LongType()),
        StructField("settlement_date", DateType()),
        StructField("print_status", StringType()),
        StructField("settlement_seq", LongType()),
    ]
)

ORGANISATION = StructType(
    [
        StructField("account_title", StringType()),
        StructField("bsb", StringType()),
        StructField("account_nr", StringType()),
    ]
)

SETTLEMENT_PARAMETERS = StructType(
    [
        StructField("parameter_id", StringType()),
        StructField("parameter_value", DecimalType(18, 2)),
    ]
)

RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("run_start", TimestampNTZType()),
        StructField("run_end", TimestampNTZType()),
        StructField("outcome", StringType()),
        StructField("remarks", StringType()),
        StructField("business_date", DateType()),
    ]
)

# One row per version of a merchant's bank details, in force from ``valid_from``
# until the merchant's next version; of two from the same date the later recorded counts.
MERCHANT_BANK_DETAILS = StructType(
    [
        StructField("detail_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("valid_from", DateType()),
        StructField("account_title", StringType()),
        StructField("bsb", StringType()),
        StructField("account_nr", StringType()),
    ]
)

# One row per owner that a terminal has had, from ``valid_from`` until the terminal's next row.
TERMINAL_OWNERS = StructType(
    [
        StructField("ownership_id", LongType()),
        StructField("terminal_id", StringType()),
        StructField("merchant_id", LongType()),
        StructField("valid_from", DateType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS,
    "ledger": LEDGER,
    "terminals": TERMINALS,
    "merchants": MERCHANTS,
    "settlements": SETTLEMENTS,
    "organisation": ORGANISATION,
    "settlement_parameters": SETTLEMENT_PARAMETERS,
    "runs": RUNS,
    "merchant_bank_details": MERCHANT_BANK_DETAILS,
    "terminal_owners": TERMINAL_OWNERS,
}
