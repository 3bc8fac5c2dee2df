"""Readers and writers with explicit schemas."""

from fraudscope.sources.readers import (
    read_cards,
    read_fraud_labels,
    read_label_answers,
    read_mcc_codes,
    read_mcc_lookup,
    read_table,
    read_transactions,
    read_users,
)
from fraudscope.sources.writers import write_report, write_table

__all__ = [
    "read_cards",
    "read_fraud_labels",
    "read_label_answers",
    "read_mcc_codes",
    "read_mcc_lookup",
    "read_table",
    "read_transactions",
    "read_users",
    "write_report",
    "write_table",
]
