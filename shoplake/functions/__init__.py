"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side)."""

from shoplake.functions.money import amount, money_sum, reward, to_balance
from shoplake.functions.text import canonical_label, fold_key, strip_accents, trim_ws
from shoplake.functions.parse import parse_date_text, parse_int_text, parse_price_text

__all__ = [
    "amount", "money_sum", "reward", "to_balance", "canonical_label", "fold_key",
    "strip_accents", "trim_ws", "parse_date_text", "parse_int_text", "parse_price_text",
]
