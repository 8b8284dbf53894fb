"""Column expressions shared by the operators; all are Spark built-ins."""

from ringlens.functions.text import (
    integer_or_null,
    is_integer_text,
    not_blank,
    starts_with_char,
)
from ringlens.functions.phones import (
    is_digit_mobile,
    is_human_counterpart,
    orient_caller,
)

__all__ = [
    "integer_or_null",
    "is_integer_text",
    "not_blank",
    "starts_with_char",
    "is_digit_mobile",
    "is_human_counterpart",
    "orient_caller",
]
