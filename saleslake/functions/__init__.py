"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from saleslake.functions.parsing import (
    html_escape,
    is_plain_int,
    is_plain_number,
    month_index,
    plain_decimal,
    plain_int,
    strict_date,
    strip_code_fences,
    utc_date,
    utc_instant,
    valid_email,
)

__all__ = [
    "html_escape",
    "is_plain_int",
    "is_plain_number",
    "month_index",
    "plain_decimal",
    "plain_int",
    "strict_date",
    "strip_code_fences",
    "utc_date",
    "utc_instant",
    "valid_email",
]
