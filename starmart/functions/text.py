"""String rules: decoding codes, trimming and key conforming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(_col(c))


def decode_code(c, mapping: Mapping[str, str], default: str = "unknown") -> Column:
    """Map a code to its label after trimming spaces and upper-casing; anything else gives ``default``.

    ``mapping`` keys are compared with the upper-cased, trimmed value, so they must be upper case.
    NULL and empty values fall to ``default``.
    """
    key = F.upper(trim_spaces(c))
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Code tables of the CRM and ERP sources, as the reports expect them.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}


def strip_prefix(c, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``; other values are unchanged."""
    value = _col(c)
    return F.when(value.startswith(prefix), F.substring(value, len(prefix) + 1, 1 << 30)).otherwise(value)


def remove_char(c, char: str) -> Column:
    """Delete every occurrence of ``char``."""
    return F.replace(_col(c), F.lit(char), F.lit(""))


def normalize_country(c) -> Column:
    """Trimmed ``DE`` is Germany, a trimmed value starting with ``US`` is United States, blank or NULL
    is ``unknown``; anything else is the trimmed value. Matching is case-sensitive."""
    t = trim_spaces(c)
    return (
        F.when(t == F.lit("DE"), F.lit("Germany"))
        .when(t.startswith("US"), F.lit("United States"))
        .when(t.isNull() | (t == F.lit("")), F.lit("unknown"))
        .otherwise(t)
    )


def is_untrimmed(c) -> Column:
    """True when the value has leading or trailing spaces; NULL for a NULL value."""
    value = _col(c)
    return value != trim_spaces(value)


def concat_nullsafe(*parts: Column) -> Column:
    """Concatenate with NULL parts read as empty text, so the result is never NULL."""
    return F.concat_ws("", *parts)
