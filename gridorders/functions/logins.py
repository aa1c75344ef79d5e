"""Expressions for staff logins, which contain an employee number after a one-letter prefix."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_substr, when

DIGITS = r"\p{Nd}+"


def has_prefix(login: Column, prefixes: Sequence[str]) -> Column:
    """Check whether the untrimmed login starts with one of `prefixes`, ignoring case."""
    if not prefixes:
        return lit(False)
    return login.rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, prefixes))})")


def extract_employee_id(login: Column, prefixes: Sequence[str]) -> Column:
    """Extract a staff login's first digit sequence; null unless it is ASCII and fits a bigint."""
    digits = regexp_substr(login, lit(DIGITS))
    return when(has_prefix(login, prefixes), digits.try_cast("long"))


def label_suffix(
    required_col: Column, parts: Sequence[str], separator: str = " - "
) -> Column:
    """Build a login suffix with `separator` before each part; empty if `required_col` is null.

    A null part makes the whole suffix null, which prevents partial labels.
    """
    prefixed_parts = [concat(lit(separator), part) for part in parts]
    return when(required_col.isNotNull(), concat(*prefixed_parts)).otherwise("")
