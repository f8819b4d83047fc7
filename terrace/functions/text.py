"""Expressions for column names and plain text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, translate, trim


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a file header."""
    return col("`" + name.replace("`", "``") + "`")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def fold_label(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Other letters and whitespace are unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
