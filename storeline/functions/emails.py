"""Email syntax rule shared by registration and the account audit."""

from __future__ import annotations

from pyspark.sql import Column

# Exactly one @; a non-empty local part without white space; a domain of two
# or more dot-separated non-empty labels of letters, digits or hyphens whose
# last label is at least two letters.
EMAIL_PATTERN = r"^[^@\s\p{Z}\x{85}]+@(?:[\p{L}0-9-]+\.)+\p{L}{2,}\z"


def is_valid_email(text: Column) -> Column:
    return text.rlike(EMAIL_PATTERN)
