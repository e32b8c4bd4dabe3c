"""Wallet address checks and normal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.functions.json_fields import as_string, is_falsy_scalar, is_missing

# 40 hex digits, either case, after an optional leading 0x.
WALLET_PATTERN = r"^(?:0x)?([0-9a-fA-F]{40})\z"


def is_wallet(text: Column) -> Column:
    return text.rlike(WALLET_PATTERN)


def normal_wallet(text: Column) -> Column:
    """'0x' plus the lower-cased digits for a valid wallet text, else null."""
    return F.when(is_wallet(text),
                  F.concat(F.lit("0x"), F.lower(F.regexp_extract(text, WALLET_PATTERN, 1))))


def wallet_state(value: Column, empty_containers_missing: bool = False) -> tuple[Column, Column]:
    """('missing' | 'invalid' | 'ok', wallet) for an address field given as VARIANT.

    Missing is absent, null, "", 0 or false (and [] or {} when
    ``empty_containers_missing``); any other non-string is invalid.
    """
    text = as_string(value)
    missing = is_missing(value) if empty_containers_missing else F.coalesce(is_falsy_scalar(value), F.lit(True))
    state = (F.when(missing, F.lit("missing"))
             .when(F.coalesce(is_wallet(text), F.lit(False)), F.lit("ok"))
             .otherwise(F.lit("invalid")))
    return state, F.when(state == "ok", normal_wallet(text))
