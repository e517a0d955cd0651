"""Text helpers: missing-value tokens, whitespace stripping, header styles."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that CSV uploads use for a missing value.
CSV_NULL_TOKENS = ["", "NA", "NaN", "nan", "null", "NULL", "N/A"]

# Tokens the sampling imputer treats as missing after trimming whitespace.
SAMPLE_MISSING_TOKENS = ["", "nan", "?"]

# Spellings of the flag columns read as true / false.
FLAG_TRUE = ["t", "true", "yes", "y", "1"]
FLAG_FALSE = ["f", "false", "no", "n", "0"]

# Spellings of the label read as poisonous.
POSITIVE_LABELS = ["p", "poison", "poisonous"]

# Byte-order mark that some uploads start with.
BOM = "﻿"


def strip_ws(c: Column) -> Column:
    """Strip leading and trailing whitespace, tabs and line breaks included.

    Spark's ``trim`` removes spaces only, so a regex does the job.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nan_to_null(c: Column) -> Column:
    """NULL for NaN doubles; Spark otherwise sorts NaN above every number."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def header_style_a(name: str) -> str:
    """Strip, lower-case, '-' to '_' (the loader's header style)."""
    return name.strip().lower().replace("-", "_")


def header_style_b(name: str) -> str:
    """Strip, runs of non-word characters to '_', trim '_', keep case."""
    out = re.sub(r"[^\w]+", "_", name.strip())
    return out.strip("_")


def header_style_c(name: str) -> str:
    """Strip, '-' to '_', keep case (the CSV rewriter's header style)."""
    return name.strip().replace("-", "_")


def col_style_a(c: Column) -> Column:
    return F.regexp_replace(F.lower(strip_ws(c)), "-", "_")


def col_style_b(c: Column) -> Column:
    replaced = F.regexp_replace(strip_ws(c), r"[^\p{L}\p{N}_]+", "_")
    return F.regexp_replace(replaced, r"^_+|_+$", "")


def col_style_c(c: Column) -> Column:
    return F.regexp_replace(strip_ws(c), "-", "_")


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number with '.' as the point
    (an optional sign, digits, an optional fraction; no exponent)."""
    return c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")


__all__ = [
    "CSV_NULL_TOKENS", "SAMPLE_MISSING_TOKENS", "FLAG_TRUE", "FLAG_FALSE",
    "POSITIVE_LABELS", "BOM", "strip_ws", "nan_to_null", "header_style_a",
    "header_style_b", "header_style_c", "col_style_a", "col_style_b",
    "col_style_c", "is_decimal_text", "unicodedata",
]
