"""Column expressions for product and query text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = "[a-z0-9]+"


def product_text() -> Column:
    """Return a product's searchable text: its description, or its name if the description is null."""
    return F.coalesce("product_description", "product_name").alias("product_text")


def tokens(text_col: str) -> Column:
    """Lowercase the text and extract ASCII alphanumeric tokens. Null gives an empty array.

    Accented letters act as delimiters, and non-Latin scripts produce no tokens.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def md5_bucket(key_col: str, buckets: int) -> Column:
    """Compute an engine-independent hash bucket: the first eight hex digits of the MD5, modulo ``buckets``."""
    hex_prefix = F.substring(F.md5(F.col(key_col).cast("string")), 1, 8)
    return (F.conv(hex_prefix, 16, 10).cast("bigint") % buckets).cast("int")


def has_feature(features_col: str, key: str, value: str) -> Column:
    """Check whether a ``key:value|key:value`` list contains the entry, ignoring case and surrounding spaces."""
    target = [key.strip(" ").lower(), value.strip(" ").lower()]
    lowered = F.lower(features_col)
    matches = F.exists(
        F.split(lowered, r"\|"),
        lambda entry: _trim_elements(F.split(entry, ":", 2)) == F.lit(target),
    )
    # The cheap substring check short-circuits most rows before the split.
    return lowered.contains(target[1]) & matches


def category_levels(hierarchy_col: str) -> Column:
    """Split a ``Top / Middle / Leaf`` path into trimmed, non-empty levels. Null gives an empty array."""
    return F.array_remove(
        _trim_elements(F.split(F.coalesce(hierarchy_col, F.lit("")), "/")), ""
    )


def _trim_elements(parts: Column) -> Column:
    return F.transform(parts, lambda part: F.trim(part))
