"""Parse tab-separated records using the declared schema for each file type.

A field that starts with a double quote extends to its closing quote, and a doubled quote inside it is an escaped quote.
Quotes elsewhere are literal characters. Empty fields, missing fields and unparseable numbers become
null. Unlike Spark's CSV reader, this parser keeps each record's file and line number and reports why it is malformed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.sources.tables import SCHEMAS


@dataclass(frozen=True)
class FileKind:
    """A feed file type and its target table."""

    file_name: str
    table: str
    header_names: tuple[str, ...]

    @property
    def header(self) -> str:
        return "\t".join(self.header_names)

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of target table column names to data types, in field order."""
        return dict(column.split() for column in SCHEMAS[self.table].split(", "))


# The three feed file types and their required headers.
PRODUCTS = FileKind(
    "product.csv",
    "products",
    (
        "product_id",
        "product_name",
        "product_class",
        "category hierarchy",
        "product_description",
        "product_features",
        "rating_count",
        "average_rating",
        "review_count",
    ),
)
QUERIES = FileKind("query.csv", "search_queries", ("query_id", "query", "query_class"))
LABELS = FileKind("label.csv", "judgments", ("id", "query_id", "product_id", "label"))
FILE_KINDS = (PRODUCTS, QUERIES, LABELS)

# Possessive quantifiers prevent backtracking, keeping matching linear and avoiding stack overflows on long fields.
QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD_AFTER_TAB = rf'\t((?:"{QUOTED_BODY})?+[^\t]*+)'
_QUOTED_PARTS = rf'(?s)^"({QUOTED_BODY})"?(.*)'
_NUMBER_PATTERNS = {
    "bigint": r"^[+-]?[0-9]++\z",
    "float": r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z",
}


def with_fields(records: DataFrame) -> DataFrame:
    """Add a ``fields`` array column by splitting ``line_text`` and unquoting each field."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), "line_text"), F.lit(_FIELD_AFTER_TAB), 1
    )
    has_no_quotes = ~F.col("line_text").contains('"')
    fields = F.when(has_no_quotes, F.split("line_text", "\t")).otherwise(
        F.transform(quoted_fields, _unquote)
    )
    # Wrap the split in explode() so it is evaluated once; a downstream filter would otherwise repeat it per field.
    return records.withColumn("fields", F.explode(F.array(fields)))


def fault(kind: FileKind) -> Column:
    """Validate ``fields`` against the schema for ``kind`` and return an error code, or null if the record is valid."""
    bad_number_checks = [
        (F.get("fields", position) != "") & _typed_field(position, type_name).isNull()
        for position, type_name in enumerate(kind.columns.values())
        if type_name in _NUMBER_PATTERNS
    ]
    return (
        F.when(F.size("fields") < len(kind.columns), "too_few_fields")
        .when(F.size("fields") > len(kind.columns), "too_many_fields")
        .when(reduce(or_, bad_number_checks), "bad_number")
    )


def parse_records(records: DataFrame, kind: FileKind) -> DataFrame:
    """Parse ``line_text`` into typed columns, keeping ``file_id`` and ``line_no`` and adding a ``fault`` error code."""
    columns = [
        _typed_field(position, type_name).alias(name)
        for position, (name, type_name) in enumerate(kind.columns.items())
    ]
    return with_fields(records).select(
        *columns, "file_id", "line_no", fault(kind).alias("fault")
    )


def _unquote(field: Column) -> Column:
    body, suffix = (F.regexp_extract(field, _QUOTED_PARTS, group) for group in (1, 2))
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(body, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def _typed_field(position: int, type_name: str) -> Column:
    field = f"get(fields, {position})"
    if type_name in _NUMBER_PATTERNS:
        return F.expr(
            f"if({field} RLIKE r'{_NUMBER_PATTERNS[type_name]}', try_cast({field} AS {type_name}), NULL)"
        )
    return F.expr(f"if({field} = '', NULL, {field})")
