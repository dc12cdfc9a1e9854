"""Parse and format CSV in string columns.

Spark's CSV reader requires files with a common header, whereas these expressions work on any string value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, including the header. Empty lines and a leading byte order mark are skipped."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def split_csv_fields(record: Column | str) -> Column:
    """Split a CSV record into fields without unquoting them."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)


def parse_csv_header(records: Column | str) -> Column:
    """Return the column names from the first record, or null if there are no records."""
    return F.transform(split_csv_fields(F.get(records, 0)), unquoted)


def quote_csv_field(col_name: str) -> Column:
    """Format a string column as a CSV field, quoting it only when necessary."""
    quoted = F.concat(
        F.lit('"'), F.replace(col_name, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(F.col(col_name).rlike(r'[",\r\n]'), quoted).otherwise(F.col(col_name))


def format_csv_line(*fields: Column | str) -> Column:
    """Join ``fields`` into a newline-terminated CSV record. Nulls become empty fields."""
    string_cols = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    return F.concat(F.array_join(F.array(*string_cols), ",", ""), F.lit("\n"))
