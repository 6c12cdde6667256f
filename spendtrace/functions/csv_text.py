"""Parsing of CSV content stored in a string column.

Spark's CSV reader applies one schema to all files, and `from_csv` parses one record with a fixed
schema. Neither suits exports where each file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A field is quoted only if it starts with a quote. All quantifiers are possessive, which keeps
# matching linear and avoids stack overflows on long fields.
_QUOTED_PART_PATTERN = r'"(?:[^"]++|"")*+"?+'
_UNQUOTED_PART_PATTERN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PART_PATTERN})?+{_UNQUOTED_PART_PATTERN}"
_RECORD_PATTERN = (
    rf"(?!\r?\n|\z|\A{BYTE_ORDER_MARK}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_CLOSED_FIELDS_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+[,\n])*+\z'
_QUOTES_PATTERN = r'^"|"("?)'


def csv_records(content: str) -> Column:
    """Split a file into records, header first, dropping the BOM, line endings and empty lines."""
    return expr(f"regexp_extract_all({content}, r'{_RECORD_PATTERN}', 0)")


def csv_first_record(content: str) -> Column:
    """Return the first of `csv_records`, or an empty string, without parsing the rest."""
    return expr(_first_record_sql(content))


def csv_header(content: str) -> Column:
    """Parse the column names from a file's header."""
    fields = _quote_aware_split_sql(_first_record_sql(content))
    return expr(f"transform({fields}, name -> {_unquote_sql('name')})")


def ends_within_quotes(lines: str) -> Column:
    """Return whether the text ends inside a quoted field.

    The text must start at a record boundary and end with a line ending.
    """
    return expr(f"({lines}) NOT RLIKE r'{_CLOSED_FIELDS_PATTERN}'")


def csv_fields(record: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    has_quotes = f"""contains({record}, '"')"""
    return expr(
        f"if({has_quotes}, {_quote_aware_split_sql(record)}, split({record}, ','))"
    )


def unquote(field: str) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return expr(_unquote_sql(field))


def _first_record_sql(content: str) -> str:
    return f"regexp_extract(coalesce({content}, ''), r'{_RECORD_PATTERN}', 0)"


def _quote_aware_split_sql(record: str) -> str:
    return f"regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})', 1)"


def _unquote_sql(field: str) -> str:
    return f"""if(startswith({field}, '"'), regexp_replace({field}, '{_QUOTES_PATTERN}', '$1'), {field})"""
