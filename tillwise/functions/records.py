"""Column expressions for parsing CSV records.

A quote starts a quoted field only at the beginning of the field; elsewhere it is a literal.
Repeated groups are possessive, so matching takes linear time and constant stack space regardless
of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'(?:"[^"]*")++'
_UNQUOTED = r'[^"\r\n]+(?:(?<!,)"+)?'
_RECORD = rf'(?:{_QUOTED}|{_UNQUOTED}|"|\r(?!\n))++'
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*),"

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_IN_OPEN_FIELD = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'


def split_into_records(text: Column) -> Column:
    """Split file contents into non-empty records, treating an unclosed quote as a literal."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record starting on this line continues on the next line."""
    return line.contains('"') & line.rlike(_ENDS_IN_OPEN_FIELD)


def closes_quotes(line: Column) -> Column:
    """Check whether the line's last quote follows a character other than a comma or a quote.

    Such a quote either closes a quoted field or is a literal, so no field can be open after it.
    This only inspects the end of the line and is much faster than ``ends_inside_quotes``.
    """
    suffix = F.substring_index(line, '"', -1)
    last_quote_pos = F.octet_length(line) - F.octet_length(suffix)
    prev_byte = F.substring(line.cast("binary"), last_quote_pos - 1, 1)
    return (last_quote_pos > 1) & ~prev_byte.isin(F.lit(b","), F.lit(b'"'))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.like('"%"'), unescaped).otherwise(field)
