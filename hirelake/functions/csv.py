"""CSV record parsing as column expressions.

A record is one line of text. Fields split at commas outside double quotes;
a field wholly enclosed in quotes loses the enclosing quotes and has each
doubled quote turned into one. Quoted fields may hold commas and newlines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: quoted spans, runs of ordinary text, or a
# stray quote taken literally. Possessive so long fields never backtrack.
_FIELD = r',((?:"[^"]*"|[^,"]+|")*+)'
# A field wholly enclosed in quotes, with only doubled quotes inside.
_QUOTED = r'^"(?:[^"]++|"")*+"\z'

# One field of a CSV file after its leading comma: quoted if a quote is its
# first character, with what follows the closing quote.
_FILE_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_FILE_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(text: Column) -> Column:
    """Empty, or spaces only: such lines hold no record in an upload."""
    return text.rlike(r"^ *\z")


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; other text as is."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column) -> Column:
    """The record's fields, in order, unquoted: ARRAY<STRING>, never empty."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    return _unless_plain(text, F.transform(raw, unquote))


def _unless_plain(text: Column, fields: Column) -> Column:
    """``fields``, but a record without any quote, as most are, is only cut at its commas, which is faster."""
    return F.when(text.contains('"'), fields).otherwise(F.split(text, ",", -1))


def split_file_fields(text: Column) -> Column:
    """The fields of a record as CSV files quote them: ARRAY<STRING>, never empty.

    Only a quote at a field's start opens quoting; text after the closing quote
    stays part of the field, and any other quote is a character like others.
    """

    def value(field: Column) -> Column:
        inner, rest = (F.regexp_extract(field, _FILE_QUOTED, i) for i in (1, 2))
        return F.when(field.rlike(_FILE_QUOTED), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FILE_FIELD), F.lit(1))
    return _unless_plain(text, F.transform(fields, value))
