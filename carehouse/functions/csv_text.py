"""RFC 4180 CSV parsing for columns that hold one whole file per value.

`from_csv` parses a single record and silently repairs malformed quoting, so it can neither split nor validate
a file. All patterns here are possessive: they run in linear time without stack growth at any file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_LONE_CARRIAGE_RETURN = r"\r(?!\n)"
_RECORD = rf'(?:{_QUOTED}|[^"\r\n]++|{_LONE_CARRIAGE_RETURN})++'


def split_records(text: Column, separator: str) -> Column:
    """Split a file into records of unquoted fields, header first. Return null if the quoting is malformed.

    LF or CRLF ends a record. A leading byte-order mark and empty lines are skipped.
    """
    body = F.regexp_replace(text, r"\A\x{FEFF}", "")
    field_re = rf'(?:{_QUOTED}|(?:[^"{separator}\r\n]++|{_LONE_CARRIAGE_RETURN})*+)'
    has_valid_quoting = body.rlike(
        rf"\A{field_re}(?:(?:{separator}|\r?\n){field_re})*+\z"
    )

    def split_fields(record: Column) -> Column:
        raw_fields = F.regexp_extract_all(
            F.concat(record, F.lit(separator)), F.lit(f"({field_re}){separator}"), 1
        )
        return F.transform(raw_fields, _unquote)

    return F.when(
        has_valid_quoting,
        F.transform(F.regexp_extract_all(body, F.lit(_RECORD), 0), split_fields),
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
