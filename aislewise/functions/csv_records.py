"""Strict parsing of individual CSV records.

Spark's CSV reader repairs broken quoting and pads short records. Legacy audience files need strict parsing
so that malformed lines can be detected and quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted (inner quotes doubled) or unquoted field. Possessive quantifiers avoid stack overflow on long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_csv_record(line: Column) -> Column:
    """Split a record into raw fields, preserving quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes. Return null if the field is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_header(line: Column) -> Column:
    """Split a header line into fields, unquoting simple column names. Return null if it is malformed."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, r'(?<=\A|,)"(\w+)"(?=,|\z)', "$1")
    ).otherwise(line)
    return split_csv_record(unquoted)


def get_field_by_name(header: Column, fields: Column, name: str) -> Column:
    """Return the raw field for the header column `name`, or null if it is missing."""
    return F.get(fields, F.array_position(header, name).cast("int") - 1)


def identifier(text: Column) -> Column:
    """Parse an id of 1 to 18 digits as a long. Anything else, including spreadsheet notation like 1.23E+04, is null."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))
