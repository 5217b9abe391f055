"""SQL expressions for validating and parsing CSV lines of raw readings."""

from itertools import chain

from fleetgauge.functions.columns import sql_string_literals
from fleetgauge.schema import RAW_COLUMNS

# Spark CSV options for doubled quotes. Without `charToEscapeQuoteEscaping`, the parser drops adjacent NUL characters.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers prevent backtracking, which keeps matching linear on very long lines.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD_PATTERN = r'[^,"]++(?:"[^,"]*+"[^,"]*+)*+'
_TEXT_FIELD_PATTERN = f"(?:{_UNQUOTED_FIELD_PATTERN}|{_QUOTED_FIELD_PATTERN})?"
_NUMERIC_FIELD_PATTERN = r"(?: *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+|NaN|-?Inf(?:inity)?)?"
_RECORD_PATTERN = rf'^{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN},(?:{_NUMERIC_FIELD_PATTERN}|"{_NUMERIC_FIELD_PATTERN}"),{_TEXT_FIELD_PATTERN}\z'
# A field with no CSV special characters. Spark's parser treats U+FFFF as a line terminator.
_PLAIN_FIELD_PATTERN = r'[^,"\x00\r\n\x{FFFF}]*+'
_PLAIN_RECORD_PATTERN = rf"^{_PLAIN_FIELD_PATTERN},{_PLAIN_FIELD_PATTERN},{_PLAIN_FIELD_PATTERN},{_PLAIN_FIELD_PATTERN},{_NUMERIC_FIELD_PATTERN},{_PLAIN_FIELD_PATTERN}\z"
_SIX_FIELDS_PATTERN = rf"^{','.join([_TEXT_FIELD_PATTERN] * 6)}\z"


def has_six_fields(line: str) -> str:
    return f"({line} RLIKE r'{_SIX_FIELDS_PATTERN}')"


def is_numeric_or_empty(field: str) -> str:
    """Check whether the value field (the fifth in a record) is empty or numeric."""
    return f"(coalesce({field}, '') RLIKE r'^{_NUMERIC_FIELD_PATTERN}\\z')"


def is_valid_record(line: str) -> str:
    """Check whether the line has six fields and the fifth is empty or numeric. Header lines always fail.

    Spark's DROPMALFORMED mode validates only the columns that a query reads, so two queries over one file
    can see different rows. This check always validates the whole line.
    """
    return f"({line} RLIKE r'{_RECORD_PATTERN}')"


def parse_record_fields(line: str) -> str:
    """Parse the six fields into a struct of untrimmed strings. Empty fields become null."""
    schema_ddl = ", ".join(f"{name} string" for name in RAW_COLUMNS)
    return f"from_csv({line}, '{schema_ddl}', map({sql_string_literals(chain(*CSV_QUOTE_OPTIONS.items()))}))"


def plain_parts(line: str) -> str:
    """Split a record on commas into an array of six fields. Return null if it is invalid or needs a CSV parser."""
    return f"IF({line} RLIKE r'{_PLAIN_RECORD_PATTERN}', split({line}, ','), NULL)"


def parse_plain_fields(parts: str) -> str:
    """Convert a `plain_parts` array to the same struct that `parse_record_fields` returns."""
    fields = (
        f"nullif({parts}[{index}], '') AS {name}"
        for index, name in enumerate(RAW_COLUMNS)
    )
    return f"struct({', '.join(fields)})"
