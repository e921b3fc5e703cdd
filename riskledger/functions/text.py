"""SQL expressions for cleaning codes and parsing CSV text."""

from __future__ import annotations

from collections.abc import Mapping

from riskledger.functions.sql import literal, is_in

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Field values treated as null in delivered CSV files.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"

# Possessive quantifiers never backtrack, so fields of any length match in constant stack space.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_FIELD_AND_COMMA_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"


def strip_whitespace(code: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and no-break spaces.

    Most codes begin and end with a visible ASCII character, so they skip the expensive ``btrim``.
    """
    boundaries = (code, f"substr({code}, -1)")
    is_trimmed = " AND ".join(
        f"{boundary} >= '!' AND {boundary} < '~'" for boundary in boundaries
    )
    return f"if({is_trimmed}, {code}, btrim({code}, {literal(WHITE_SPACE)}))"


def normalize_text(text: str) -> str:
    """Trim and uppercase text, and remove Spanish accents, whether precomposed or combining."""
    accented = literal("ÁÉÍÓÚÜÑ\u0301\u0303\u0308")
    return f"translate(upper({strip_whitespace(text)}), {accented}, 'AEIOUUN')"


def recode(code: str, replacements: Mapping[str, str]) -> str:
    """Replace exact matches, leaving other values and nulls unchanged."""
    when_clauses = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in replacements.items()
    )
    return f"CASE {code} {when_clauses} ELSE {code} END" if when_clauses else code


def null_if_marker(text: str) -> str:
    return f"if({is_in(text, NULL_MARKERS)}, NULL, {text})"


def parse_number(text: str, data_type: str) -> str:
    """Parse a plain, optionally signed number as ``data_type``; null if invalid or on overflow.

    A cast alone would also accept exponents and surrounding spaces.
    """
    pattern = _DECIMAL_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN
    return f"if({text} RLIKE {literal(pattern)}, try_cast({text} AS {data_type}), NULL)"


def parse_csv_value(text: str, data_type: str) -> str:
    """Cast a CSV field to ``data_type``, returning null for null markers and invalid numbers.

    Integers may end in ``.0``, as many tools write them that way in columns with missing values.
    """
    if data_type == "string":
        return null_if_marker(text)
    integer_text = rf"regexp_replace({text}, r'\.0*\z', '')"
    return f"coalesce(try_cast({text} AS {data_type}), try_cast({integer_text} AS {data_type}))"


def split_csv_records(content: str) -> str:
    """Split CSV content into records, header first, skipping the byte-order mark and empty lines.

    Line breaks inside quoted fields are preserved.
    """
    return f"regexp_extract_all({content}, {literal(_RECORD_PATTERN)}, 1)"


def split_csv_fields(record: str) -> str:
    """Split a record into unquoted fields.

    Unlike ``from_csv``, this does not require the schema, which varies by file.
    """
    raw_fields = (
        f"regexp_extract_all({record} || ',', {literal(_FIELD_AND_COMMA_PATTERN)}, 1)"
    )
    unquote = (
        """f -> if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""if(contains({record}, '"'), transform({raw_fields}, {unquote}), split({record}, ','))"""
