"""Numbers from text and from JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and the infinities, any letter case, optional sign.
NAN_TEXT = r"(?i)^[+-]?nan$"
NEGATIVE_INFINITY_TEXT = r"(?i)^-(inf|infinity)$"
POSITIVE_INFINITY_TEXT = r"(?i)^\+?(inf|infinity)$"
# In JSON text: whole strings and other characters since the last number, then a number.
BEFORE_AND_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# JSON number types as the variant type reports them.
VARIANT_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*)$"
VARIANT_FRACTION_TYPES = r"^(FLOAT|DOUBLE|DECIMAL\(.*)$"
VARIANT_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def number_from_trimmed(t: Column) -> Column:
    """:func:`number_from_text` for text that is already trimmed.

    Give it a column computed once (not an expression), so the checks below
    read it instead of recomputing it.
    """
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .when(t.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(t.rlike(NEGATIVE_INFINITY_TEXT), F.lit(float("-inf")))
        .when(t.rlike(POSITIVE_INFINITY_TEXT), F.lit(float("inf")))
    )


def number_from_text(text: Column) -> Column:
    """The nearest double to a decimal number written as text, else NULL.

    Leading and trailing white space is ignored. ``nan``, ``inf`` and
    ``infinity`` in any case, with an optional sign, give NaN and the
    infinities; anything else that is not a plain decimal number (``''``,
    ``'abc'``, ``'1,2'``, hexadecimal, type suffixes) gives NULL.
    """
    return number_from_trimmed(trimmed(text))


def variant_type(v: Column) -> Column:
    """The JSON type of a variant value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def is_json_string(v: Column, vtype: Column | None = None) -> Column:
    vt = variant_type(v) if vtype is None else vtype
    return F.coalesce(vt == "STRING", F.lit(False))


def is_json_integer(v: Column, vtype: Column | None = None) -> Column:
    vt = variant_type(v) if vtype is None else vtype
    return F.coalesce(vt.isin(*VARIANT_INTEGER_TYPES), F.lit(False))


def is_json_number(v: Column, vtype: Column | None = None) -> Column:
    vt = variant_type(v) if vtype is None else vtype
    return F.coalesce(vt.rlike(VARIANT_NUMBER_TYPES), F.lit(False))


def is_json_object(v: Column, vtype: Column | None = None) -> Column:
    vt = variant_type(v) if vtype is None else vtype
    return F.coalesce(vt.startswith("OBJECT"), F.lit(False))


def quoted_numbers(json: Column) -> Column:
    """Valid JSON text with every number outside of strings put in quotes.

    Parsers keep a number's value but not its digits (``376.00`` becomes
    ``376``); as a string it stays as written.
    """
    return F.regexp_replace(json, BEFORE_AND_NUMBER, '$1"$2"')


def json_number(v: Column, vtype: Column | None = None) -> Column:
    """A JSON value read as a double: a JSON number, or a string holding one.

    Strings follow :func:`number_from_text`; every other JSON type, a missing
    field and JSON null give NULL. Decimal literals convert exactly rounded.
    Pass ``vtype`` when the value's type is already computed.
    """
    vt = variant_type(v) if vtype is None else vtype
    return (
        F.when(vt.rlike(VARIANT_NUMBER_TYPES), F.try_variant_get(v, "$", "double"))
        .when(vt == "STRING", number_from_text(F.try_variant_get(v, "$", "string")))
    )


def json_number_parts(v: Column, vtype: Column) -> tuple[Column, Column]:
    """``(number, trimmed text)`` of a JSON value, for two-step parsing.

    Project both as columns, then combine with :func:`json_number_from_parts`:
    each costly step then runs once per row.
    """
    number = F.when(vtype.rlike(VARIANT_NUMBER_TYPES), F.try_variant_get(v, "$", "double"))
    text = F.when(vtype == "STRING", trimmed(F.try_variant_get(v, "$", "string")))
    return number, text


def json_number_from_parts(number: Column, text: Column) -> Column:
    return F.when(number.isNotNull(), number).otherwise(number_from_trimmed(text))


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def missing_as_null(x: Column) -> Column:
    """NaN as NULL, so that both count as a missing value."""
    return F.when(~F.isnan(x), x)
