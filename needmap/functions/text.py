"""Column expressions for normalizing names and parsing numbers from manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match all Unicode whitespace, including tabs and no-break spaces.
_TRIMMED_CONTENT = r"(?sU)\S(?:.*\S)?"
_PLAIN_DECIMAL = r"(?U)\A\s*+(([+-]?[0-9]++)(?:\.[0-9]++)?)\s*+\z"
_DIGITS = r"\A[0-9]++\z"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_DOTLESS_I = "ı"
_NONCHARACTER = chr(0xFFFF)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.regexp_extract(text, _TRIMMED_CONTENT, 0)


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return ~F.coalesce(F.rlike(text, F.lit(r"(?U)\S")), F.lit(False))


def name_key(name: Column | str) -> Column:
    """Build a normalized key that matches exactly when two names are equal after trimming and Unicode case folding.

    Lowercasing and then uppercasing merges the same letters as case folding (ß and ss, σ and ς), except that it
    would also merge the dotless i with i. That letter is therefore replaced with a caseless placeholder.
    """
    return F.upper(
        F.replace(F.lower(trimmed(name)), F.lit(_DOTLESS_I), F.lit(_NONCHARACTER))
    )


def title_case(name: Column | str) -> Column:
    """Capitalize each word. Unlike ``initcap``, this also capitalizes after hyphens, dots and apostrophes."""
    words = F.regexp_extract_all(name, F.lit(f"(?s)(?=.)[{_CASED}]*+[^{_CASED}]*+"), 0)

    def capitalize(word: Column) -> Column:
        first_char = F.substring(word, 1, 1)
        return F.concat(
            F.upper(first_char),
            F.substr(F.lower(word), F.length(F.lower(first_char)) + 1),
        )

    return F.array_join(F.transform(words, capitalize), "")


def plain_decimal(text: Column | str, as_type: str = "double") -> Column:
    """Parse digits with an optional sign and fraction. Return null for other input, e.g. ``12,5``, ``7d``, ``NaN``."""
    return F.regexp_extract(text, _PLAIN_DECIMAL, 1).try_cast(as_type)


def format_plain_decimal(col_name: str) -> Column:
    """Format a double column so that ``plain_decimal`` can parse it.

    A plain cast would use scientific notation, such as 1.2E7, for very large and very small values.
    """
    fixed_point = F.expr(f"format_number(`{col_name}`, '0.' || repeat('#', 340))")
    return F.when(
        F.abs(col_name).between(1e-3, 9e6), F.col(col_name).cast("string")
    ).otherwise(fixed_point)


def round_decimal(text: Column | str, places: int) -> Column:
    """Parse a plain decimal and round it half to even, using its decimal digits rather than a binary approximation."""
    return F.coalesce(
        F.bround(plain_decimal(text, "decimal(38,24)"), places).cast("double"),
        plain_decimal(text),
    )


def whole_part(text: Column | str) -> Column:
    """Return the integer part of a plain decimal as an int, or null if the text is invalid or the value overflows."""
    return F.regexp_extract(text, _PLAIN_DECIMAL, 2).try_cast("int")


def digits_as_int(text: Column | str) -> Column:
    """Parse a string of ASCII digits as an int. Return null for any other input or on overflow."""
    return F.regexp_extract(text, _DIGITS, 0).try_cast("int")
