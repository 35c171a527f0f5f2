"""Column functions for cleaning feed cells and formatting report text.

All are built from Spark's own expressions, so they run inside generated code
on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab to carriage
# return, space, next line, no-break space, Ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITE_SPACE = "".join(
    chr(cp)
    for cp in (
        *range(0x0009, 0x000E), 0x0020, 0x0085, 0x00A0, 0x1680,
        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

# The replacement character a UTF-8 decoder leaves for bytes it cannot read.
REPLACEMENT_CHAR = "\ufffd"


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space from both ends (plain ``trim`` only removes spaces)."""
    return F.trim(c, F.lit(UNICODE_WHITE_SPACE))


def remove_first_hash(c: Column) -> Column:
    """Delete the first ``#`` only; later ones stay."""
    pos = F.instr(c, "#")
    before = c.substr(F.lit(1), pos - 1)
    after = c.substr(pos + 1, F.char_length(c))
    return F.when(pos > 0, F.concat(before, after)).otherwise(c)


def clean_label(c: Column) -> Column:
    """Expense types and descriptions: null to '', strip, then drop the first '#'."""
    return remove_first_hash(strip_unicode(F.coalesce(c, F.lit(""))))


def normalise_supplier(c: Column) -> Column:
    """Supplier names: null to '', strip, upper case. No fuzzy merging."""
    return F.upper(strip_unicode(F.coalesce(c, F.lit(""))))


def text_or_empty(c: Column) -> Column:
    """Identifier cells: null to '', otherwise exactly as written."""
    return F.coalesce(c.cast("string"), F.lit(""))


_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_day_month_year(c: Column) -> Column:
    """Parse a whole cell written d/m/yyyy into a date; anything else is null.

    One- or two-digit day and month; the date must exist (31/02 and the year 0000 are null).
    """
    return F.when(c.rlike(_DMY), F.try_to_date(c, "d/M/yyyy"))


_SIGNED_DECIMAL = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"


def parse_amount(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse a money cell: delete every £ , and ", then read a signed decimal.

    Spaces around the number are allowed. Brackets, words, exponents and
    damaged pound signs give null.
    """
    bare = F.translate(c, '£,"', "")
    return F.when(bare.rlike(_SIGNED_DECIMAL),
                  F.trim(bare).try_cast(f"decimal({precision},{scale})"))


def whole_pounds(c: Column) -> Column:
    """Money as whole pounds, halves to even, comma-grouped: 934000.50 -> '934,000'."""
    return F.format_number(c, 0)


def grouped_count(c: Column) -> Column:
    """An integer with comma thousands separators."""
    return F.format_number(c.cast("long"), 0)


def fixed_decimals(c: Column, places: int) -> Column:
    """A number with exactly ``places`` decimals and no thousands separators."""
    return F.regexp_replace(F.format_number(c.cast("double"), places), ",", "")


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 as double; 0.0 when the denominator is 0."""
    return F.coalesce(share(numerator, denominator) * F.lit(100.0), F.lit(0.0))


def month_key(date_col: Column) -> Column:
    """The yyyy-MM month of a date."""
    return F.date_format(date_col, "yyyy-MM")


def file_month(name: Column) -> Column:
    """First day of the month that a file name like 'HMRC Mar 2025.csv' gives, else null."""
    stamp = F.regexp_extract(name, r"\b([A-Z][a-z]{2}) ([0-9]{4})\b", 0)
    return F.try_to_date(F.concat(F.lit("01 "), stamp), "dd MMM yyyy")


def parent_folder(path_col: Column) -> Column:
    """The immediate parent folder of a '/'-separated path ('' at the top level)."""
    return F.regexp_extract(path_col, r"([^/]*)/[^/]*$", 1)


def company_name(supplier: Column) -> Column:
    """One spelling of a company's legal name: 'A & B LTD.' and 'A AND B LIMITED' are the same.

    Only '&', punctuation, spacing and LTD are evened out; other legal forms stay apart.
    """
    words = F.regexp_replace(F.replace(supplier, F.lit("&"), F.lit(" AND ")), r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(words, r"(?<![^ ])LTD(?![^ ])", "LIMITED"))
