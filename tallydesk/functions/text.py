"""String expressions for Unicode-aware trimming and id formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's ``trim`` only strips spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex character classes, without the enclosing brackets.
SPACE_CLASS = r"\p{IsWhite_Space}"
WORD_CLASS = r"\p{L}\p{N}_"

# Placeholder for a null symbol or asset class in a report key.
NONE_LABEL = "(none)"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is empty or all whitespace, short-circuiting on other characters."""
    return ~F.rlike(text, F.lit(f"[^{SPACE_CLASS}]"))


def fill_null_label(text: Column | str) -> Column:
    """Replace null with the :data:`NONE_LABEL` placeholder."""
    return F.coalesce(text, F.lit(NONE_LABEL))


def broker_event_id(file_id: Column | str, line_no: Column | str) -> Column:
    """Build a surrogate key from the file id and line number, as confirmations have no id."""
    return F.format_string("BRK%08d-%08d", file_id, line_no)


def parse_broker_event_id(event_id: Column | str) -> tuple[Column, Column]:
    """Parse a :func:`broker_event_id` into file id and line number. Other ids yield nulls."""
    file_id, line_no = (
        F.regexp_extract(event_id, r"^BRK(\d+)-(\d+)$", group) for group in (1, 2)
    )
    return file_id.try_cast("long"), line_no.try_cast("long")


def case_id(case_number: Column | str) -> Column:
    """Format a review case id from its zero-based sequence number."""
    return F.format_string("CASE-%05d", case_number)
