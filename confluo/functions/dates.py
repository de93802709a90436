"""Reading legacy free-text times into UTC timestamps.

Regional systems store many times as text in whatever shape the entering
application chose.  ``parse_timestamps`` turns such a column into a proper
``TimestampType`` with one fixed rule:

1. trim spaces, delete an ordinal suffix (st, nd, rd, th in any case) that
   directly follows a digit, and collapse runs of spaces;
2. the whole text must then match one of these shapes, tried in order:

   * ``yyyy-M-d`` with an optional time after ``T`` or a space
     (``H:mm``, optional ``:ss``, optional fraction of up to six digits,
     optional ``+HH:MM`` / ``-HH:MM`` offset)
   * ``d-M-yyyy``, ``M/d/yyyy``, ``d/M/yyyy``, ``yyyy/M/d``, each with an
     optional ``H:mm[:ss]``
   * ``Month d yyyy`` and ``Mon d yyyy`` (English names, any case, an
     optional comma after the day)
   * ``yyyy.M.d``

3. the first shape that gives a real calendar date wins, so ``03/05/2024``
   is March 5 and ``25/03/2024`` is March 25.  Without an offset the wall
   time is UTC; with one it is converted to UTC.  Anything else is NULL.

Everything is a native Spark expression (regular expressions plus one
``try_to_timestamp`` with an explicit offset), so it runs inside whole-stage
code generation and never throws under ANSI mode.  The result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from confluo.functions.common import as_col

# English month names and their three-letter abbreviations, month number 1-12.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = [
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
]

_TIME = r"(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?"

# Shapes of the cleaned text.  Each is anchored at both ends; ``\z`` keeps a
# trailing line break from matching.
ISO_DASH = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,6}))?)?([+-]\d{2}:\d{2})?)?\z"
)
DAY_FIRST_DASH = r"^(\d{1,2})-(\d{1,2})-(\d{4})" + _TIME + r"\z"
SLASHED = r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME + r"\z"
YEAR_FIRST_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})" + _TIME + r"\z"
MONTH_NAME = r"^([A-Za-z]+) (\d{1,2}),? (\d{4})\z"
DOTTED = r"^(\d{4})\.(\d{1,2})\.(\d{1,2})\z"


def clean_date_text(c) -> Column:
    """Trim, drop ordinal suffixes after digits and collapse spaces."""
    c = F.trim(as_col(c))
    c = F.regexp_replace(c, r"(?i)(\d)(st|nd|rd|th)", "$1")
    return F.regexp_replace(c, r" {2,}", " ")


def _month_map() -> Column:
    numbers = {}
    for i, (full, short) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1):
        numbers[full] = numbers[short] = str(i)
    return F.create_map(*[F.lit(x) for name, i in numbers.items() for x in (name, i)])


# Each shape is rewritten to one tagged, pipe-separated layout:
# tag|year|month|day|hour|minute|second|fraction|offset.  The patterns are
# anchored and no rewritten text matches a later pattern, so at most one
# rewrite applies.  S (month first) is retried day first when it is not a date.
_REWRITES = [
    (ISO_DASH, "I|$1|$2|$3|$4|$5|$6|$7|$8"),
    (DAY_FIRST_DASH, "D|$3|$2|$1|$4|$5|$6||"),
    (SLASHED, "S|$3|$1|$2|$4|$5|$6||"),
    (YEAR_FIRST_SLASH, "Y|$1|$2|$3|$4|$5|$6||"),
    (MONTH_NAME, "N|$3|$1|$2|||||"),
    (DOTTED, "P|$1|$2|$3|||||"),
]


# One canonical layout that every recognised shape is turned into.
_CANONICAL = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def date_fields(c) -> Column:
    """The tagged fields of cleaned time text: ``array<string>`` of nine parts, or a shorter array.

    A chain of anchored ``regexp_replace`` calls rewrites the recognised
    shape into fixed positions; text of no known shape stays one part.
    """
    c = clean_date_text(c)
    tagged = c
    for pattern, layout in _REWRITES:
        tagged = F.regexp_replace(tagged, pattern, layout)
    return F.split(F.when(~c.contains("|"), tagged), r"\|", -1)


def _canonical_text(fields: Column, month: Column, day: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS+hh:mm`` from the tagged fields."""
    def part(i):
        return F.try_element_at(fields, F.lit(i + 1))

    def two(c):
        return F.lpad(F.coalesce(F.when(c != "", c), F.lit("0")), 2, "0")

    return F.concat(
        part(1), F.lit("-"), two(month), F.lit("-"), two(day), F.lit(" "),
        two(part(4)), F.lit(":"), two(part(5)), F.lit(":"), two(part(6)), F.lit("."),
        F.rpad(F.coalesce(F.when(part(7) != "", part(7)), F.lit("0")), 6, "0"),
        F.coalesce(F.when(part(8) != "", part(8)), F.lit("+00:00")),
    )


def timestamp_from_fields(fields: Column) -> Column:
    """The UTC timestamp that ``date_fields`` describe, or NULL when they are not a real time.

    The fields are assembled into one canonical text with an explicit
    offset and parsed with a single pattern.  ``fields`` should be a column
    reference: it is read many times.
    """
    tag = F.try_element_at(fields, F.lit(1))
    named = F.try_element_at(_month_map(), F.lower(F.try_element_at(fields, F.lit(3))))
    month = F.coalesce(named, F.try_element_at(fields, F.lit(3)))
    day = F.try_element_at(fields, F.lit(4))
    first = F.try_to_timestamp(_canonical_text(fields, month, day), F.lit(_CANONICAL))
    # M/d/yyyy that is not a real date is tried again as d/M/yyyy.
    swapped = F.try_to_timestamp(_canonical_text(fields, day, month), F.lit(_CANONICAL))
    return F.when(F.size(fields) == 9, F.when(tag == "S", F.coalesce(first, swapped)).otherwise(first))


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _month_map_sql() -> str:
    numbers = {}
    for i, (full, short) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1):
        numbers[full] = numbers[short] = str(i)
    return "map(" + ", ".join(f"'{k}', '{v}'" for k, v in numbers.items()) + ")"


def parse_timestamps_sql(column: str) -> str:
    """``parse_timestamps`` as Spark SQL text over the SQL expression ``column``.

    The same rule as the column-expression form, sent to Spark as one SQL
    expression: building it costs one call instead of hundreds, which
    matters for plans that parse many columns.  The cleaned text and the
    fields are each bound once through one-element lambdas.
    """
    cleaned = (f"regexp_replace(regexp_replace(trim({column}), {sql_literal(r'(?i)(\d)(st|nd|rd|th)')}, '$1'), "
               f"{sql_literal(' {2,}')}, ' ')")
    tagged = "_txt"
    for pattern, layout in _REWRITES:
        tagged = f"regexp_replace({tagged}, {sql_literal(pattern)}, {sql_literal(layout)})"
    fields = f"split(CASE WHEN NOT contains(_txt, '|') THEN {tagged} END, {sql_literal(r'\|')}, -1)"

    def part(i):
        return f"try_element_at(_fld, {i + 1})"

    def two(x):
        return f"lpad(coalesce(nullif({x}, ''), '0'), 2, '0')"

    def canonical(month, day):
        return (f"try_to_timestamp(concat({part(1)}, '-', {two(month)}, '-', {two(day)}, ' ', {two(part(4))}, ':', "
                f"{two(part(5))}, ':', {two(part(6))}, '.', rpad(coalesce(nullif({part(7)}, ''), '0'), 6, '0'), "
                f"coalesce(nullif({part(8)}, ''), '+00:00')), '{_CANONICAL}')")

    month = f"coalesce(try_element_at({_month_map_sql()}, lower({part(2)})), {part(2)})"
    first = canonical(month, part(3))
    swapped = canonical(part(3), month)
    body = (f"CASE WHEN size(_fld) = 9 THEN (CASE WHEN {part(0)} = 'S' THEN coalesce({first}, {swapped}) "
            f"ELSE {first} END) END")
    inner = f"element_at(transform(array({fields}), _fld -> {body}), 1)"
    return f"element_at(transform(array({cleaned}), _txt -> {inner}), 1)"


def quote_column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_timestamps(c) -> Column:
    """Free text to a UTC ``timestamp`` by the mixed-format rule; NULL when unreadable.

    The fields are bound once through a one-element lambda, so the regular
    expressions run once per value however often the fields are read (a
    plain column expression would repeat them for every reference).  A
    column given by name is parsed through ``parse_timestamps_sql``.
    """
    if isinstance(c, str):
        return F.expr(parse_timestamps_sql(quote_column(c)))
    return F.element_at(F.transform(F.array(date_fields(c)), timestamp_from_fields), 1)
