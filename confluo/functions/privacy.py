"""Hashing, masking and standardizing personal contact data.

These replace per-row Python functions with native expressions, so masking a
billion customer rows stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from confluo.functions.common import as_col, strip_whitespace
from confluo.functions.dates import quote_column, sql_literal
from confluo.functions.text import EMAIL_SHAPE

SHA256_HEX = r"^[0-9A-Fa-f]{64}\z"
MASK_SUFFIX = "***"
PHONE_MASK_FALLBACK = "+XX-***-***-XXXX"
# '+', one to three digits (as many as possible), anything (as little as
# possible), and four digits at the very end.
_PHONE_PARTS = r"^(\+[0-9]{1,3})(.*?)([0-9]{4})\z"
# An already masked name: one character and three asterisks.
MASKED_NAME = r"^.\*\*\*\z"
# An already masked phone: country code and last four digits, or the fallback.
MASKED_PHONE = r"^(\+[0-9]{1,3}-\*\*\*-\*\*\*-[0-9]{4}|\+XX-\*\*\*-\*\*\*-XXXX)\z"


def hash_emails(c) -> Column:
    """SHA-256 hex digest of an address; existing 64-digit hex digests pass through.

    Outer white space of any kind is removed first.  The address is hashed as
    written (no lower-casing).  Other values, truncated digests included, and
    NULL give NULL.
    """
    v = strip_whitespace(as_col(c))
    return F.when(v.rlike(SHA256_HEX), v).when(v.rlike(EMAIL_SHAPE), F.sha2(v, 256))


def mask_names(c) -> Column:
    """First character upper-cased followed by ``***``; blank or NULL gives NULL."""
    v = strip_whitespace(as_col(c))
    return F.when(v != "", F.concat(F.upper(F.substring(v, 1, 1)), F.lit(MASK_SUFFIX)))


def mask_phones(c) -> Column:
    """Country code and last four digits, e.g. ``+49-***-***-1234``.

    NULL or empty gives NULL; other shapes give ``+XX-***-***-XXXX``.
    """
    raw = as_col(c)
    compact = F.regexp_replace(strip_whitespace(raw), r"[ .]", "")
    masked = F.concat(
        F.regexp_extract(compact, _PHONE_PARTS, 1),
        F.lit("-***-***-"),
        F.regexp_extract(compact, _PHONE_PARTS, 3),
    )
    return (F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
            .when(compact.rlike(_PHONE_PARTS), masked)
            .otherwise(F.lit(PHONE_MASK_FALLBACK)))


@dataclass(frozen=True)
class NumberingPlan:
    """What makes a national number valid behind one country calling code."""

    calling_code: str
    trunk_prefix: str
    national_pattern: str


# Calling code, trunk prefix dialled before national numbers, and the shape of
# a valid national significant number.  Country calling codes are prefix-free,
# so at most one entry matches a number.  Callers may pass their own list.
DEFAULT_NUMBERING_PLANS = [
    NumberingPlan("1", "1", r"[2-9][0-9]{2}[2-9][0-9]{6}"),      # US, Canada
    NumberingPlan("81", "0", r"[1-9][0-9]{8,9}"),                # Japan
    NumberingPlan("44", "0", r"[1-9][0-9]{8,9}"),                # United Kingdom
    NumberingPlan("49", "0", r"[1-9][0-9]{5,13}"),               # Germany
    NumberingPlan("33", "0", r"[1-9][0-9]{8}"),                  # France
    NumberingPlan("39", "", r"[0-9]{6,11}"),                     # Italy
    NumberingPlan("34", "", r"[6-9][0-9]{8}"),                   # Spain
    NumberingPlan("31", "0", r"[1-9][0-9]{8}"),                  # Netherlands
    NumberingPlan("32", "0", r"[1-9][0-9]{7,8}"),                # Belgium
    NumberingPlan("43", "0", r"[1-9][0-9]{3,12}"),               # Austria
    NumberingPlan("45", "", r"[2-9][0-9]{7}"),                   # Denmark
    NumberingPlan("46", "0", r"[1-9][0-9]{6,9}"),                # Sweden
    NumberingPlan("48", "", r"[1-9][0-9]{8}"),                   # Poland
    NumberingPlan("30", "", r"[2-9][0-9]{9}"),                   # Greece
    NumberingPlan("351", "", r"[2-9][0-9]{8}"),                  # Portugal
    NumberingPlan("353", "0", r"[1-9][0-9]{6,9}"),               # Ireland
    NumberingPlan("358", "0", r"[1-9][0-9]{4,11}"),              # Finland
    NumberingPlan("352", "", r"[2-9][0-9]{3,10}"),               # Luxembourg
    NumberingPlan("420", "", r"[2-9][0-9]{8}"),                  # Czechia
    NumberingPlan("86", "0", r"1[0-9]{10}|[2-9][0-9]{9,10}"),    # China
    NumberingPlan("82", "0", r"[1-9][0-9]{7,9}"),                # South Korea
    NumberingPlan("65", "", r"[3689][0-9]{7}"),                  # Singapore
    NumberingPlan("61", "0", r"[2-478][0-9]{8}"),                # Australia
]

# The other assigned country calling codes; their numbers are checked by length alone.
OTHER_CALLING_CODES = """
7 20 27 36 40 41 47 51 52 53 54 55 56 57 58 60 62 63 64 66 84 90 91 92 93 94 95 98
211 212 213 216 218 220 221 222 223 224 226 227 228 229 230 231 232 233 234 235 236 237 238 239
240 241 243 244 245 246 247 248 249 250 251 252 253 254 255 256 257 258
260 261 262 263 264 265 266 267 268 269 290 291 297 298 299
350 354 355 356 357 359 370 371 372 373 374 375 376 377 380 381 382 383 385 386 387 389 421 423
500 501 502 503 504 505 506 507 508 509 590 591 592 593 594 595 596 597 598 599
670 672 673 674 675 676 677 678 679 680 681 682 683 685 686 687 688 689 690 691 692
850 852 853 855 856 880 886 960 961 962 963 964 965 966 967 968 970 971 972 973 974 975 976 977
992 993 994 995 996 998
""".split()
# Ivory Coast, Congo and San Marino: a leading zero belongs to the national number.
ZERO_KEEPING_CODES = ("225", "242", "378")
_OTHER_CODE = f"^({'|'.join(OTHER_CALLING_CODES)})0?"
_OTHER_NUMBER = _OTHER_CODE + r"[1-9][0-9]{4,11}\z"
_ZERO_KEEPING_NUMBER = rf"^(?:{'|'.join(ZERO_KEEPING_CODES)})[0-9]{{5,12}}\z"

_FULL_WIDTH = "０１２３４５６７８９＋"
_HALF_WIDTH = "0123456789+"


def _national_valid(national: Column, plan: NumberingPlan) -> Column:
    return national.rlike(f"^(?:{plan.national_pattern})\\z")


def _strip_trunk(national: Column, plan: NumberingPlan) -> Column:
    if not plan.trunk_prefix:
        return national
    n = len(plan.trunk_prefix)
    return F.when(national.startswith(plan.trunk_prefix),
                  F.substring(national, n + 1, 1 << 20)).otherwise(national)


def standardize_phones_sql(column: str, *, default_calling_code: str = "1", plans=None) -> str:
    """``standardize_phones`` as Spark SQL text over the SQL expression ``column``.

    Built as one expression so that a projection costs one call to create;
    the compacted text and its digits are bound once through lambdas.
    """
    by_default = plans is None
    plans = DEFAULT_NUMBERING_PLANS if by_default else list(plans)
    by_code = {p.calling_code: p for p in plans}
    if default_calling_code not in by_code:
        raise ValueError(f"no numbering plan for calling code {default_calling_code}")

    def strip(n: str, plan: NumberingPlan) -> str:
        if not plan.trunk_prefix:
            return n
        return (f"CASE WHEN startswith({n}, '{plan.trunk_prefix}') "
                f"THEN substring({n}, {len(plan.trunk_prefix) + 1}) ELSE {n} END")

    def e164(n: str, plan: NumberingPlan) -> str:
        pattern = sql_literal(f"^(?:{plan.national_pattern})\\z")
        return f"CASE WHEN {n} rlike {pattern} THEN concat('+{plan.calling_code}', {n}) END"

    branches = " ".join(
        f"WHEN startswith(_dg, '{p.calling_code}') "
        f"THEN {e164(strip(f'substring(_dg, {len(p.calling_code) + 1})', p), p)}"
        for p in sorted(plans, key=lambda p: len(p.calling_code)))
    if by_default:
        branches += (f" WHEN _dg rlike {sql_literal(_OTHER_NUMBER)} "
                     f"THEN concat('+', regexp_replace(_dg, {sql_literal(_OTHER_CODE)}, '$1')) "
                     f"WHEN _dg rlike {sql_literal(_ZERO_KEEPING_NUMBER)} THEN concat('+', _dg)")
    home = by_code[default_calling_code]
    body = (f"CASE WHEN NOT (_dg rlike {sql_literal('^[0-9]{4,17}\\z')}) THEN NULL "
            f"WHEN startswith(_ph, '+') THEN (CASE {branches} END) "
            f"ELSE {e164(strip('_dg', home), home)} END")
    compact = (f"regexp_replace(translate({column}, '{_FULL_WIDTH}', '{_HALF_WIDTH}'), "
               f"{sql_literal(r'[\s\p{Z}().\-/]')}, '')")
    digits = "CASE WHEN startswith(_ph, '+') THEN substring(_ph, 2) ELSE _ph END"
    inner = f"element_at(transform(array({digits}), _dg -> {body}), 1)"
    return f"element_at(transform(array({compact}), _ph -> {inner}), 1)"


def standardize_phones(c, *, default_calling_code: str = "1", plans=None) -> Column:
    """A phone number in E.164 form (``+<code><national number>``) or NULL.

    Full-width digits are read as digits, and spaces, dots, hyphens, slashes
    and parentheses are ignored.  A number starting with ``+`` is read
    internationally; any other number is read as a national number of
    ``default_calling_code`` (US by default).  The national number must match
    the numbering plan of its calling code, after dropping a trunk prefix;
    without ``plans``, numbers of all other assigned codes are checked by length.
    A column given by name goes through ``standardize_phones_sql``.
    """
    if isinstance(c, str):
        return F.expr(standardize_phones_sql(quote_column(c), default_calling_code=default_calling_code,
                                             plans=plans))
    by_default = plans is None
    plans = DEFAULT_NUMBERING_PLANS if by_default else list(plans)
    by_code = {p.calling_code: p for p in plans}
    if default_calling_code not in by_code:
        raise ValueError(f"no numbering plan for calling code {default_calling_code}")
    text = F.translate(as_col(c), _FULL_WIDTH, _HALF_WIDTH)
    compact = F.regexp_replace(text, r"[\s\p{Z}().\-/]", "")
    international = compact.startswith("+")
    digits = F.when(international, F.substring(compact, 2, 1 << 20)).otherwise(compact)
    well_formed = digits.rlike(r"^[0-9]{4,17}\z")

    intl = None
    for plan in sorted(plans, key=lambda p: len(p.calling_code)):
        national = _strip_trunk(F.substring(digits, len(plan.calling_code) + 1, 1 << 20), plan)
        e164 = F.when(_national_valid(national, plan),
                      F.concat(F.lit("+" + plan.calling_code), national))
        cond = digits.startswith(plan.calling_code)
        intl = F.when(cond, e164) if intl is None else intl.when(cond, e164)
    if by_default:
        intl = (intl.when(digits.rlike(_OTHER_NUMBER), F.concat(F.lit("+"), F.regexp_replace(digits, _OTHER_CODE, "$1")))
                .when(digits.rlike(_ZERO_KEEPING_NUMBER), F.concat(F.lit("+"), digits)))

    home = by_code[default_calling_code]
    local_national = _strip_trunk(digits, home)
    local = F.when(_national_valid(local_national, home),
                   F.concat(F.lit("+" + home.calling_code), local_national))
    return F.when(well_formed, F.when(international, intl).otherwise(local))
