"""Cleaning rules for names, e-mail addresses, codes and flags.

All rules are native Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from confluo.functions.common import as_col

# A valid address: ASCII local part, one @, a domain of letters, digits,
# dots and hyphens, then a dot and a top-level domain of two or more letters.
# Applied to lower-cased text; ``\z`` rejects a trailing line break.
EMAIL_SHAPE_LOWER = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"
# The same shape without lower-casing first.
EMAIL_SHAPE = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Free-form sex codes (compared lower-cased, not trimmed) and their gender.
GENDER_CODES = {
    "m": "Male", "male": "Male",
    "f": "Female", "female": "Female",
    "o": "Other", "other": "Other",
}

# Yes/no words, compared lower-cased and untrimmed.
YES_WORDS = ["y", "yes"]
NO_WORDS = ["n", "no"]

# Loose flags read from any type rendered as text.
LOOSE_TRUE = ["1", "true", "yes", "y"]
LOOSE_FALSE = ["0", "false", "no", "n"]


def normalize_names(c) -> Column:
    """Trim spaces; capitalize the first letter of each space-separated word.

    The rest of each word is lower-cased by Unicode rules; hyphens and
    apostrophes do not start a new word.  Only spaces: the empty string.
    """
    return F.initcap(F.trim(as_col(c)))


def normalize_emails(c) -> Column:
    """Lower-cased, space-trimmed address, or NULL when it is not a valid address."""
    cleaned = F.lower(F.trim(as_col(c)))
    return F.when(cleaned.rlike(EMAIL_SHAPE_LOWER), cleaned)


def normalize_gender(c) -> Column:
    """m/male, f/female, o/other (any case, untrimmed) to Male/Female/Other; else NULL."""
    lowered = F.lower(as_col(c))
    out = None
    for code, gender in GENDER_CODES.items():
        out = (F.when(lowered == code, F.lit(gender)) if out is None
               else out.when(lowered == code, F.lit(gender)))
    return out


def yes_no_flag(c) -> Column:
    """y/yes to true, n/no to false, anything else NULL (any case, untrimmed)."""
    lowered = F.lower(as_col(c))
    return F.when(lowered.isin(YES_WORDS), F.lit(True)).when(lowered.isin(NO_WORDS), F.lit(False))


def status_word_flag(c, *, strict_default: bool = False) -> Column:
    """Status words to a flag.

    ``strict_default=False`` (variants): active is true; inactive and
    discontinued are false; everything else NULL.
    ``strict_default=True`` (products): only active is true, everything else,
    NULL included, is false.
    """
    lowered = F.lower(as_col(c))
    if strict_default:
        return F.coalesce(lowered == "active", F.lit(False))
    return (F.when(lowered == "active", F.lit(True))
            .when(lowered.isin("inactive", "discontinued"), F.lit(False)))


def status_code_flag(c, *, false_codes=(0, 2, 3)) -> Column:
    """Integer status codes: 1 is true, ``false_codes`` false, anything else NULL."""
    c = as_col(c)
    return F.when(c == 1, F.lit(True)).when(c.isin(list(false_codes)), F.lit(False))


def int_flag(c) -> Column:
    """An integer flag: equals 1; NULL stays NULL."""
    return as_col(c) == 1


def loose_flag(c) -> Column:
    """Any type read as text: 1/true/yes/y true, 0/false/no/n false, else NULL.

    Whole tokens only, so ``10`` and ``nay`` are NULL.
    """
    text = F.lower(F.trim(as_col(c).cast("string")))
    return F.when(text.isin(LOOSE_TRUE), F.lit(True)).when(text.isin(LOOSE_FALSE), F.lit(False))
