"""Text cleaning expressions: case and accent folding, numeric text, names, cards, countries."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for every code point whose canonical decomposition
    is one base character followed only by combining marks (é -> e, Ñ -> N, ǘ -> u).

    The table is derived from the Unicode database by that rule, so it covers Latin, Greek and
    Cyrillic letters alike; letters without a decomposition (ø, ß, ł) are left unchanged.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x2000):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) < 2 or unicodedata.combining(nfd[0]):
            continue
        if all(unicodedata.combining(m) for m in nfd[1:]):
            src.append(ch)
            dst.append(nfd[0])
    return "".join(src), "".join(dst)


def fold_text(c) -> Column:
    """Lower-case and remove accents, so composed and decomposed spellings are equal.

    Combining marks left by decomposed input are removed; composed letters are mapped to their
    base letter. Spaces and other characters are kept as they are. NULL stays NULL.
    """
    src, dst = accent_table()
    lowered = F.lower(_col(c))
    # Text of one byte per character is ASCII and has no accents; that saves a look at every letter.
    return (F.when(F.octet_length(lowered) == F.length(lowered), lowered)
            .otherwise(F.regexp_replace(F.translate(lowered, src, dst), r"\p{M}", "")))


def category_key(c) -> Column:
    """Key for category text compared ignoring case, with spaces counting."""
    return F.lower(_col(c))


# A decimal number written as text: optional sign, digits, optional fraction (\z: the very end).
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def is_decimal_text(c) -> Column:
    """True when the space-trimmed text reads as a decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT_PATTERN)


def rounded_int_from_text(c) -> Column:
    """Integer from numeric text, rounded half away from zero ('9.0' -> 9, '2.5' -> 3).

    Blank, NULL and non-numeric text ('NULL', 'NA') give NULL.
    """
    t = F.trim(_col(c))
    as_dec = t.try_cast("decimal(38,10)")
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), F.round(as_dec, 0).try_cast("int"))


def blank_to_zero_int(c) -> Column:
    """Like rounded_int_from_text, but empty or space-only text gives 0 (child counts)."""
    raw = _col(c)
    return F.when(raw.isNotNull() & (F.trim(raw) == ""), F.lit(0)).otherwise(rounded_int_from_text(raw))


# Leading titles and trailing suffixes removed when a guest name is split.
TITLE_PATTERN = r"(?i)^(Mr\.?|Mrs\.?|Ms\.?|Miss|Dr\.?|Prof\.?|Sir|Madam)\s+"
SUFFIX_PATTERN = r"(?i)\s+(Jr\.?|Sr\.?|II|III|IV|MD|PhD|DVM|DDS|Esq\.)$"


def first_name(c) -> Column:
    """First space-separated token after removing one leading title."""
    return F.substring_index(F.regexp_replace(_col(c), TITLE_PATTERN, ""), " ", 1)


def last_name(c) -> Column:
    """Last space-separated token after removing one trailing suffix."""
    return F.substring_index(F.regexp_replace(_col(c), SUFFIX_PATTERN, ""), " ", -1)


def raw_first_token(c) -> Column:
    """Text before the first space, titles kept."""
    return F.substring_index(_col(c), " ", 1)


def raw_last_token(c) -> Column:
    """Text after the last space, suffixes kept."""
    return F.substring_index(_col(c), " ", -1)


def space_word_count(c) -> Column:
    """Number of U+0020 spaces plus one; a doubled or trailing space adds a word."""
    x = _col(c)
    return (F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1).cast("int")


def card_last4(c) -> Column:
    """Last four ASCII digits of a masked card; '' when it has none, NULL for NULL."""
    return F.right(F.regexp_replace(_col(c), "[^0-9]", ""), F.lit(4))


def card_tail(c) -> Column:
    """Last four characters after trimming spaces only (a trailing CR stays visible)."""
    return F.right(F.trim(_col(c)), F.lit(4))


# Known bad guest country codes and their repair.
COUNTRY_FIXES = {"cn": "CHN", "tmp": "TLS"}


def repair_country(c) -> Column:
    """CN -> CHN and TMP -> TLS ignoring case, empty -> NULL, anything else unchanged."""
    x = _col(c)
    out = F.when(x == "", F.lit(None).cast("string"))
    for bad, good in COUNTRY_FIXES.items():
        out = out.when(F.lower(x) == bad, F.lit(good))
    return out.otherwise(x)


def phone_digits(c) -> Column:
    """Digits of a phone number, for comparing numbers written differently."""
    return F.regexp_replace(_col(c), "[^0-9]", "")
