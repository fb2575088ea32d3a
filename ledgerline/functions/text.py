"""String helpers: Unicode trimming, blank checks, UTF-16 lengths and case-folded keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming IDs: U+0009-000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Greek letters with a combining iota (ypogegrammeni). Their full upper-case form has two
# characters, but the simple one-to-one mapping goes to the matching capital with
# prosgegrammeni: U+1F80-1F87 -> U+1F88-1F8F, U+1F90-1F97 -> U+1F98-1F9F,
# U+1FA0-1FA7 -> U+1FA8-1FAF, U+1FB3 -> U+1FBC, U+1FC3 -> U+1FCC, U+1FF3 -> U+1FFC.
_IOTA_FROM = (
    "".join(chr(c) for c in range(0x1F80, 0x1F88))
    + "".join(chr(c) for c in range(0x1F90, 0x1F98))
    + "".join(chr(c) for c in range(0x1FA0, 0x1FA8))
    + "\u1fb3\u1fc3\u1ff3"
)
_IOTA_TO = "".join(chr(ord(ch) + 8) for ch in _IOTA_FROM[:24]) + "\u1fbc\u1fcc\u1ffc"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip Unicode white space from both ends (Spark's ``trim`` only strips spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def rtrim_spaces(c: Column | str) -> Column:
    """Strip trailing U+0020 spaces only, as a padded-string comparison ignores them."""
    return F.rtrim(_col(c))


def is_blank(c: Column | str) -> Column:
    """Null, empty, or only white space."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts twice."""
    c = _col(c)
    return F.when(F.octet_length(c) == F.length(c), F.length(c).cast("long")).otherwise(
        (F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)).cast("long")
    )


def fold_key(c: Column | str) -> Column:
    """Case-insensitive key: each character replaced by its simple upper-case mapping,
    one character to one.

    Spark's ``upper`` applies the full mapping (``ß`` becomes ``SS``), so non-ASCII
    values go character by character and keep any character whose full upper-case
    form is longer than one character. ASCII values take the fast path.
    """
    c = _col(c)
    per_char = F.transform(
        F.split(c, ""),
        lambda ch: F.when(F.length(F.upper(ch)) == 1, F.upper(ch)).otherwise(ch),
    )
    folded = F.translate(F.array_join(per_char, ""), _IOTA_FROM, _IOTA_TO)
    return F.when(F.octet_length(c) == F.length(c), F.upper(c)).otherwise(folded)


def transaction_key(c: Column | str) -> Column:
    """Key of a transaction ID: trimmed, then case-folded."""
    return fold_key(trim_ws(c))


def member_key(c: Column | str) -> Column:
    """Key of a member ID: trimmed, then case-folded."""
    return fold_key(trim_ws(c))


def staged_key(c: Column | str) -> Column:
    """Key of a staged ID: trailing spaces dropped (leading ones count), then case-folded."""
    return fold_key(rtrim_spaces(c))
