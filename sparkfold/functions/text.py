"""Text expressions: label normalisation, text-to-bit flag parsing and narrowing to a
single-byte character set."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(label: Column | str) -> Column:
    """Class label lower-cased with surrounding spaces removed."""
    return F.lower(F.trim(_col(label)))


# Text accepted as a bit: an optional sign then digits only (the empty text included).
_NUMERIC_FLAG = r"\A[+-]?[0-9]*\z"


def parse_flag(raw: Column | str) -> Column:
    """Convert raw flag text to a boolean the way a text-to-bit conversion does.

    After trimming: 'true'/'false' in any case map to themselves; sign-and-digits text is
    true when it holds a non-zero digit; null stays null; anything else is null here and
    flagged by :func:`flag_rejected`.
    """
    text = F.trim(_col(raw))
    low = F.lower(text)
    return (F.when(text.isNull(), F.lit(None).cast("boolean"))
             .when(low == "true", F.lit(True))
             .when(low == "false", F.lit(False))
             .when(text.rlike(_NUMERIC_FLAG), text.rlike("[1-9]"))
             .otherwise(F.lit(None).cast("boolean")))


def flag_rejected(raw: Column | str) -> Column:
    """True where the raw flag text is not null and cannot be converted."""
    text = F.trim(_col(raw))
    low = F.lower(text)
    return (text.isNotNull() & ~low.isin("true", "false") & ~text.rlike(_NUMERIC_FLAG))


# Characters that single-byte systems can store, as (first, last) code points. The first range is
# tested first, so it should be the one that most text consists of.
LATIN_1 = ((0x00, 0xFF),)
WINDOWS_1252 = ((0x00, 0x7F), (0xA0, 0xFF),
                *((ord(c), ord(c)) for c in "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"))
CharacterSet = tuple[tuple[int, int], ...]


def _outside(characters: CharacterSet) -> str:
    """Pattern of one code point that is not in ``characters``.

    A class of many ranges costs a call for each range and character of the text. The first range
    has a class of its own, which settles most characters before the others are looked at.
    """
    first, *others = [f"\\x{{{first:X}}}-\\x{{{last:X}}}" for first, last in characters]
    return f"[[^{first}]&&[^{''.join(others)}]]" if others else f"[^{first}]"


def narrow_text(text: Column | str, characters: CharacterSet = LATIN_1) -> Column:
    """The text as a column that can only hold ``characters`` would store it.

    Each other code point becomes one '?', so the result has as many code points as the input.
    """
    return F.regexp_replace(_col(text), _outside(characters), "?")


def lost_characters(text: Column | str, characters: CharacterSet = LATIN_1) -> Column:
    """The code points of the text that :func:`narrow_text` replaces, each as often as it occurs."""
    return F.regexp_extract_all(_col(text), F.lit(f"({_outside(characters)})"), 1)
