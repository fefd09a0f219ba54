"""Text cleaning expressions: Unicode-aware strip, keys, award codes and numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII whitespace, the file/group/record/unit
# separators, NEL, and every Unicode space, line and paragraph separator.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_STRIP_RE = rf"^{_WS}+|{_WS}+$"

# Text the extracts use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip surrounding Unicode whitespace (tabs and no-break spaces included)."""
    return F.regexp_replace(col_(c), _STRIP_RE, "")


def clean_key(c="mrun") -> Column:
    """Person key: stripped; empty becomes NULL."""
    s = ustrip(c)
    return F.when(s != "", s)


def norm_code(c="beneficio_beca_fscu") -> Column:
    """Award code: NULL read as '', stripped, upper-cased; inner spaces kept."""
    return F.upper(ustrip(F.coalesce(col_(c), F.lit(""))))


def is_present(c) -> Column:
    """A value counts as present when non-null and not a missing-value token."""
    s = ustrip(c)
    return col_(c).isNotNull() & ~s.isin(*NULL_TOKENS)


def parse_decimal(c) -> Column:
    """Parse sign, digits and an optional '.digits' fraction; anything else is NULL."""
    s = ustrip(c)
    return F.when(is_present(c) & s.rlike(_DECIMAL_RE), s.try_cast("double"))


def parse_whole(c) -> Column:
    """Parse as in parse_decimal, then keep only whole values as int ('19.0' gives 19)."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_number(c, whole: bool) -> Column:
    return parse_whole(c) if whole else parse_decimal(c)


def collapse_spaces(c) -> Column:
    return F.regexp_replace(col_(c), rf"{_WS}+", " ")


def repair_latin1_mojibake(c) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 ('RegiÃ³n' -> 'Región').

    Applies only when every code point is below 256 and the Latin-1 bytes form valid
    UTF-8 that differs from the input; other values pass unchanged.
    """
    x = col_(c)
    latin1 = x.rlike(r"^[\x{00}-\x{FF}]*$")
    redecoded = F.when(latin1, F.try_validate_utf8(F.encode(x, "ISO-8859-1").cast("string")))
    return F.when(redecoded.isNotNull() & (redecoded != x), redecoded).otherwise(x)
