"""Comparison keys for company names."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, upper

_NOT_ALPHANUMERIC = "[^A-Za-z0-9]"
# The Angstrom sign is the last character whose canonical decomposition contains an ASCII letter.
_ACCENTED_RANGE = range(0x80, 0x212B + 1)


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each accented letter to the ASCII letter in its canonical decomposition."""
    decomposed = (
        (chr(code), unicodedata.normalize("NFD", chr(code))) for code in _ACCENTED_RANGE
    )
    base_letters = (
        (letter, re.sub(_NOT_ALPHANUMERIC, "", nfd)) for letter, nfd in decomposed
    )
    return {letter: base for letter, base in base_letters if base}


def name_key(name: Column) -> Column:
    """Normalize a name to uppercase ASCII letters and digits, stripping accents."""
    accent_map = _build_accent_map()
    unaccented = translate(name, "".join(accent_map), "".join(accent_map.values()))
    return upper(regexp_replace(unaccented, _NOT_ALPHANUMERIC, ""))
