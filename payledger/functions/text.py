"""String predicates with the API's exact rules.

Spark's defaults differ from them in small ways: ``$`` matches before a final
newline, ``trim`` leaves tabs, and ``length`` counts code points rather than
UTF-16 units. These helpers pin the rules down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank means empty or only characters U+0000 to U+0020.
_BLANK = r"\A[\x00-\x20]*\z"
_THREE_LETTERS = r"\A[A-Z]{3}\z"


def is_blank(s: Column) -> Column:
    """Null, empty, or only characters U+0000 to U+0020."""
    return s.isNull() | s.rlike(_BLANK)


def is_three_letters(s: Column) -> Column:
    """Exactly three letters A-Z; a trailing newline does not pass."""
    return s.rlike(_THREE_LETTERS)


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units, as Java counts it (an emoji counts 2)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")
