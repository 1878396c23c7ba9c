"""String helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only; other letters are not case-folded in logins and email addresses."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII text (one byte per character), lower() is equivalent and much faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
