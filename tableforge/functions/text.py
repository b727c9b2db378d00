"""Text expressions: Unicode white space stripping and NFC composition."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every code point with the Unicode White_Space property (tab to carriage return,
# space, next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = "".join(
    chr(c)
    for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
        0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text, case and form are kept.

    ``F.trim`` only removes the ASCII space, so tabs, newlines and no-break spaces
    would survive it. ``btrim`` with the full set stays a JVM expression.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def nfc(col: Column | str) -> Column:
    """Compose Unicode text to NFC.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched
    pandas UDF. Callers apply it after pre-aggregation where they can, so it runs
    on distinct values rather than on every row.
    """
    return _nfc(F.col(col) if isinstance(col, str) else col)


def clean_name(col: Column | str) -> Column:
    """The comparison form of a club or player name: stripped, then NFC-composed."""
    return nfc(strip_white_space(col))
