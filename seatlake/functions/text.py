"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatlake.functions.seats import ASCII_SPACE, ascii_trim

PLACEHOLDER = "None"


def clean_text(col: Column | str) -> Column:
    """Trim ASCII white space, then turn ``''`` and the placeholder ``'None'`` into null.

    Inner spaces, case, full-width characters and annotations are kept, so
    cleaning a cleaned value changes nothing.
    """
    trimmed = ascii_trim(col)
    return F.when((trimmed == F.lit("")) | (trimmed == F.lit(PLACEHOLDER)), F.lit(None).cast("string")).otherwise(
        trimmed
    )


def is_padded(col: Column | str) -> Column:
    """True for non-null text with leading or trailing ASCII white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (ascii_trim(c) != c)


@F.pandas_udf(T.StringType())
def _nfkc_strip(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip())


def nfkc_trim(col: Column | str) -> Column:
    """Unicode NFKC form with surrounding white space removed.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF; callers apply it to distinct values only, after aggregation.
    """
    return _nfkc_strip(F.col(col) if isinstance(col, str) else col)


__all__ = ["ASCII_SPACE", "PLACEHOLDER", "clean_text", "is_padded", "nfkc_trim"]
