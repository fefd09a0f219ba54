"""Unicode normalisation, the one text step Spark has no built-in for.

Applied through an Arrow-batched pandas UDF, and only after the caller has reduced the
column to its distinct values, so Python sees each spelling once per group."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
