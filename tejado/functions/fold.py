"""Accent folding by Unicode compatibility decomposition (NFKD, then ASCII only).

Spark has no Unicode normalisation function, so this one expression is a
vectorised pandas UDF.  Callers apply it after ``distinct`` so that only a
bounded set of values crosses into Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _make_fold_udf():
    # Built inside a function so that the UDF is shipped by value and the
    # Python workers need not import this package.
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(value):
            if value is None:
                return None
            return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")

        return values.map(one)

    return pandas_udf(fold, "string")


def fold_ascii(c: Column) -> Column:
    return _make_fold_udf()(c)
