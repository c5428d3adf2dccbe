"""Text formatting helpers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _plain_double(x: pd.Series) -> pd.Series:
    out = []
    for v in x:
        if v is None or (isinstance(v, float) and np.isnan(v)):
            out.append(None)
        else:
            out.append(np.format_float_positional(float(v), unique=True, trim="0"))
    return pd.Series(out, dtype=object)


def plain_double(c: Column) -> Column:
    """Shortest plain decimal that reads back as the same double, e.g. 5.0 or 1704067200.25.

    Never uses an exponent, and always keeps one digit after the point.
    """
    return _plain_double(c)
