"""Normal form of team names, for finding spelling variants.

Spark has no Unicode normalisation or full case folding, so this small
vectorised helper runs in Python; it is shipped to the executors by value
and imports only the standard library and pandas.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_team_name(name: str | None) -> str | None:
    """NFC, white space trimmed and collapsed, then full Unicode case folding."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name)
    text = " ".join(text.split())
    return text.casefold()


def _normal_names(names: pd.Series) -> pd.Series:
    return names.map(normal_team_name)


def normal_name(c: Column | str) -> Column:
    """Column of the normal form of a team-name column (Arrow-batched pandas UDF)."""
    udf = F.pandas_udf(_normal_names, T.StringType())
    return udf(F.col(c) if isinstance(c, str) else c)
