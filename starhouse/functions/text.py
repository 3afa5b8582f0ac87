"""Text keys that Spark's built-in functions cannot express.

Spark has no Unicode normalisation function, so the title key is a small
Arrow-batched pandas UDF.  Callers apply it to *distinct* titles where they
can, so the Python work grows with the catalogue, not with the scrape history.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship these helpers with each task by value, so Python workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _key(text: str) -> str:
    return unicodedata.normalize("NFC", text).strip().casefold()


@F.pandas_udf(StringType())
def _title_key(titles: pd.Series) -> pd.Series:
    return titles.map(_key, na_action="ignore")


def title_key(c: Column | str) -> Column:
    """A title compared loosely: Unicode NFC, surrounding white space removed, case-folded."""
    return _title_key(F.col(c) if isinstance(c, str) else c)


@F.pandas_udf(StringType())
def _plain_title(titles: pd.Series) -> pd.Series:
    return titles.map(lambda text: unicodedata.normalize("NFC", text).strip().lower(), na_action="ignore")


def plain_title(c: Column | str) -> Column:
    """A title in Unicode NFC, without surrounding white space, in lower case."""
    return _plain_title(F.col(c) if isinstance(c, str) else c)


def customer_key(c: Column | str) -> Column:
    """A customer address with surrounding white space removed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
