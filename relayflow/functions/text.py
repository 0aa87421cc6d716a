"""String expressions: file-name cleaning, URL normalisation, name folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def safe_name(name: Column) -> Column:
    """The name a receiving client saves a file under.

    Strip every leading and trailing '.' and '/', keep the part after the last
    '/', then strip leading '.'.  Backslashes are ordinary characters.  The
    result may be empty, which no client can save.
    """
    stripped = F.btrim(name, F.lit("./"))
    last = F.substring_index(stripped, "/", -1)
    return F.ltrim(last, F.lit("."))


def normalize_url(url: Column) -> Column:
    """Canonical relay URL: spaces trimmed, lower case, trailing '/'."""
    u = F.lower(F.trim(url))
    return F.when(u.endswith("/"), u).otherwise(F.concat(u, F.lit("/")))


def _fold_one(x):
    if x is None:
        return None
    return unicodedata.normalize("NFKC", x).casefold().strip()


@pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFKC-normalised, case-folded, whitespace-trimmed form of a name."""
    return names.map(_fold_one)


@pandas_udf(T.StringType())
def casefold(texts: pd.Series) -> pd.Series:
    """Unicode full case folding (so 'ß' matches 'ss')."""
    return texts.map(lambda x: None if x is None else x.casefold())


@pandas_udf(T.IntegerType())
def count_casefolded(texts: pd.Series, terms: pd.Series) -> pd.Series:
    """Non-overlapping occurrences of the case-folded term in the case-folded text."""
    out = []
    for text, term in zip(texts, terms):
        if text is None or term is None:
            out.append(None)
            continue
        needle = term.casefold()
        out.append(text.casefold().count(needle) if needle else 0)
    return pd.Series(out, dtype="Int32")
