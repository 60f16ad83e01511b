"""Text normalisation and tokenisation for reason text.

Spark SQL has no Unicode NFKC normalisation, so these are Arrow-batched pandas
UDFs: small per-value helpers that run on the executors inside ordinary
DataFrame plans.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def reason_key(text: str | None) -> str | None:
    """NFKC-normalised, outer-whitespace-trimmed, lower-cased text."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().lower()


@F.pandas_udf(T.StringType())
def _normalise_reason(s: pd.Series) -> pd.Series:
    return s.map(reason_key, na_action="ignore")


def normalise_reason(c: Column) -> Column:
    """Grouping key of a reason: case, full-width forms and outer spaces do not matter;
    inner spaces do."""
    return _normalise_reason(c)


def place_key(text: str | None) -> str | None:
    """NFKC-normalised, lower-cased, trimmed text with single spaces."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@F.pandas_udf(T.StringType())
def _normalise_place(s: pd.Series) -> pd.Series:
    return s.map(place_key, na_action="ignore")


def normalise_place(c: Column) -> Column:
    """Grouping key of a place name: case, full-width forms and spacing do not matter."""
    return _normalise_place(c)


def _is_latin_or_digit(ch: str) -> bool:
    if ch.isdigit():
        return True
    if not ch.isalpha():
        return False
    try:
        return "LATIN" in unicodedata.name(ch)
    except ValueError:
        return False


def tokenize(text: str | None) -> list[str]:
    """Search terms of a text.

    After NFKC and lower-casing, maximal runs of Latin letters and digits are
    words; maximal runs of other letters (such as Japanese) give overlapping
    character bigrams, or the single character when the run has one; anything
    else separates terms.
    """
    if text is None:
        return []
    t = unicodedata.normalize("NFKC", text).lower()
    out: list[str] = []
    i, n = 0, len(t)
    while i < n:
        ch = t[i]
        if _is_latin_or_digit(ch):
            j = i
            while j < n and _is_latin_or_digit(t[j]):
                j += 1
            out.append(t[i:j])
            i = j
        elif ch.isalpha() or ch.isnumeric():
            j = i
            while j < n and (t[j].isalpha() or t[j].isnumeric()) and not _is_latin_or_digit(t[j]):
                j += 1
            run = t[i:j]
            if len(run) == 1:
                out.append(run)
            else:
                out.extend(run[k:k + 2] for k in range(len(run) - 1))
            i = j
        else:
            i += 1
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def _tokenize(s: pd.Series) -> pd.Series:
    return s.map(tokenize, na_action="ignore")


def tokens(c: Column) -> Column:
    """Array of search terms of a text column (see ``tokenize``)."""
    return _tokenize(c)
