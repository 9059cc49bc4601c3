"""Name normalisation and match keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, functions as F


def name_key(name: Column) -> Column:
    """Match key of a full name: lower case with every ASCII space (U+0020)
    deleted.  Tabs, hyphens, apostrophes and accents stay, so 'Ana  Ruiz',
    'ANA RUIZ' and 'AnaRuiz' share a key.  Null stays null."""
    return F.replace(F.lower(name), F.lit(" "), F.lit(""))


def name_key_from_parts(first: Column, last: Column) -> Column:
    """Key of first name followed directly by last name; null if either part
    is null (``concat`` propagates nulls, unlike ``concat_ws``)."""
    return name_key(F.concat(first, last))


#: White space around typed values: ASCII, the file separators and no-break spaces.
WHITE_SPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"


def trim_all(value: Column) -> Column:
    """Text without surrounding white space of any kind (``trim`` removes spaces only)."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def clean_text(value: Column) -> Column:
    """Trimmed, lower-cased text, for values compared without case or
    surrounding white space (agency names typed by different sites)."""
    return F.lower(trim_all(value))


def plain_name(name: Column) -> Column:
    """Name without case, accents, punctuation and word order: 'Ruiz, Ana' and
    'ANA  RUÍZ' both give 'ana ruiz'.  Words are runs of letters and digits,
    sorted by code point.  Empty for a name without any; null stays null.

    Spark has no function that takes accents off their letters, so that step
    alone runs in Python, on whole batches."""
    def decomposed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    letters = F.regexp_replace(F.pandas_udf(decomposed, "string")(F.lower(name)), r"\p{M}+", "")
    words = F.filter(F.split(letters, r"[^\p{L}\p{Nd}]+"), lambda word: word != "")
    return F.array_join(F.array_sort(words), " ")
