"""Station name normalisation for case- and accent-insensitive matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_name(name: Column) -> Column:
    """Normalise a name by removing accents, lowercasing and trimming spaces.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct names.
    """

    def normalise(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        base_chars = (
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return "".join(base_chars).lower().strip(" ")

    @F.pandas_udf("string")
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(normalise, na_action="ignore")

    return normalise_udf(name)
