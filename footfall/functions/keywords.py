"""Search keyword normalisation, so that equivalent variants are counted together."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import clean_keyword


def with_normalised_keyword(df: DataFrame, keyword_column: str) -> DataFrame:
    """Add a non-null ``form`` column: the keyword in Unicode NFKC, lowercased, with whitespace trimmed and collapsed.

    Spark has no built-in NFKC function, so an Arrow UDF normalises each distinct keyword once per batch.
    """

    @F.arrow_udf("string")
    def normalise_nfkc(keywords: pa.Array) -> pa.Array:
        encoded = keywords.dictionary_encode()
        normalised = [
            unicodedata.normalize("NFKC", text)
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalised, pa.string()).take(encoded.indices)

    cleaned = F.expr(f"coalesce({clean_keyword('form')}, '')")
    return df.withColumn("form", normalise_nfkc(keyword_column)).withColumn(
        "form", cleaned
    )
