"""String cleaning: trimming, empty string handling, name normalization and mojibake repair."""

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif, pandas_udf, when

from tablewash.functions.matching import starts_with
from tablewash.functions.quoting import identifier, literal

# Maps each Windows-1252 character in 0x80-0x9F to the Latin-1 character with the same byte value.
_WINDOWS_1252_EXTRAS = {
    char: chr(byte)
    for byte in range(0x80, 0xA0)
    if (char := bytes([byte]).decode("cp1252", "ignore"))
}


def strip_trailing(column: str, char: str) -> Column:
    """Remove all trailing occurrences of ``char``."""
    if len(char) != 1:
        raise ValueError(f"expected one character, got {char!r}")
    return expr(f"trim(TRAILING {literal(char)} FROM {identifier(column)})")


def blank_to_null(column: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(column, lit(""))


def canonicalize_prefix(column: str, labels_by_prefix: Mapping[str, str]) -> Column:
    """Return the label of the first matching prefix, ignoring case and accents, or else the original value."""
    branches = [
        when(starts_with(column, prefix), label)
        for prefix, label in labels_by_prefix.items()
    ]
    return coalesce(*branches, identifier(column))


def normalize_text(column: str) -> Column:
    """Trim, lowercase and NFD-normalize the text, then strip combining marks.

    Unlike a match key, the result stays readable, so it is used to both compare and display names. Spark has
    no Unicode normalization, so a pandas UDF handles it; only non-ASCII values are passed to Python.
    """

    @pandas_udf("string")
    def strip_marks(texts: pd.Series) -> pd.Series:
        def normalize(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text.lower())
            return "".join(
                char for char in decomposed if unicodedata.category(char)[0] != "M"
            )

        normalized_by_text = {text: normalize(text) for text in texts.dropna().unique()}
        return texts.map(normalized_by_text.get)

    trimmed_sql = f"trim({identifier(column)})"
    is_ascii_sql = f"length({trimmed_sql}) = octet_length({trimmed_sql})"
    return coalesce(
        strip_marks(expr(f"if({is_ascii_sql}, NULL, {trimmed_sql})")),
        expr(f"lower({trimmed_sql})"),
    )


def repair_mojibake(column: str) -> Column:
    """Repair UTF-8 text that was decoded as Windows-1252, such as ``KÃ¶ln``. Other values return null."""
    text_sql = identifier(column)
    extra_chars = "".join(_WINDOWS_1252_EXTRAS)
    encodable_pattern = literal(rf"\A[\x00-\x7f\xa0-\xff{extra_chars}]*+\z")
    latin1_sql = f"translate({text_sql}, {literal(extra_chars)}, {literal(''.join(_WINDOWS_1252_EXTRAS.values()))})"
    decoded_sql = (
        f"try_validate_utf8(cast(encode({latin1_sql}, 'ISO-8859-1') AS string))"
    )
    return expr(
        f"if(length({text_sql}) < octet_length({text_sql}) AND {text_sql} RLIKE {encodable_pattern}, {decoded_sql}, NULL)"
    )
