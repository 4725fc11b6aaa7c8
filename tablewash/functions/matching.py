"""Case- and accent-insensitive keys for joining and grouping.

Matching follows the Unicode root collation at primary strength (``UNICODE_CI_AI`` in Spark). Grouping on a
collated column rules out hash aggregation and streaming state, and is several times slower, so text is
folded once into a plain string key. Sorting needs an ordering as well as equality, so it uses the
collation directly.
"""

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablewash.functions.characters import (
    HANGUL_SYLLABLE_PATTERN,
    INVISIBLE_CHAR_PATTERN,
    accent_pattern,
    build_character_class,
    character_folds,
    get_hangul_jamo,
)
from tablewash.functions.quoting import identifier, literal

COLLATION = "UNICODE_CI_AI"

NON_BASIC_CHAR_PATTERN = r"[^ -@\[-~]"
"""Matches a non-basic character. Basic characters (printable ASCII except uppercase) all collate distinctly."""

# Match keys never contain these control characters, so they are safe as a row key's delimiter and null sentinel.
_SEPARATOR, _NULL = "\x1f", "\x1a"
_TEXT_PLACEHOLDER = "<text>"


def _match_key_sql(text_sql: str) -> str:
    """Build the SQL that computes the match key of an expression."""
    return _match_key_template().replace(_TEXT_PLACEHOLDER, text_sql)


@cache
def _match_key_template() -> str:
    """Build the match key SQL template, with fast paths for ASCII (``lower``) and Latin-1 (``translate``)."""
    folds = character_folds()
    text_sql = _TEXT_PLACEHOLDER
    latin_folds = {
        char: folds.get(char, char)
        for char in map(chr, [*range(0x7F), *range(0xC0, 0x100)])
    }
    latin_folds = {
        char: folded for char, folded in latin_folds.items() if len(folded) == 1
    }
    accented_latin = "".join(char for char in latin_folds if char > "~")
    single_char_folds = {
        char: folded
        for char, folded in folds.items()
        if len(folded) == 1 and char == char.lower()
    }
    length_changing_chars = (
        char
        for char, folded in folds.items()
        if len(folded) != 1 and char == char.lower()
    )
    ligatures = {
        char: folds[char]
        for char in length_changing_chars
        if not re.match(accent_pattern(), char)
    }

    # The lookaheads let common letters skip the large character classes.
    ignored_pattern = literal(
        f"(?![ -~À-ɏ])(?:{accent_pattern()}|{INVISIBLE_CHAR_PATTERN})"
    )
    ligature_pattern = literal(
        f"(?![ -~])(?:{HANGUL_SYLLABLE_PATTERN}|{build_character_class(ligatures)})"
    )
    replacement_sql = f"coalesce({_map_sql(ligatures)}[_ligature], {_decompose_hangul_sql('_ligature')})"
    expanded_sql = f"""aggregate(
        array_distinct(regexp_extract_all(lower({text_sql}), {ligature_pattern}, 0)),
        regexp_replace(lower({text_sql}), {ignored_pattern}, ''),
        (_so_far, _ligature) -> replace(_so_far, _ligature, {replacement_sql}))"""
    return f"""CASE
        WHEN {_contains_only_sql(text_sql)} THEN lower({text_sql})
        WHEN {_contains_only_sql(text_sql, accented_latin)} THEN {_translate_sql(text_sql, latin_folds)}
        ELSE {_translate_sql(expanded_sql, single_char_folds)} END"""


def _contains_only_sql(text_sql: str, extra_chars: str = "") -> str:
    return f"{text_sql} RLIKE " + literal(rf"\A[ -~{extra_chars}]*+\z")


def _translate_sql(text_sql: str, folds: dict[str, str]) -> str:
    replacements = {char: folded for char, folded in folds.items() if folded != char}
    return f"translate({text_sql}, {literal(''.join(replacements))}, {literal(''.join(replacements.values()))})"


def _map_sql(folds: dict[str, str]) -> str:
    entries = "#".join(f"{char}@{folded}" for char, folded in folds.items())
    return f"str_to_map({literal(entries)}, '#', '@')"


def _decompose_hangul_sql(syllable_sql: str) -> str:
    initials, vowels, finals = get_hangul_jamo()
    index_sql = f"(ascii({syllable_sql}) - ascii('가'))"
    final_count = len(finals) + 1
    return f"""concat(
        substr('{initials}', int({index_sql} DIV {final_count * len(vowels)}) + 1, 1),
        substr('{vowels}', int({index_sql} DIV {final_count}) % {len(vowels)} + 1, 1),
        trim(substr(' {finals}', {index_sql} % {final_count} + 1, 1)))"""


def match_key(column: str) -> Column:
    """Return a normalized key that is equal for ``Café``, ``CAFE`` and a decomposed ``café``.

    Spaces, tabs and punctuation are significant, and nulls are preserved.
    """
    return expr(_match_key_sql(identifier(column)))


def row_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a composite string key that is equal for two rows if and only if all the given columns match.

    Columns may be of any type. The key is never null: null matches null, but not ``''``.
    """
    dtypes = dict(df.dtypes)
    strings_sql = ", ".join(
        identifier(name) for name in columns if dtypes[name] == "string"
    )
    non_strings_sql = ", ".join(
        f"cast({identifier(name)} AS string)"
        for name in columns
        if dtypes[name] != "string"
    )
    strings_sql = f"cast(array({strings_sql}) AS array<string>)"

    def join_array(array_sql: str) -> str:
        return f"array_join({array_sql}, {literal(_SEPARATOR)}, {literal(_NULL)})"

    # Non-ASCII rows reuse one key expression via transform: a copy per column would be too large for the JVM to compile.
    folded_sql = join_array(
        f"transform({strings_sql}, _text -> {_match_key_sql('_text')})"
    )
    keys_sql = f"if({_contains_only_sql(f'concat_ws({literal("")}, {strings_sql})')}, lower({join_array(strings_sql)}), {folded_sql})"
    return expr(
        f"concat({keys_sql}, {literal(_SEPARATOR)}, {join_array(f'cast(array({non_strings_sql}) AS array<string>)')})"
    )


def matches_any(column: str, values: Sequence[str]) -> Column:
    """Check whether the column equals any of ``values``, ignoring case and accents."""
    keys_sql = f"transform(cast(array({', '.join(map(literal, values))}) AS array<string>), _text -> {_match_key_sql('_text')})"
    # Use a scalar subquery so the list is folded once rather than once per row.
    return expr(
        f"array_contains((SELECT max({keys_sql})), {_match_key_sql(identifier(column))})"
    )


def starts_with(column: str, prefix: str) -> Column:
    """Check whether the column starts with ``prefix``, ignoring case and accents."""
    return expr(
        f"startswith({_match_key_sql(identifier(column))}, {_match_key_sql(literal(prefix))})"
    )


def collation_sort_key(column: str) -> Column:
    """Return a sort key for case- and accent-insensitive dictionary order."""
    return expr(f"{identifier(column)} COLLATE {COLLATION}")


def collates_as_basic(column: str) -> Column:
    """Check whether the collation may ignore a character or treat it as starting with a basic character."""
    basic_chars_sql = ", ".join(
        literal(char)
        for char in map(chr, range(0x80))
        if not re.match(NON_BASIC_CHAR_PATTERN, char)
    )
    # Prepend an l, since a middle dot is ignored after it. U+FFFF sorts after every other character.
    probe_sql = f"('l' || {identifier(column)}) COLLATE {COLLATION}"
    max_char_sql = literal("\uffff")
    has_basic_prefix_sql = f"exists(array({basic_chars_sql}), _char -> {probe_sql} >= 'l' || _char AND {probe_sql} <= 'l' || _char || {max_char_sql})"
    return expr(f"{probe_sql} = 'l' OR {has_basic_prefix_sql}")
