"""Character folding rules for case- and accent-insensitive matching, derived from the Unicode database.

The same rules apply to all code points. Tests validate them against Spark's ``UNICODE_CI_AI`` collation.
"""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import chain, groupby

# Letters and symbols that the collation treats as variants of others although Unicode does not decompose them.
_LETTER_VARIANTS = str.maketrans(
    {
        "æ": "ae",
        "ð": "d",
        "ø": "o",
        "đ": "d",
        "ħ": "h",
        "ł": "l",
        "œ": "oe",
        "ƍ": "zw",
        "ƾ": "ts",
        "ȸ": "db",
        "ȹ": "qp",
        "ỻ": "ll",
        "ͺ": "ι",
        "΄": "´",
        "᾽": "᾿",
        "ϗ": "και",
        "ґ": "г",
        "ך": "כ",
        "ם": "מ",
        "ן": "נ",
        "ף": "פ",
        "ץ": "צ",
        "װ": "וו",
        "ױ": "וי",
        "ײ": "יי",
        "׳": "'",
        "״": '"',
        "ۥ": "و",
        "ۦ": "ي",
        "۽": "ء",
        "۾": "م",
        "ৎ": "ত্",
        "ೝ": "ನ್",
        "ౝ": "న్",
        "\u0d3b": "\u0d4d",
        "\u0d3c": "\u0d4d",
        "ൎ": "ര്",
        "ൔ": "മ്",
        "ൕ": "യ്",
        "ൖ": "ഴ്",
        "ൺ": "ണ്",
        "ൻ": "ന്",
        "ർ": "ര്",
        "ൽ": "ല്",
        "ൾ": "ള്",
        "ൿ": "ക്",
        "‘": "'",
        "’": "'",
        "‚": "'",
        "‛": "'",
        "“": '"',
        "”": '"',
        "„": '"',
        "‟": '"',
        "₧": "pts",
        "⅍": "a/s",
    }
)

# Non-whitespace control characters, and format characters such as the soft hyphen.
INVISIBLE_CHAR_PATTERN = r"[\x00-\x08\x0e-\x1f\x7f-\x84\x86-\x9f\p{Cf}]"
HANGUL_SYLLABLE_PATTERN = "[가-힣]"
_HANGUL_JAMO_RANGES = (
    range(0x1100, 0x1113),
    range(0x1161, 0x1176),
    range(0x11A8, 0x11C3),
)
# Matches the Unicode names of marks that represent a sound and must not be treated as accents.
_PHONETIC_MARK_PATTERN = re.compile(
    "(?<!ARABIC )VOWEL(?! MARK| MODIFIER| LENGTH| INHERENT)|CONSONANT SIGN|MEDIAL|SUBJOINED|(?<!VOWEL )LENGTH MARK"
    "|(?<!DEVANAGARI )(?<!GRANTHA )LETTER(?! SELECTOR| SUPERSCRIPT)"
    "|SARA |VIET MAI K|HAN-AKAT|UDAAT|YAKASH|^THAANA|^MIAO|^MYANMAR.*TONE"
)


@cache
def _characters() -> list[str]:
    """Return all assigned characters except Hangul syllables, private use areas and ideograph-only planes."""
    code_points = chain(
        range(0xAC00),
        range(0xF900, 0x20000),
        range(0x2F800, 0x30000),
        range(0xE0000, 0xE1000),
    )
    return [
        char for char in map(chr, code_points) if unicodedata.category(char) != "Cn"
    ]


def build_character_class(chars: Iterable[str]) -> str:
    """Build a regex character class from the given non-ASCII characters."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(chars)), lambda entry: ord(entry[1]) - entry[0]
        )
    )
    return f"[{''.join(f'{run[0][1]}-{run[-1][1]}' for run in runs)}]"


@cache
def accent_pattern() -> str:
    """Return a regex matching accents, vowel points, tone marks, selectors and the Arabic tatweel.

    Excludes marks that form a distinct letter: Cyrillic short i, Arabic letters with hamza or madda,
    and Thai and Lao am. Includes the Catalan middle dot after an l.
    """
    marks = (char for char in _characters() if unicodedata.category(char)[0] == "M")
    virama_class = 9
    accents = [
        m
        for m in marks
        if unicodedata.combining(m) != virama_class
        and not _PHONETIC_MARK_PATTERN.search(unicodedata.name(m))
    ]
    return (
        rf"(?!\u0e4d\u0e32|\u0ecd\u0eb2){build_character_class([*accents, '\N{ARABIC TATWEEL}'])}"
        r"(?<!\u0438\u0306|\u0627[\u0653-\u0655]|[\u0648\u064a]\u0654)|[\u00b7\u0387](?<=l.)"
    )


def _fold_character(char: str) -> str:
    decomposed = unicodedata.normalize("NFKD", char)
    if decomposed[0] == " " and len(decomposed) > 1:
        # Keep a standalone accent as a symbol, not a space; reduce a standalone Arabic vowel point to its mark.
        decomposed = (
            decomposed[1:]
            if unicodedata.category(char) == "Lo"
            else unicodedata.normalize("NFD", char)
        )
    unaccented = re.sub(accent_pattern(), "", decomposed.lower()).casefold()
    return "".join(map(_to_base_form, unaccented)).translate(_LETTER_VARIANTS)


def _to_base_form(char: str) -> str:
    """Convert digits to ASCII, kana to full-size hiragana, and combining or enclosed letters to plain letters."""
    if unicodedata.category(char) in ("Nd", "No") and unicodedata.numeric(
        char
    ) in range(10):
        return str(int(unicodedata.numeric(char)))
    name = unicodedata.name(char, "")
    if not name.startswith(("HIRAGANA", "KATAKANA", "COMBINING", "NEGATIVE")):
        return char
    name = re.sub("^(HIRAGANA|KATAKANA) LETTER (SMALL )?", "HIRAGANA LETTER ", name)
    try:
        return unicodedata.lookup(
            re.sub(r"^(COMBINING|NEGATIVE \w+) (?=.*LETTER)", "", name)
        ).lower()
    except KeyError:
        return char


def get_hangul_jamo() -> tuple[str, str, str]:
    """Return the initial, vowel and final jamo.

    Hangul syllables enumerate their combinations in order, with the form that has no final coming first.
    """
    return tuple("".join(map(chr, code_points)) for code_points in _HANGUL_JAMO_RANGES)


@cache
def character_folds() -> dict[str, str]:
    """Map each character that folding changes to its replacement of zero or more characters."""
    # Caseless letters, symbols and punctuation only change through a decomposition, a variant or a name lookup.
    candidates = (
        char
        for char in _characters()
        if unicodedata.category(char) not in ("Lo", "So", "Sm", "Po")
        or unicodedata.decomposition(char)
        or ord(char) in _LETTER_VARIANTS
        or _to_base_form(char) != char
    )
    return {
        char: folded for char in candidates if (folded := _fold_character(char)) != char
    }
