"""Normalization of IDs, free text, store names and headers."""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import filterfalse, groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

from staffgauge.rules import DEFAULT_RULES, Rules

# Spark's trim() and \s only handle ASCII whitespace, but exports often contain non-breaking spaces.
SPACE = r"\p{IsWhite_Space}"
_WHITESPACE_CHARS = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c)[0] == "Z"
)
_LOOKUP_SEPARATOR = "\x1e"


def normalize_id(text: Column | str) -> Column:
    """Normalize a national ID to digits and ``K``, so ``1.000.002-k`` becomes ``1000002K``. Null becomes ``""``."""
    return coalesce(
        replace(regexp_replace(text, "[^0-9Kk]+", ""), lit("k"), lit("K")), lit("")
    )


def has_valid_check_character(person_id: str) -> Column:
    """Check whether a normalized ID ends in the modulo-11 check character of its digits."""
    digits = f"regexp_extract_all(substr(reverse({person_id}), 2), '[0-9]', 0)"
    weighted = (
        f"transform({digits}, (digit, place) -> int(digit) * (2 + pmod(place, 6)))"
    )
    expected = f"substr('0K987654321', 1 + pmod(aggregate({weighted}, 0, (sum, term) -> sum + term), 11), 1)"
    return expr(
        f"{person_id} RLIKE '^[0-9]+[0-9K]$' AND right({person_id}, 1) = {expected}"
    )


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def normalize_text(text: Column | str) -> Column:
    """Convert to uppercase, trim and collapse whitespace, preserving accents. Null becomes ``""``."""
    return coalesce(trim(regexp_replace(upper(text), f"{SPACE}+", " ")), lit(""))


def fold_accents(text: Column | str) -> Column:
    """Decompose (NFKD) and drop combining marks: ``Ñ`` becomes ``N`` and ``º`` becomes ``o``. Null becomes ``""``."""
    return _replace_characters(coalesce(text, lit("")), _build_fold_replacements())


def store_key(name: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Build the join key between roster labels and budget names from a normalized store name.

    Strips accents, punctuation and chain prefixes: ``OKM PLAZA–SUR`` and ``LOCAL PLAZA SUR`` both become
    ``PLAZA SUR``.
    """
    strip_pattern = f"{_leading_words_pattern(rules.key_prefixes)}[^A-Z0-9]*|[^A-Z0-9]+"
    # Skip characters whose folded form has no letter, digit or space valid in a key; they are stripped either way.
    replacements = _build_fold_replacements(
        "A-Z0-9 " + re.escape("".join(rules.key_prefixes))
    )
    folded = _replace_characters(coalesce(name, lit("")), replacements)
    return trim(regexp_replace(folded, strip_pattern, " "))


def display_name(name: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Strip the brand prefix from a normalized store name, preserving accents and punctuation."""
    return regexp_replace(name, _leading_words_pattern(rules.display_prefixes), "")


def header_text(cell: Column | str) -> Column:
    """Normalize a cell for header matching: trim, uppercase and replace non-breaking spaces. Null becomes ``""``."""
    return coalesce(upper(replace(trim_space(cell), lit("\xa0"), lit(" "))), lit(""))


def matches_glob(name: Column, glob: str) -> Column:
    """Check whether the full name matches a case-sensitive glob in which ``*`` is the only wildcard."""
    return name.like(re.sub(r"[\\%_]", r"\\\g<0>", glob).replace("*", "%"))


def _leading_words_pattern(words: tuple[str, ...]) -> str:
    """Build a regex matching these words as a prefix: each at most once, in order, with its trailing spaces."""
    return r"\A" + "".join(f"(?:{re.escape(word)} +)?" for word in words)


class _Replacements(NamedTuple):
    """``translate`` arguments for one-to-one replacements and deletions, plus a lookup for multi-character ones."""

    single: str
    single_results: str
    expanding: str
    glossary: str


def _replace_characters(text: Column, replacements: _Replacements) -> Column:
    """Apply character replacements, working around Spark's lack of Unicode normalization and replacement lookups.

    For the rare character that expands to several, the lookup table (``glossary``) is appended to the text so that
    a regex lookahead can find the character's entry. The same pattern then removes the appended table.
    """
    expansion_pattern = rf"(?s)({replacements.expanding})(?=.*\1([^\n]*))|{_LOOKUP_SEPARATOR}[^{_LOOKUP_SEPARATOR}]*+\z"
    expanded = regexp_replace(
        concat(text, lit(_LOOKUP_SEPARATOR + replacements.glossary)),
        expansion_pattern,
        "$2",
    )
    maybe_expanded = when(text.rlike(replacements.expanding), expanded).otherwise(text)
    replaced = translate(
        maybe_expanded, replacements.single, replacements.single_results
    )
    return when(octet_length(text) == length(text), text).otherwise(replaced)


@cache
def _build_fold_replacements(of_interest: str = r"\s\S") -> _Replacements:
    """Build replacements for characters whose folded form is empty or has a character in the class ``of_interest``."""
    fold_map = {
        old: new
        for old, new in _build_fold_map().items()
        if not new or re.search(f"[{of_interest}]", new)
    }
    single_char_map = {old: new for old, new in fold_map.items() if len(new) == 1}
    multi_char_map = {old: new for old, new in fold_map.items() if len(new) > 1}
    return _Replacements(
        single="".join(
            [*single_char_map, *(old for old, new in fold_map.items() if not new)]
        ),
        single_results="".join(single_char_map.values()),
        expanding=_character_class(multi_char_map),
        glossary="".join(f"{old}{new}\n" for old, new in multi_char_map.items()),
    )


@cache
def _build_fold_map() -> dict[str, str]:
    """Map characters to their NFKD form without combining marks.

    Only marks with a nonzero combining class are dropped, so vowel signs and the like are preserved.
    """
    # No character beyond the first three Unicode planes decomposes or combines.
    characters = map(chr, range(0x30000))
    foldable_chars = (
        c
        for c in characters
        if unicodedata.combining(c) or not unicodedata.is_normalized("NFKD", c)
    )
    return {
        c: "".join(filterfalse(unicodedata.combining, unicodedata.normalize("NFKD", c)))
        for c in foldable_chars
    }


def _character_class(characters: Iterable[str]) -> str:
    """Build a regex character class from sorted non-ASCII characters.

    A lookahead rejects ASCII first, because the ranges are tested sequentially.
    """
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(characters), lambda pair: ord(pair[1]) - pair[0]
        )
    )
    return rf"(?=\P{{ASCII}})[{''.join(f'{run[0][1]}-{run[-1][1]}' for run in runs)}]"
