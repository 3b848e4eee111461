"""Converts texts to templates by replacing numbers, units and names with typed placeholders."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeprep.llm.arrays import (
    CharacterLookupTable,
    to_delimited_code_points,
    hash_spans,
    mix64,
    concat_ranges,
    find_run_offsets,
)

LITERAL, NUMBER, UNIT, NAME = range(4)

# English number words, and units of length, mass, volume, time, currency and proportion.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion"""
_UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds min minute minutes h hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees"""

_GAP, _SEPARATOR, _DIGIT, _LOWER, _UPPER = range(5)


def _classify_character(character: str) -> int:
    if character.isalnum():
        return (
            _DIGIT
            if character.isnumeric()
            else _UPPER if character.isupper() else _LOWER
        )
    return _SEPARATOR if character in ".," else _GAP


def _casefold_character(character: str) -> int:
    return ord(character.casefold()[0])


_classify_characters = CharacterLookupTable(_classify_character)
_casefold_characters = CharacterLookupTable(_casefold_character, np.int32)


class Words(NamedTuple):
    """The words of a batch of texts, stored as flat arrays.

    Within each text, ``places`` are word indices; ``starts`` and ``stops`` are character offsets.
    """

    offsets: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    spellings: np.ndarray
    kinds: np.ndarray

    def joined(self) -> "Words":
        """Merge each multi-word value, such as "Mary Jane" or "twenty-one", into one word."""
        is_continuation = np.append((self.kinds != LITERAL) & (self.places > 0), False)
        is_continuation[1:-1] &= (np.diff(self.kinds) == 0) & (
            self.starts[1:] == self.stops[:-1] + 1
        )
        group_offsets = np.flatnonzero(~is_continuation)
        first = group_offsets[:-1]
        last = group_offsets[1:] - 1
        return Words(
            group_offsets.searchsorted(self.offsets),
            self.places[first],
            self.starts[first],
            self.stops[last],
            np.add.reduceat(self.spellings, first),
            self.kinds[first],
        )

    def template(self) -> np.ndarray:
        """Return each word's hash, or its placeholder's hash if the word is not a literal."""
        placeholders = mix64(np.arange(NAME + 1, dtype=np.uint64))
        return np.where(self.kinds == LITERAL, self.spellings, placeholders[self.kinds])


def _tokenize_words(texts: pa.Array) -> Words:
    """Split texts into letter runs and digit runs, assigning kinds from character classes only."""
    code_points, text_offsets = to_delimited_code_points(texts)
    classes = _classify_characters(code_points)
    in_number = (
        (classes[:-2] == _DIGIT)
        & (classes[1:-1] == _SEPARATOR)
        & (classes[2:] == _DIGIT)
    )
    classes[1:-1][in_number] = _DIGIT
    run_offsets = find_run_offsets(classes.clip(_SEPARATOR, _LOWER))
    word_runs = np.flatnonzero(classes[run_offsets[:-1]] >= _DIGIT)
    starts = run_offsets[word_runs]
    stops = run_offsets[word_runs + 1]

    kinds = np.where(classes[starts] == _DIGIT, np.int8(NUMBER), np.int8(LITERAL))
    kinds[(classes[starts] == _UPPER) & (classes[starts + 1] == _LOWER)] = NAME
    hashes = hash_spans(
        _casefold_characters(code_points).astype(np.uint16), starts, stops - starts
    )
    offsets = starts.searchsorted(text_offsets)
    text_starts = np.repeat(text_offsets[:-1] + 1, np.diff(offsets))
    word_idx = concat_ranges(0, np.diff(offsets))
    return Words(
        offsets, word_idx, starts - text_starts, stops - text_starts, hashes, kinds
    )


_NUMERALS = pa.array(_tokenize_words(pa.array([_NUMBER_WORDS])).spellings)
_UNITS = pa.array(_tokenize_words(pa.array([_UNIT_WORDS])).spellings)


def _is_in(hashes: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(hashes), value_set).to_numpy(zero_copy_only=False)


def tokenize_and_classify(texts: pa.Array) -> Words:
    """Split texts into words, ignoring case and punctuation, and classify each word.

    A number is digits or a number word, a unit is a unit word after a number, and a name is any
    capitalized word. This includes the first word of a sentence, since it may be a name.
    """
    words = _tokenize_words(texts)
    words.kinds[_is_in(words.spellings, _NUMERALS)] = NUMBER
    after_number = np.setdiff1d(
        np.flatnonzero(words.kinds == NUMBER) + 1, words.offsets
    )
    words.kinds[after_number[_is_in(words.spellings[after_number], _UNITS)]] = UNIT
    return words
