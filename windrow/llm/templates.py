"""Canonicalise texts into templates, replacing numbers, names and units with typed placeholders."""

import re
import string
import unicodedata
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windrow.llm.ragged import Ragged, hash_strings, concat_ranges, split_words

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty "
    "ninety hundred thousand million billion dozen half twice thrice"
).split()

# Measurement and currency units. Entries in UNIT_NAMES also match with a plural "s".
UNIT_NAMES = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile "
    "milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre gallon pint "
    "quart cup second minute hour day week month year degree volt watt joule newton dollar cent "
    "euro rupee peso"
).split()
UNIT_FORMS = (
    "mm cm m km ft inch inches foot feet mg g kg oz lb lbs ml l sec min h hr hrs mph kph percent "
    "celsius fahrenheit kelvin kw kwh usd eur gbp yen yuan"
).split()

# Pronouns get a placeholder too, because they change with the names they refer to.
PRONOUNS = "he she him her his hers himself herself".split()

# Words that often start English sentences and questions. They are not names even when capitalised.
SENTENCE_OPENERS = (
    "after all an and answer are as assume at before both but by calculate can choose compare "
    "complete compute consider convert define describe determine did do does during each estimate "
    "evaluate every explain find for from give given how however identify if in is it its last "
    "later let list name next no now of on prove question select show simplify since so solve "
    "some sort state suppose that the their then there these they this to today translate was we "
    "what when where which while who why with write yesterday you"
).split()

_PLACEHOLDERS = ("<number>", "<unit>", "<pronoun>", "<name>")
_TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+")


@dataclass(frozen=True)
class Templates:
    """The tokens of a batch of texts, stored as two flat arrays of hashes.

    ``literal`` holds the case-folded tokens. ``template`` is the same, with each *slot* replaced by
    its typed placeholder. The tokens of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``.
    """

    literal: np.ndarray
    template: np.ndarray
    offsets: np.ndarray


def canonicalise(texts: pa.Array) -> Templates:
    """Convert texts to templates of case-folded tokens, ignoring punctuation and whitespace.

    A token is a sequence of letters or a number. A name is any capitalised word of two or more
    letters that is not a sentence opener and matches no other slot type.
    """
    vocabulary, words = split_words(texts)
    tokens, token_ids_by_word = _tokenise(vocabulary)
    folded = pc.replace_substring(pc.utf8_lower(tokens), "ß", "ss")
    literal = hash_strings(folded)

    def is_in(*word_lists: list[str]) -> np.ndarray:
        return _to_numpy_mask(pc.is_in(folded, pa.array(chain(*word_lists))))

    slot_masks = (
        _to_numpy_mask(pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1)))
        | is_in(NUMBER_WORDS),
        is_in(UNIT_FORMS, UNIT_NAMES, [f"{name}s" for name in UNIT_NAMES]),
        is_in(PRONOUNS),
        _to_numpy_mask(pc.utf8_is_title(tokens))
        & (pc.utf8_length(tokens).to_numpy() > 1)
        & ~is_in(SENTENCE_OPENERS),
    )
    template = np.select(
        slot_masks, list(hash_strings(pa.array(_PLACEHOLDERS))), literal
    )
    token_ids = words.expand(token_ids_by_word)
    return Templates(
        literal[token_ids.values], template[token_ids.values], token_ids.offsets
    )


def _tokenise(words: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return a token array and each word's indices into it.

    Nearly all words are alphabetic once punctuation is trimmed; only the rest need the regex.
    """
    trimmed = pc.ascii_trim(words, string.punctuation)
    non_alpha = np.flatnonzero(~_to_numpy_mask(pc.utf8_is_alpha(trimmed)))
    normalised = (
        unicodedata.normalize("NFKC", word)
        for word in words.take(non_alpha).to_pylist()
    )
    parts = list(map(_TOKEN.findall, normalised))
    starts = np.arange(len(words))
    sizes = np.ones(len(words), np.int64)
    sizes[non_alpha] = [len(part) for part in parts]
    starts[non_alpha] = len(words) + np.cumsum(sizes[non_alpha]) - sizes[non_alpha]
    tokens = pa.concat_arrays(
        [trimmed, pa.array(chain.from_iterable(parts), trimmed.type)]
    )
    return tokens, Ragged.of_sizes(concat_ranges(starts, sizes), sizes)


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
