"""Dense features for the toxicity model, computed one batch of texts at a time."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common insults and profanity in English, German, French and Spanish.
ABUSIVE_WORDS = frozenset("""
    asshole bastard bitch creep cretin disgusting dumb dumbass freak fuck fucking idiot idiots
    imbecile jerk loser losers moron morons pathetic prick scum shit slut stupid whore worthless
    abschaum arschloch depp dummkopf missgeburt scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin débile enculé imbécile merde ordure salaud salope
    cabrón capullo escoria estúpido gilipollas idiota imbécil mierda pendejo puta
    """.split())

# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = frozenset("""
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch
    tu toi ton ta tes vous votre vos
    tú te ti tus usted ustedes vosotros
    """.split())

# Prefix lengths used as stems to match inflected forms. A trailing space marks a term as a stem.
STEM_LENGTHS = (4, 6)

# Minimum toxicity log odds for a listed word; a higher learned weight takes precedence.
LISTED_WEIGHT = 2.0

NEARBY_WORDS = 5
PASSAGE_WORDS = 50

_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "!": "i",
    "3": "e",
    "4": "a",
    "@": "a",
    "5": "s",
    "$": "s",
}
_MASKED_LETTER = r"\pL[0-9!@$*#%]+\pL"
_PUNCTUATION = punctuation + "¡¿«»“”„‘’…"


@dataclass(frozen=True)
class Lexicons:
    """The word lists used to compute features.

    ``listed`` holds predefined words. ``associated`` maps learned terms to their toxicity log
    odds, and ``core`` is the subset of those terms that best explains the toxic texts.
    """

    listed: Collection[str]
    associated: Mapping[str, float]
    core: Collection[str]


class TokenizedTexts:
    """The words in a batch of texts, dictionary-encoded so each distinct word is processed once."""

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.texts = len(texts)
        self.text_of = tokens.value_parent_indices().filter(is_word).to_numpy()
        self.spelling_of = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary

    @cached_property
    def is_masked(self) -> pa.Array:
        """Whether each distinct word has symbols or digits between letters, as in "id1ot"."""
        return pc.match_substring_regex(self.spellings, _MASKED_LETTER)

    @cached_property
    def plain(self) -> pa.Array:
        """Each distinct word, normalized: lowercased, punctuation trimmed, leetspeak decoded."""
        trimmed = pc.utf8_trim(pc.utf8_lower(self.spellings), _PUNCTUATION)
        decoded = trimmed.filter(self.is_masked)
        for symbol, letter in _LEETSPEAK_MAP.items():
            decoded = pc.replace_substring(decoded, symbol, letter)
        return pc.replace_with_mask(trimmed, self.is_masked, decoded)

    @cached_property
    def terms(self) -> list[pa.Array]:
        """The terms for each distinct word: its normalized form and any shorter prefix stems."""
        lengths = pc.utf8_length(self.plain)
        terms = [self.plain]
        for length in STEM_LENGTHS:
            stems = pc.utf8_rpad(
                pc.utf8_slice_codeunits(self.plain, 0, length), length + 1
            )
            terms.append(pc.if_else(pc.greater(lengths, length), stems, None))
        return terms

    def distinct_terms(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the distinct (text index, term index) pairs as two arrays, plus the vocabulary."""
        encoded = pa.concat_arrays(self.terms).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy().reshape(len(self.terms), -1)
        term_ids = codes[:, self.spelling_of]
        vocab_size = max(len(encoded.dictionary), 1)
        pairs = pc.unique(
            pa.array((self.text_of * vocab_size + term_ids)[term_ids >= 0])
        ).to_numpy()
        return pairs // vocab_size, pairs % vocab_size, encoded.dictionary

    def weights(self, weights: Mapping[str, float]) -> np.ndarray:
        """Return the maximum weight of each word's terms, using 0 for unknown terms."""
        vocab = pa.array(list(weights), pa.string())
        values = np.array([*weights.values(), 0.0])
        indices = (
            pc.index_in(terms, vocab).fill_null(-1).to_numpy() for terms in self.terms
        )
        return np.max([values[idx] for idx in indices], axis=0)[self.spelling_of]

    def among(self, words: Collection[str]) -> np.ndarray:
        """Return whether each word's normalized form is in ``words``."""
        return self.each(pc.is_in(self.plain, pa.array(list(words), pa.string())))

    def each(self, values: pa.Array) -> np.ndarray:
        """Expand one value per distinct word to one value per word occurrence."""
        return values.to_numpy(zero_copy_only=False)[self.spelling_of]

    def total(self, word_values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``word_values`` per text, or count the words per text if no values are given."""
        return np.bincount(self.text_of, word_values, self.texts)

    def greatest(self, word_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each text's maximum value over the words at ``word_indices``, floored at 0."""
        result = np.zeros(self.texts)
        np.maximum.at(result, self.text_of[word_indices], values)
        return result


def text_features(texts: pa.Array, lexicons: Lexicons) -> dict[str, np.ndarray]:
    """Compute features over each full text, keyed by name. All are 0 for a text with no words."""
    words = TokenizedTexts(texts)
    weights = words.weights(lexicons.associated)
    matches = {
        "listed": words.among(lexicons.listed),
        "core": words.weights(dict.fromkeys(lexicons.core, 1)) > 0,
        "associated": weights > 0,
    }
    matches["abusive"] = matches["listed"] | matches["core"]
    word_count = np.maximum(words.total(), 1)
    match_indices = np.flatnonzero(matches["associated"])

    features = {"strongest_term": words.greatest(match_indices, weights[match_indices])}
    # Exclude terms found only in the associated lexicon: long texts match many of them by chance.
    severity = np.maximum(
        matches["abusive"] * weights, matches["listed"] * LISTED_WEIGHT
    )
    features["abusive_weight"] = words.total(severity**2)
    for lexicon, is_match in matches.items():
        features[f"{lexicon}_words"] = words.total(is_match)
        features[f"{lexicon}_density"] = features[f"{lexicon}_words"] / word_count
    features["masked_abuse"] = words.total(
        matches["abusive"] & words.each(words.is_masked)
    )
    return (
        features
        | _proximity_features(words, matches["abusive"])
        | _style_features(words)
    )


def _proximity_features(
    words: TokenizedTexts, is_abusive: np.ndarray
) -> dict[str, np.ndarray]:
    """Measure the proximity of abusive words to each other and to second-person pronouns."""
    is_pronoun = words.among(SECOND_PERSON)
    abusive_indices = np.flatnonzero(is_abusive)

    def offset_by_text(word_indices: np.ndarray) -> np.ndarray:
        """Offset word positions so that the gap between texts exceeds the length of any text."""
        return word_indices + (words.text_of[word_indices] << 33)

    positions = offset_by_text(abusive_indices)
    sentinel = 1 << 62
    pronouns = np.concatenate(
        [[-sentinel], offset_by_text(np.flatnonzero(is_pronoun)), [sentinel]]
    )
    next_idx = pronouns.searchsorted(positions)
    distance = np.minimum(
        pronouns[next_idx] - positions, positions - pronouns[next_idx - 1]
    )
    closeness = np.where(distance < 1 << 32, 1 / (1 + distance), 0)
    is_targeted = np.zeros(len(is_abusive))
    is_targeted[abusive_indices] = distance <= NEARBY_WORDS
    window_counts = positions.searchsorted(positions + PASSAGE_WORDS) - np.arange(
        len(positions)
    )
    return {
        "second_person_density": words.total(is_pronoun) / np.maximum(words.total(), 1),
        "second_person_closeness": words.greatest(abusive_indices, closeness),
        "aimed_words": words.total(is_targeted),
        "worst_passage": words.greatest(abusive_indices, window_counts),
    }


def _style_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute capitalization, punctuation and obfuscation rates."""
    vocab = words.spellings
    lengths = pc.utf8_length(vocab)
    word_count, char_count = (
        np.maximum(words.total(x), 1) for x in (None, words.each(lengths))
    )

    def compute_char_rate(pattern: str) -> np.ndarray:
        return (
            words.total(words.each(pc.count_substring_regex(vocab, pattern)))
            / char_count
        )

    is_all_caps = pc.and_(pc.utf8_is_upper(vocab), pc.greater(lengths, 2))
    return {
        "capital_rate": compute_char_rate(r"\p{Lu}"),
        "punctuation_rate": compute_char_rate(r"\pP"),
        "exclamation_rate": compute_char_rate("[!?]"),
        "shouting_rate": words.total(words.each(is_all_caps)) / word_count,
        "obfuscation_rate": words.total(words.each(words.is_masked)) / word_count,
    }
