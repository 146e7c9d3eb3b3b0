"""Cheap, noisy labelling functions (voters) for toxicity. Each one flags a text or abstains."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwater.llm.lexicons import Lexicon, TextTerms, words_to_terms

# Common abusive English words, by category. Other languages are learnt from labelled examples.
WORD_LISTS = {
    "insults": "cretin dimwit dumbass fool halfwit idiot idiots imbecile jerk loser losers moron "
    "morons nitwit scumbag".split(),
    "contempt": "brainless despicable disgusting dumb filthy pathetic repulsive stupid vile "
    "worthless".split(),
    "dehumanising": "cockroaches degenerates filth parasites scum subhuman vermin".split(),
    "profanity": "asshole bastard bitch bullshit fuck fucker fucking shit shitty".split(),
}

# RE2 patterns for abusive phrases, matched against lower-cased text.
PATTERNS = {
    "personal_attack": r"\byou(?:'re| are)? (?:\w+ ){0,3}(?:idiot|moron|loser|fool|stupid|dumb)",
    "threat": r"\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy|end) you\b",
    "harm_wished": r"\b(?:kill yourself|drop dead|go to hell|hope you die|go die)\b",
    "silencing": r"\b(?:shut up|shut your \w+|get lost|nobody likes you|i hate you)\b",
    "masked_profanity": r"\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}

# Voters based on the learnt lexicon. Each is defined by (minimum term ratio, columns of
# ``TextTerms.terms`` to match, minimum distinct matching words, minimum fraction of all words).
_WORDS = slice(0, 1)
_STEMS = slice(1, None)
_ANY = slice(None)
_LEXICON_VOTERS = {
    "telling_word": (30, _WORDS, 1, 0.0),
    "telling_stem": (30, _STEMS, 1, 0.0),
    "damning_term": (200, _ANY, 1, 0.0),
    "several_telling_terms": (30, _ANY, 2, 0.005),
    "dense_suspect_terms": (0, _ANY, 2, 0.015),
}


class Voters:
    """Labelling functions: one per word list, one per pattern, and several for a learnt lexicon."""

    def __init__(
        self,
        word_lists: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        lexicon: Lexicon,
    ):
        self.names = [*word_lists, *patterns, *_LEXICON_VOTERS]
        self._lists = [words_to_terms(words) for words in word_lists.values()]
        self._patterns = list(patterns.values())
        self._learnt = lexicon

    def cast(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask per text, with bit ``i`` set if voter ``names[i]`` flags it."""
        text_terms = TextTerms(texts)
        votes = [
            text_terms.count(np.isin(text_terms.terms[:, 0], terms)) > 0
            for terms in self._lists
        ]
        votes += [
            pc.match_substring_regex(text_terms.lowered, pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in self._patterns
        ]
        ratios = np.append(self._learnt.ratios, -1.0)[
            text_terms.places_in(self._learnt.terms)
        ]
        for min_ratio, columns, min_words, min_fraction in _LEXICON_VOTERS.values():
            is_match = (ratios[:, columns] >= min_ratio).any(axis=1)
            votes.append(
                (text_terms.count(is_match) >= min_words)
                & (text_terms.share(is_match) >= min_fraction)
            )
        return np.column_stack(votes) @ (1 << np.arange(len(votes)))
