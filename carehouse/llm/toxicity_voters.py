"""Cheap, noisy labeling functions that either label a text as toxic or abstain."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carehouse.llm.common.arrays import distinct
from carehouse.llm.common.words import Words
from carehouse.llm.lexicons import Cue, Lexicon, is_frequent_in_text

# English words that often indicate abuse, by category. None is conclusive; the label model learns each list's accuracy.
WORD_LISTS = {
    "insults_to_the_mind": "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron morons stupid",
    "name_calling": "clown clowns coward creep freak jerk loser losers lowlife scumbag",
    "dehumanising": "cockroaches filth garbage maggot parasites scum subhuman trash vermin",
    "contempt": "despicable disgusting pathetic repulsive revolting vile worthless",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucked fucker fucking shit shitty",
}

# RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "direct_insult": r"(?i)\byou(?:'re| are)? (?:such |just |nothing but )?an? (?:\w+ )?(?:fool|joke|disgrace|waste)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|destroy|beat|hunt) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|drop dead|hope you die|deserve to die|rot in hell)\b",
    "dismissal": r"(?i)\b(?:shut up|shut your mouth|go to hell|nobody likes you|get lost)\b",
    "masked_swearing": r"(?i)\b(?:f[*#]+(?:ck|k)|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t|st[u*]p1d)\b",
    "shouting_at_someone": r"\bYOU(?: [A-Z']+){2,}!!",
}


class LabelingFunctions:
    """Named labeling functions based on lexicons and regex patterns.

    A pattern fires if it matches the text, and a lexicon if the text contains any of its terms. A lexicon whose cues
    are all `insistent` fires only if the combined count of its terms meets the `is_frequent_in_text` threshold.
    """

    def __init__(
        self, lexicons: Mapping[str, Sequence[Cue]], patterns: Mapping[str, str]
    ):
        self.names = (*lexicons, *patterns)
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        self._all_terms = Lexicon(
            cue.term for cues in lexicons.values() for cue in cues
        )
        self._members = np.zeros((len(lexicons), len(self._all_terms.places)), bool)
        for term_mask, cues in zip(self._members, lexicons.values()):
            term_mask[[self._all_terms.places[cue.term] for cue in cues]] = True

    def vote(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return whether each labeling function fires on each text. `words` must come from `split_normalised_words`."""
        (word_indices, term_indices), votes = self._all_terms.matches(words), []
        for term_mask, cues in zip(self._members, self.lexicons.values()):
            hits = np.bincount(
                words.texts[distinct(word_indices[term_mask[term_indices]])],
                minlength=len(texts),
            )
            votes.append(
                is_frequent_in_text(hits, words.counts())
                if all(cue.insistent for cue in cues)
                else hits > 0
            )
        votes += [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        return np.column_stack(votes)
