"""Classify words as common, rare or proper nouns using their ranks in a public tokenizer's vocabulary."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from pathlib import Path

# The character that byte-level vocabularies use to encode a word's leading space.
WORD_START = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"
COMMON_RANKS = 16_000
MIN_LETTERS = 4


@dataclass(frozen=True)
class Lexicon:
    """Lowercase word lists: ``common`` and ``rare`` ordinary words, and ``proper`` nouns, usually seen capitalized."""

    common: tuple[str, ...] = ()
    rare: tuple[str, ...] = ()
    proper: tuple[str, ...] = ()

    @classmethod
    def of_vocabulary(cls, tokenizer_file: str) -> Lexicon:
        """Build a lexicon from a byte-level BPE tokenizer, in which more frequent words have lower token ids."""
        vocabulary = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))[
            "model"
        ]["vocab"]
        ranks = {
            token[1:]: rank
            for token, rank in vocabulary.items()
            if token.startswith(WORD_START)
        }
        common, rare, proper = [], [], []
        for word in sorted(
            {word.lower() for word in ranks if word.isascii() and word.isalpha()}
        ):
            lowercase_rank, capitalized_rank = (
                ranks.get(form, math.inf) for form in (word, word.capitalize())
            )
            if lowercase_rank < COMMON_RANKS:
                common.append(word)
            elif lowercase_rank < capitalized_rank:
                rare.append(word)
            elif capitalized_rank < lowercase_rank and len(word) >= MIN_LETTERS:
                proper.append(word)
        return cls(tuple(common), tuple(rare), tuple(proper))
