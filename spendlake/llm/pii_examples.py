"""Generate synthetic training data for the PII tagger when no annotations are available.

Synthetic mentions are inserted into corpus excerpts, which supply realistic non-PII context.
A mention appears once with a cue and may be repeated without one. Hard negatives repeat with no cue at all,
so the tagger can only distinguish the two through the skip edges between repeated tokens.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from spendlake.llm.lexicon import Lexicon
from spendlake.llm.pii_patterns import Span

EXCERPT_WORDS = 40

# Placeholders: # digit, ^ uppercase letter, ~ several lowercase letters, & hex digit, * alphanumeric character.
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "&": digits + "abcdef",
    "*": digits + ascii_letters,
}
_PLAIN_PATTERNS = {
    "email": ["~@~.~", "~.~@~.~", "~.##@~#.~.~", "^~_~@~-~.~", "~##@~"],
    "ip": ["1##.##.#.##", "##.1##.1##.1##", "#.#.##.#", "###.###.##.###"],
    "card": ["#" * 16, "#" * 15, "####-####-####-####", "#### #### #### ####"],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "+#-###-###-####",
    ],
}
_CUED_PATTERNS = {
    "phone": ["###-####", "###-###-####", "##########", "### ### ####"],
    "name": ["^~", "^~ ^~", "^~ ^~", "^~ ^~-^~"],
    "secret": [
        "&" * 40,
        "&" * 32,
        "^#" + "*" * 22,
        "~_#" + "*" * 30,
        "^~##",
        "~##",
        "^^^^#^^#^^^#^^^^#^^^",
        "#^" * 20,
    ],
}
# Cue templates that introduce a mention. The braces are replaced by its value.
_CUES = {
    "phone": [
        "call {}",
        "call me at {}",
        "Phone: {}",
        "Tel. {}",
        "fax {}",
        "mobile {}",
        "phone number is {}",
    ],
    "name": [
        "Mr. {}",
        "Mrs. {}",
        "Ms {}",
        "Dr. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "signed by {}",
    ]
    + ["Regards, {}", "Sr. {}", "Sra. {}", "Herr {}", "Frau {}", "Mme {}", "Prof. {}"],
    "secret": [
        'token = "{}"',
        "password: {}",
        "password is {}",
        "api_key={}",
        "secret: '{}'",
        "Bearer {}",
        "key {}",
    ],
}
# Hard negatives: values that only resemble PII, and templates that do not indicate PII.
_NEGATIVE_PATTERNS = [
    "^~",
    "^~",
    "^~ ^~",
    "^~ ^~",
    "^^^",
    "^^-^^ #.#",
    "####",
    "##",
    "###",
    "#.#",
    "#.##.#",
    "######",
]
_NEGATIVE_PATTERNS += [
    "####-##-##",
    "##/##/####",
    "####-####",
    "###-####",
    "###.##",
    "~#",
    "^~##",
    "&" * 7,
    "#",
]
_NEGATIVE_CUES = ["{}"] * 8 + [
    "it is {}",
    "made by {}",
    "at {}",
    "version {}",
    "Note: {}",
    "({})",
    '"{}"',
    "number {}",
]
# Lowercase mentions, which also cover caseless scripts, and cue words used in a non-PII sense.
_LOWERCASE_PATTERNS = {
    "name": ["~~", "~ ~", "~ ~", "~ ~"],
    "secret": ["~~", "~~", "~~~", "~-~-~"],
}
_AMBIGUOUS_CUES = [
    "key {}",
    "secret {}",
    "token {}",
    "name {}",
    "password {}",
    "call {}",
    "phone {}",
    "signed {}",
]

CUE_WORDS = sorted(
    {
        word
        for cues in _CUES.values()
        for cue in cues
        for word in re.findall(r"\w+", cue.lower())
    }
)
STRONG_CUE_WORDS = sorted(set(CUE_WORDS) - {"at", "by", "is", "me", "my", "number"})


def generate_synthetic_examples(
    source_texts: list[str],
    n_examples: int,
    seed: int = 0,
    lexicon: Lexicon = Lexicon(),
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` (text, spans) pairs. Source words with a digit or @ are dropped as potential PII."""
    rng = Random(seed)
    excerpts = [
        [word for word in source.split(" ") if not re.search("[0-9@]", word)]
        for source in source_texts
    ]
    excerpts = [words for words in excerpts if len(words) >= EXCERPT_WORDS]
    examples = []
    for _ in range(n_examples):
        words = (
            rng.choice(excerpts)
            if excerpts and rng.random() < 0.9
            else _generate_filler_words(rng)
        )
        offset = rng.randrange(len(words) - EXCERPT_WORDS + 1)
        apply_case = rng.choices([str, str.upper, str.capitalize], [18, 1, 1])[0]
        parts = [
            ("{}", apply_case(word), None)
            for word in words[offset : offset + EXCERPT_WORDS]
        ]
        mentions = (
            _generate_mentions(rng)
            + _generate_lowercase_mentions(rng)
            + _generate_repeated_word_negatives(words, rng)
        )
        if lexicon.common and lexicon.proper:
            mentions += _generate_common_word_negatives(
                lexicon, rng
            ) + _generate_proper_noun_examples(lexicon, rng)
        for mention in mentions:
            parts.insert(rng.randint(0, len(parts)), mention)
        text, spans = "", []
        for template, value, kind in parts:
            if kind:
                start = len(text) + template.index("{}")
                spans.append((kind, start, start + len(value)))
            text += template.replace("{}", value) + " "
        examples.append((text, spans))
    return examples


def _generate_mentions(rng: Random) -> list[tuple[str, str, str | None]]:
    """Generate (template, value, kind) for an uncued mention, a cued mention and two hard negatives, with repeats."""
    plain_kind = rng.choice(list(_PLAIN_PATTERNS))
    cued_kind = rng.choice(["name", *_CUED_PATTERNS])
    value = _fill_pattern(rng.choice(_PLAIN_PATTERNS[plain_kind]), rng)
    local_number = re.findall(r"\b\d{3}-\d{4}$", value)
    mentions = [("{}", variant, plain_kind) for variant in (value, *local_number)]
    for kind, patterns, cues in [
        (cued_kind, _CUED_PATTERNS[cued_kind], _CUES[cued_kind]),
        *[(None, _NEGATIVE_PATTERNS, _NEGATIVE_CUES)] * 2,
    ]:
        value = _fill_pattern(rng.choice(patterns), rng)
        mentions.append((rng.choice(cues), value, kind))
        variants = (
            [value, value.upper(), value.lower(), *value.split()]
            if value.istitle()
            else [value]
        )
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            mentions.append(
                (rng.choice(["{}", "{}", "{},", "{}."]), rng.choice(variants), kind)
            )
    return mentions


def _generate_lowercase_mentions(rng: Random) -> list[tuple[str, str, str | None]]:
    """Generate a cued lowercase mention with an optional repeat, and a negative that follows an ambiguous cue."""
    kind = rng.choice(["name", *_LOWERCASE_PATTERNS])
    cue = rng.choice([cue for cue in _CUES[kind] if cue not in _AMBIGUOUS_CUES])
    value, negative = (
        _fill_pattern(rng.choice(patterns), rng)
        for patterns in (_LOWERCASE_PATTERNS[kind], ["~", "~~"])
    )
    templates = [rng.choice([cue, cue.lower()]), *["{}"] * rng.choice([0, 0, 1])]
    return [
        (rng.choice(_AMBIGUOUS_CUES), negative, None),
        *((template, value, kind) for template in templates),
    ]


def _generate_common_word_negatives(
    lexicon: Lexicon, rng: Random
) -> list[tuple[str, str, None]]:
    """Generate cued common words with optional repeats, so the tagger learns that a cue alone does not imply PII."""
    mentions = []
    for kind in _LOWERCASE_PATTERNS:
        cue = rng.choice(_CUES[kind])
        words = rng.choices(lexicon.common, k=rng.randint(1, 3))
        apply_case = rng.choices([str, str.title], [3, 1])[0]
        mentions.append(
            (rng.choice([cue, cue.lower()]), apply_case(" ".join(words)), None)
        )
        mentions += [("{}", words[0], None)] * rng.choice([0, 0, 1, 2])
    return mentions


def _generate_proper_noun_examples(
    lexicon: Lexicon, rng: Random
) -> list[tuple[str, str, str | None]]:
    """Generate positive and negative name examples from proper nouns.

    Two consecutive proper nouns, or one after a cue, are a name. One alone or next to a common word is a negative.
    """
    first_name, last_name, noun = (
        word.capitalize() for word in rng.choices(lexicon.proper, k=3)
    )
    cue = rng.choice(["{}", rng.choice(_CUES["name"])])
    name = rng.choice(
        [
            f"{first_name} {last_name}",
            *([] if cue == "{}" else [last_name, f"{first_name} {last_name}".lower()]),
        ]
    )
    common_word = rng.choice(lexicon.common).capitalize()
    negative = rng.choice(
        [noun, noun, noun.lower(), f"{noun} {common_word}", f"{common_word} {noun}"]
    )
    repeats = [("{}", last_name, "name")] * rng.choice([0, 0, 1])
    return [(cue, name, "name"), *repeats, (rng.choice(_NEGATIVE_CUES), negative, None)]


def _generate_repeated_word_negatives(
    words: list[str], rng: Random
) -> list[tuple[str, str, None]]:
    """Generate a capitalised non-PII word with lowercase repeats, mimicking sentence-initial words in longer texts."""
    word = rng.choice(words).lower().strip(".,")
    repeats = [
        (rng.choice(["{}"] * 6 + ["{},", "{}."]), word, None)
        for _ in range(rng.choice([0, 1, 2, 4, 9]))
    ]
    return [("{}", word.capitalize(), None), *repeats]


def _generate_filler_words(rng: Random) -> list[str]:
    return _fill_pattern("^~ ~ ~, ~ ~ ~ ~ ~. " * (EXCERPT_WORDS // 8 + 1), rng).split()


def _fill_pattern(pattern: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS.get(symbol, symbol),
                k=rng.randint(2, 8) if symbol == "~" else 1,
            )
        )

    return "".join(map(expand_symbol, pattern))
