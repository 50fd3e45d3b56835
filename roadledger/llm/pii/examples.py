"""Synthetic training examples for an unannotated corpus: PII values and hard negatives embedded in corpus text.

All names, addresses and numbers are randomly generated from the templates below.
"""

import random
import re
from collections.abc import Iterator, Sequence

from roadledger.llm.pii.candidates import (
    DIGIT_COUNTS_BY_KIND,
    PII_KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from roadledger.llm.pii.features import (
    COMMON_DOMAINS,
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
)

# Format templates for each PII kind, separated by "|". Placeholders: # is a digit, N a digit from 2 to 9, o a
# number up to 255, h a hexadecimal group, w a word from the corpus, and z a top-level domain.
PII_TEMPLATES = {
    "email": "w@w.z|w.w##@w.w.z|w @ w.z|w [at] w [dot] z|w.w(at)w(dot)z|w[at]w.z|w at w dot z|w.w at w dot w dot z",
    "ip": "o.o.o.o|o[.]o[.]o[.]o|o.o.o[.]o|o dot o dot o dot o|2001:h:h:h:h:h:h:h|2001:h::h|fe80::h:h:h:h|2a0#:h:h::#",
    "card": "4###############|5### #### #### ####|4###-####-####-####|37#############|34## ###### #####|"
    "4###.####.####.####|4### #### #### ####",
    "phone": "(N##) N##-####|N##-N##-####|N##.N##.####|N## N## ####|1-N##-N##-####|+1 (N##) N##-####|+N# ### #######|"
    "+N##########|0N## ######|0N# #### ####|0N ## ## ## ##|0N##/#######|00N# ### ### ###|(0N#) #######",
    "iban": "DE## #### #### #### #### ##|DE####################|GB## BANK #### #### #### ##|NL##BANK##########|"
    "FR## #### #### #### #### #### ###|ES######################",
    "ssn": "###-##-####",
}

# Ambiguous formats that count as PII only when preceded by a context keyword.
BARE_PII_TEMPLATES = {"phone": "N#########|N##-####|N## ### ###", "ssn": "#########"}

HARD_NEGATIVE_TEMPLATES = (
    "20##-0N-1#|1#/0N/20##|0N.1#.19##|20##-0N-1# 1#:4#:5#|1#:3#:2#|19##-20##|N#.#######|0.##########|# ### ###|"
    "N#.###.###|#.#.#.#.#|#.#.####.###|N##.o.o.9##|978-#-###-#####-#|978##########|#-###-#####-#|1#########|"
    "1############|N#######|N###########|1###############|N##-#######-#######|#####-####|AB## #### #### ####|"
    "XK############|h####h-h-h-h-h########|o o o o o o|## ## ## ## ## ## ##|19## 19## 20## 20##|#.## #.## #.##|"
    "w@#.#.#|w @ #.##|w at w.w|w at w dot w|w::w|a#:b#:c#:d#:e#:f#|N#########|N##-####|N## ### ###|#########"
)

# Non-PII numbers placed next to a value, and the separators between the numbers in a run.
ADJACENT_NUMBER_TEMPLATES = (
    "20##-0N-1#|1#/0N/20##|0N.1#.19##|1#/2#|0N/2#|20##|N|N#|N##|N####|N#.##"
)
RUN_SEPARATORS = (" ", " ", " ", " ", " ", " / ", " - ", "/", ". ", "  ")


def generate_synthetic_examples(
    corpus: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts with their PII spans. Half are hard negatives and have no spans.

    Some numbers are placed in a run: in a list of same-format values, between other numbers, or both.
    Only alphabetic words are taken from `corpus`, so any real PII in it is not mislabelled as negative.
    """
    rng = random.Random(seed)
    words = [
        word for text in corpus for word in re.findall(r"\b[^\W\d_]{1,20}\b", text)
    ] or ["word"]
    for example_index in range(count):
        kind = None if example_index % 2 else rng.choice([*PII_KINDS, "phone", "phone"])
        has_keyword = rng.random() < 0.5
        templates = PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES
        if has_keyword and kind in BARE_PII_TEMPLATES:
            templates += "|" + BARE_PII_TEMPLATES[kind]
        parts = [(kind, rng.choice(templates.split("|")))]
        if kind in (None, *DIGIT_COUNTS_BY_KIND) and rng.random() < (
            0.6 if kind else 0.2
        ):
            parts = _build_number_run(parts[0], rng)

        word_index = rng.randrange(len(words))
        before = words[max(0, word_index - rng.randrange(8)) : word_index]
        if has_keyword:
            before.insert(
                len(before) - rng.randrange(3),
                rng.choice(CONTEXT_KEYWORDS[kind] if kind else NON_PII_KEYWORDS),
            )
        prefix = " ".join(before) + rng.choice(
            [" ", " ", " ", ": ", ", ", " (", "=", ". "]
        ) * bool(before)
        after = words[word_index : word_index + rng.randrange(8)]
        suffix = rng.choice([" ", " ", " ", ". ", ", ", ") ", "; "]) + " ".join(after)
        text, spans, separator = prefix, [], rng.choice(RUN_SEPARATORS)
        for position, (part_kind, template) in enumerate(parts):
            value = _generate_valid_value(part_kind, template, words, rng)
            text += separator * bool(position) + value
            if part_kind:
                spans.append(Span(part_kind, len(text) - len(value), len(text)))
        yield text + suffix.rstrip(), spans


def _build_number_run(
    part: tuple[str | None, str], rng: random.Random
) -> list[tuple[str | None, str]]:
    """Return the (kind, template) pairs of a run containing `part`. A hard negative may also start a numeric row."""

    def sample_adjacent(probability: float) -> list[tuple[None, str]]:
        return (
            [(None, rng.choice(ADJACENT_NUMBER_TEMPLATES.split("|")))]
            if rng.random() < probability
            else []
        )

    if part[0] is None and rng.random() < 0.3:
        return [part, *((None, "N" + "#" * rng.randrange(4)) for _ in range(12))]
    if rng.random() < 0.7:
        return [
            *sample_adjacent(0.8),
            *(
                item
                for _ in range(rng.randrange(1, 4))
                for item in (part, *sample_adjacent(0.9))
            ),
        ]
    return [*sample_adjacent(0.2), *[part] * rng.randrange(2, 5), *sample_adjacent(0.2)]


def _generate_valid_value(
    kind: str | None, template: str, words: Sequence[str], rng: random.Random
) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(2, 10)),
        "o": lambda: str(rng.randrange(256)),
        "h": lambda: f"{rng.randrange(2**16):x}",
        "w": lambda: rng.choice(words).lower(),
        "z": lambda: rng.choice(COMMON_DOMAINS),
    }
    while True:
        value = re.sub(
            "dot|BANK|NL|[#Nohwz]",
            lambda match: (
                generators[match[0]]() if match[0] in generators else match[0]
            ),
            template,
        )
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02d}{value[4:]}"
        if kind != "card" or passes_luhn(extract_digits(value)):
            return value
