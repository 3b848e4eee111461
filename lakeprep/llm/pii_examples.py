"""Generates PII training labels for unannotated corpora from pattern matches and synthetic values.

The synthetic values include formats that the patterns miss, which the tagger must learn to detect,
and negative examples such as ordinary numbers, which it must learn to ignore.
"""

import random
import re
import string

from lakeprep.llm.pii_patterns import Span, find_card_candidates, find_pattern_spans

# Templates by PII kind, with negative examples under None. Placeholders: # is a digit, * a number
# up to 255, ~ a word from the text, and ^ four hexadecimal digits.
_PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.net",
        "~_~@~.co.uk",
        "~[at]~.com",
        "~(at)~.de",
    ),
    "ip": ("*.*.*.*", "*.*.*.*", "*[.]*[.]*[.]*"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
    ),
    None: (
        *(
            "#",
            "*",
            "####",
            "*.#",
            "#.##",
            "#.#.#",
            "#,###",
            "$*.##",
            "*%",
            "##:##",
            "####-##-##",
        ),
        *("(####)", "[*]", "(~)", "~#", "~-~", "~.~", "* + *", '"^^^^^^^^^^"'),
        *(
            "@~",
            "~.com",
            "www.~.com",
            "(www.~.org)",
            "http://~.~.net/~",
            "~~~~~~",
            "€",
            "–",
        ),
    ),
}
_WORDS_BETWEEN_VALUES = 8


def _generate_synthetic_value(
    template: str, words: list[str], rng: random.Random
) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "*": lambda: str(rng.randrange(256)),
        "~": lambda: rng.choice(words),
        "^": lambda: f"{rng.getrandbits(16):04x}",
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def generate_labelled_example(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert synthetic values between words and return the new text with all of its PII spans.

    Card numbers that fail the Luhn check are labelled too, since a mistyped number is still PII.
    """
    existing_spans = {*find_pattern_spans(text), *find_card_candidates(text)}
    pii_indices = {i for span in existing_spans for i in range(span.start, span.end)}
    gaps = [
        match.start()
        for match in re.finditer(r"\s|\Z", text)
        if match.start() not in pii_indices
    ]
    insert_positions = rng.sample(gaps, len(gaps) // _WORDS_BETWEEN_VALUES + 1)
    words = re.findall("[a-z]{2,12}", text.lower()) or ["name"]

    parts, spans, cursor, shift = [], [], 0, 0
    for kind, start, end in sorted(
        [*sorted(existing_spans), *((None, pos, pos) for pos in insert_positions)],
        key=lambda span: span[1],
    ):
        if kind:
            spans.append(Span(kind, start + shift, end + shift))
            continue
        kind = rng.choice([*_PII_TEMPLATES, None])
        value = _generate_synthetic_value(rng.choice(_PII_TEMPLATES[kind]), words, rng)
        if kind:
            spans.append(Span(kind, start + shift + 1, start + shift + 1 + len(value)))
        parts += [
            text[cursor:start],
            f" {value}{rng.choice(['', '', '', '.', ',', '!'])}",
        ]
        cursor, shift = start, shift + len(parts[-1])
    return "".join([*parts, text[cursor:]]), spans
