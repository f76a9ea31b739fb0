"""Generate labelled spans for an unlabelled corpus by injecting synthetic PII into its text.

Non-PII values are injected as negative examples, so that the tagger learns what not to tag.
"""

import random
import re
import string
from collections.abc import Sequence

from deedbook.llm.pii.patterns import PII_HINT_PATTERN, Span
from deedbook.llm.pii.training import Example

# Placeholders: # is a digit, N a number below 256, H up to four hexadecimal digits, W a lowercase
# word, D a top-level domain, X a long hexadecimal string and K a long alphanumeric string.
_PII_FORMATS = {
    "email": [
        "W@W.D",
        "W.W@W.W.D",
        "W.##@W#.W.D",
        "W_W#@W-W.D",
        "W [at] W [dot] D",
        "W.W(at)W.D",
    ],
    "ip": ["N.N.N.N", "N.N.N.N", "H:H:H:H:H:H:H:H", "H:H::H:H"],
    "card": [separator.join(["####"] * 4) for separator in ("", " ", "-", ".")],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ],
    "national_id": ["###-##-####"],
    "secret": ["X", "K"],
}
_SECRET_ASSIGNMENT_TEMPLATES = [
    'token = "{}"',
    'TOKEN = "{}"',
    "api_key={}",
    "secret: '{}'",
    "password: {}",
]
_NON_PII_FORMATS = [
    *(
        "N",
        "####",
        "#.#.",
        "#.##.#",
        "####-##-##",
        "##/##/####",
        "##:##",
        "####-####",
        "(####)",
    ),
    *(
        "$#,###.##",
        "N%",
        "N, N, N",
        "######",
        "W#",
        "W-#.#",
        'W = "W"',
        "W: W",
        "W_W(W)",
    ),
    *(
        "https://W.D/W/N",
        "W!! W!!",
        "W | W |",
        "W$$$ W%%% W&&& W***",
        "W's",
        "W-W",
        "@W",
    ),
]


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int = 4000, seed: int = 0
) -> list[Example]:
    """Generate one value per example, with context from ``texts`` that excludes possible real PII."""
    rng = random.Random(seed)
    words = [
        word
        for text in texts
        for word in text.split(" ")
        if not re.search(PII_HINT_PATTERN, word)
    ]

    def sample_context() -> str:
        if rng.random() < 0.05:
            return "\n" * rng.randint(1, 30)
        if not words or rng.random() < 0.2:
            return _generate_value("W W, W W.", rng)
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(1, 8)])

    examples = []
    for _ in range(n_examples):
        prefix = sample_context() + rng.choice("   \n")
        suffix = rng.choice([" ", " ", ". ", ", ", "\n"])
        if rng.random() < 0.4:
            non_pii_value = _generate_value(rng.choice(_NON_PII_FORMATS), rng)
            examples.append(
                Example(prefix + non_pii_value + suffix + sample_context(), [])
            )
            continue
        kind = rng.choice(list(_PII_FORMATS))
        if kind == "secret":
            opening, closing = rng.choice(_SECRET_ASSIGNMENT_TEMPLATES).split("{}")
            prefix = prefix + opening
            suffix = closing + suffix
        value = _generate_value(rng.choice(_PII_FORMATS[kind]), rng)
        span = Span(kind, len(prefix), len(prefix) + len(value))
        examples.append(Example(prefix + value + suffix + sample_context(), [span]))
    return examples


def _generate_value(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "H": lambda: random_string(string.hexdigits[:16], 2, 4),
        "W": lambda: random_string(string.ascii_lowercase, 2, 9),
        "D": lambda: rng.choice(["com", "org", "net", "de", "io"]),
        "X": lambda: random_string(
            rng.choice([string.hexdigits[:16]] * 3 + ["0123456789ABCDEF"]), 24, 44
        ),
        "K": lambda: random_string(string.ascii_letters + 2 * string.digits, 16, 40),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
