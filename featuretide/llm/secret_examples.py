"""Synthetic training data for the secret tagger: random fake credentials and hard negatives embedded in prose."""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence
from random import Random

ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"
URL_SAFE = ALPHANUMERIC + "-_"
HEXADECIMAL = "0123456789abcdef"

# Publicly documented token prefixes of common services.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "sk-",
    "AIza",
    "ASIA",
    "eyJ",
)
# Config keys for secret and non-secret values, respectively.
SECRET_NAMES = (
    "password",
    "db_pass",
    "pwd",
    "passphrase",
    "client_secret",
    "ACCESS_KEY",
    "auth",
    "credential",
    "Token",
)
PLAIN_NAMES = (
    "host",
    "port",
    "user",
    "name",
    "path",
    "url",
    "version",
    "id",
    "commit",
    "checksum",
    "timeout",
    "email",
)
ASSIGNMENTS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    ('="', '"'),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
)
# Fallback for a corpus with no prose. These sentences use secret-related words but contain no secrets.
PLAIN_PROSE = (
    "Please change your password every year, and keep the key in a safe place.",
    "The secret of good bread is patience: it needs 12 hours to rise.",
    "Each token in the sentence gets a tag. Note: authentication is described in chapter 4.",
    "She said that the pass was closed, so we drove 250 kilometres around the mountains.",
)

# A text and the (start, end) spans of its secrets.
Example = tuple[str, list[tuple[int, int]]]


def generate_training_examples(
    snippets: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` short examples: snippets with a credential or hard negative, config files, and private keys."""
    random = Random(seed)
    examples = []
    for _ in range(count):
        selector = random.random()
        if selector < 0.75:
            words = random.choice(
                snippets if snippets and random.random() < 0.8 else PLAIN_PROSE
            ).split(" ")
            insert_index = random.randint(0, len(words))
            inserted_parts = random.choice(
                [_secret_setting, _bare_secret, _plain_setting, _bare_hard_negative]
            )(random)
            parts = [
                " ".join([*words[:insert_index], ""]),
                *inserted_parts,
                " ".join(["", *words[insert_index:]]),
            ]
        elif selector < 0.95:
            lines = [
                random.choice([_secret_setting, _plain_setting, _plain_setting])(random)
                for _ in range(4)
            ]
            parts = [part for line in lines for part in (*line, "\n")]
        else:
            body = "\n".join(
                [
                    *(_random_string(random, BASE64, 64, 64) for _ in range(4)),
                    _random_string(random, BASE64, 8, 60),
                ]
            )
            label = random.choice(["", "RSA ", "OPENSSH "]) + "PRIVATE KEY"
            parts = [
                f"-----BEGIN {label}-----\n",
                _Secret(body),
                f"\n-----END {label}-----",
            ]
        examples.append(_build_example(parts))
    return examples


class _Secret(str):
    """Marker type for a substring that should be labeled as a secret."""


def _build_example(parts: list[str]) -> Example:
    text, spans = "", []
    for part in parts:
        if isinstance(part, _Secret):
            spans.append((len(text), len(text) + len(part)))
        text += part
    return text, spans


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))


def _random_word(random: Random) -> str:
    return _random_string(random, string.ascii_lowercase, 3, 9)


def _prefixed_token(random: Random) -> str:
    prefix = random.choice(TOKEN_PREFIXES)
    n_segments = 3 if prefix == "eyJ" else 1
    return prefix + ".".join(
        _random_string(random, random.choice([ALPHANUMERIC, URL_SAFE]), 16, 48)
        for _ in range(n_segments)
    )


def _secret_value(random: Random) -> str:
    choices = [
        _prefixed_token(random),
        _random_string(random, ALPHANUMERIC, 8, 40),
        _random_string(random, BASE64, 20, 64),
        _random_string(random, HEXADECIMAL, 12, 40),
        _random_word(random).capitalize() + _random_string(random, string.digits, 2, 4),
        _random_string(random, ALPHANUMERIC, 4, 9)
        + random.choice("!#$%&*")
        + _random_string(random, ALPHANUMERIC, 4, 9),
    ]
    return random.choice(choices)


def _hard_negative(random: Random) -> str:
    def random_digits(length: int) -> str:
        return _random_string(random, string.digits, length, length)

    choices = [
        _random_word(random),
        _random_word(random).upper(),
        random_digits(random.randint(1, 18)),
        str(uuid.UUID(int=random.getrandbits(128))),
        ".".join(
            str(random.randrange(256)) for _ in range(random.choice([2, 3, 4, 4]))
        ),
        f"v{random_digits(1)}.{random_digits(2)}.{random_digits(1)}",
        f"+{random_digits(1)} ({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
        f"{random_digits(4)}-{random_digits(2)}-{random_digits(2)}T{random_digits(2)}:{random_digits(2)}:{random_digits(2)}Z",
        f"{_random_word(random).capitalize()}.{random_digits(2)}@{_random_word(random)}{random_digits(1)}.example.com",
        f"{_random_word(random)}.{random_digits(2)}@{_random_word(random)}.example.org",
        f"https://{_random_word(random)}.example.com/{_random_word(random)}/{random_digits(4)}.html",
        f"/{_random_word(random)}/{_random_word(random)}{random_digits(1)}/{_random_word(random)}.txt",
        "".join(_random_word(random).capitalize() for _ in range(random.randint(1, 4))),
        "_".join(_random_word(random) for _ in range(3)),
    ]
    return random.choice(choices)


def _secret_setting(random: Random) -> list[str]:
    separator, suffix = random.choice(ASSIGNMENTS)
    return [
        random.choice(SECRET_NAMES) + separator,
        _Secret(_secret_value(random)),
        suffix,
    ]


def _plain_setting(random: Random) -> list[str]:
    name, (separator, suffix) = random.choice(PLAIN_NAMES), random.choice(ASSIGNMENTS)
    is_digest = name in ("id", "commit", "checksum")
    return [
        name + separator,
        (
            _random_string(random, HEXADECIMAL, 7, 20)
            if is_digest
            else _hard_negative(random)
        ),
        suffix,
    ]


def _bare_secret(random: Random) -> list[str]:
    url_prefix = f"{_random_word(random)}://{_random_word(random)}:"
    choices = [
        [_Secret(_prefixed_token(random))],
        [
            _Secret(
                _random_string(random, random.choice([ALPHANUMERIC, BASE64]), 28, 64)
            )
        ],
        ["Authorization: Bearer ", _Secret(_random_string(random, URL_SAFE, 16, 64))],
        [
            url_prefix,
            _Secret(_random_string(random, ALPHANUMERIC, 8, 20)),
            f"@{_random_word(random)}.example.com/{_random_word(random)}",
        ],
    ]
    return random.choice(choices)


def _bare_hard_negative(random: Random) -> list[str]:
    return [_hard_negative(random)]
