"""Synthetic labelled findings for training the secret scanner until reviewed data is available.

All values are randomly generated at runtime. None is a real credential.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from showledger.llm.secret_scan import (
    DICTIONARY,
    BENIGN_KEYWORDS,
    KEY_PREFIXES,
    SECRET_KEYWORDS,
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Pairs of (separator between name and value, terminator after the value).
_ASSIGNMENTS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
)
_PROSE_TEMPLATES = ((" ", ""), (" is ", ""))

_NON_SECRET_NAMES = sorted({*DICTIONARY, *BENIGN_KEYWORDS} - {*SECRET_KEYWORDS})
_PLACEHOLDER_WORDS = ("your", "example", "dummy", "insert", "test")

_PLAIN_PATHS = ("", "", "web", "forum/thread", "src/client.py", "notes.txt")
_CONFIG_PATHS = (".env", "deploy/config.yaml", "app/settings.py")
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/test_client.py",
    "package-lock.json",
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate findings (`before`, `value`, `after`, `path`, `is_secret`), about half secrets."""
    generator = _FindingGenerator(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding() for _ in range(count)])
    )


class _FindingGenerator(random.Random):
    def finding(self) -> dict:
        # Each entry is (value generator, keywords for the value's name, is_secret label).
        generate_value, keywords, is_secret = self.choice(
            [
                (self.service_key, None, True),
                (self.service_key, SECRET_KEYWORDS + DICTIONARY + ["id"] * 20, True),
                (self.random_string, SECRET_KEYWORDS, True),
                (self.random_string, SECRET_KEYWORDS, True),
                (self.password, SECRET_KEYWORDS, True),
                (self.random_string, BENIGN_KEYWORDS, False),
                (self.digest, None, False),
                (self.placeholder, SECRET_KEYWORDS, False),
                (self.ordinary_value, None, False),
                (self.ordinary_value, _NON_SECRET_NAMES, False),
            ]
        )
        before, after = self.context(keywords)
        if generate_value == self.password and self.random() < 0.25:
            before = f"{self.prose()} db://{self.choice(DICTIONARY)}:"
            after = "@db.example.org/app"
        likely_paths = _CONFIG_PATHS if is_secret else _SAMPLE_PATHS
        path = self.choice(
            3 * _PLAIN_PATHS + _CONFIG_PATHS + _SAMPLE_PATHS + likely_paths
        )
        text_fields = {"before": before, "value": generate_value(), "after": after}
        return text_fields | {"path": path, "is_secret": is_secret}

    def context(self, keywords: list[str] | None) -> tuple[str, str]:
        if keywords is None:
            return (
                self.prose() + self.choice([" ", " ", "\n", ": "]),
                " " + self.prose(),
            )
        name = self.identifier(
            [*self.sample(DICTIONARY, self.randrange(2)), self.choice(keywords)]
        )
        separator, terminator = self.choice(2 * _ASSIGNMENTS + _PROSE_TEMPLATES)
        return f"{self.prose()} {name}{separator}", f"{terminator} {self.prose()}"

    def drawn(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def word(self, min_length: int = 2, max_length: int = 9) -> str:
        return self.drawn("aaeeeiioouubcdfghhklmnnprrsstttvwyz", min_length, max_length)

    def prose(self) -> str:
        words = [self.word() for _ in range(self.randrange(8))]
        if len(words) > 3 and self.random() < 0.2:
            words[-3] = self.choice(SECRET_KEYWORDS + BENIGN_KEYWORDS)
        return " ".join(words)

    def identifier(self, words: list[str]) -> str:
        camel_case = words[0] + "".join(map(str.title, words[1:]))
        return self.choice(
            [camel_case, "_".join(words), "_".join(words).upper(), "-".join(words)]
        )

    def service_key(self) -> str:
        prefix = self.choice(KEY_PREFIXES)
        if prefix.startswith("-"):
            pem_body = "\n".join(
                self.drawn(_BASE64, 64) for _ in range(self.randint(1, 12))
            )
            return f"{prefix} PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----"
        if prefix == "eyJ":
            header, claims, signature = (
                self.drawn(_ALPHANUMERIC, 20, 70) for _ in range(3)
            )
            return f"{prefix}{header}.{prefix}{claims}.{signature}"
        if prefix.isupper():
            return prefix + self.drawn(string.ascii_uppercase + "234567", 16)
        return prefix + self.drawn(_ALPHANUMERIC, 20, 48)

    def digest(self) -> str:
        return self.drawn(_HEX, self.choice([16, 32, 40, 64]))

    def random_string(self) -> str:
        token = self.drawn(self.choice([_HEX, _HEX, _ALPHANUMERIC, _BASE64]), 10, 48)
        return self.choice(
            [token, token, self.digest(), str(uuid.UUID(int=self.getrandbits(128)))]
        )

    def password(self) -> str:
        word_password = (
            self.word(4).title()
            + self.drawn(string.digits, 1, 4)
            + self.drawn("!#$", 0, 1)
        )
        return self.choice(
            [
                word_password,
                word_password.lower(),
                self.drawn(_ALPHANUMERIC + "!#%*", 8, 20),
            ]
        )

    def placeholder(self) -> str:
        words = [self.choice(_PLACEHOLDER_WORDS), self.choice(DICTIONARY)]
        name = self.identifier(words + ["here"] * self.randrange(2))
        masked = self.choice("x*0X") * self.randint(6, 32)
        plain_word = self.choice(DICTIONARY)
        return self.choice(
            [name, name, f"<{name}>", f"${{{name}}}", f"env.{name}", masked, plain_word]
        )

    def ordinary_value(self) -> str:
        words = self.sample(DICTIONARY, self.randint(3, 5))
        digits = string.digits
        return self.choice(
            [
                self.identifier(words) + self.drawn(digits, 0, 2),
                "/".join(words) + f"/v{self.randrange(9)}.html",
                f"//{self.word()}.example.org/{self.word()}/{self.drawn(digits, 1, 6)}",
                f"{self.word()}{self.drawn(digits, 1, 2)}.example.com",
                self.word(6, 24),
                self.word(6, 14).title() + self.word(4, 12).title(),
                self.word(14, 26).upper(),
                self.drawn(digits, 6, 20),
                self.choice(".-").join(self.drawn(digits, 2, 4) for _ in range(4)),
                str(uuid.UUID(int=self.getrandbits(128))),
            ]
        )
