"""Synthetic labelled findings to bootstrap secret detection when no reviewed findings are available.

Examples follow the formats of secrets and common false positives. All values are randomly generated, and none is
a real credential.
"""

import base64
import json
import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cardscope.llm import secret_vocabulary as vocabulary
from cardscope.llm.columns import literal_table

FINDINGS_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)

_HEX = string.digits + "abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_ASSIGNMENTS = ("=", ": ", ' = "', '="', "': '", " = ")
_QUOTED_ASSIGNMENTS = tuple(
    separator for separator in _ASSIGNMENTS if separator[-1] in "'\""
)


class _FindingGenerator:
    """Generates random values, surrounding context and file paths for synthetic findings."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def _noise(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _any_case(self, text: str) -> str:
        return self._pick([text, text, text.upper(), text.capitalize()])

    def _foreign_word(self, min_syllables: int, max_syllables: int) -> str:
        syllables = range(self._random.randint(min_syllables, max_syllables))
        return "".join(
            self._noise("bcdfghklmnprstvz", 1, 2) + self._pick("aeiou")
            for _ in syllables
        )

    def _prose(self) -> str:
        return " ".join(
            self._pick([self._pick(vocabulary.COMMON_WORDS), self._foreign_word(1, 3)])
            for _ in range(4)
        )

    def _identifier(self, *words: str) -> str:
        parts = [
            *words,
            *self._random.sample(
                vocabulary.COMMON_WORDS, self._random.randint(3, 4) - len(words)
            ),
        ]
        self._random.shuffle(parts)
        return self._pick(
            [
                self._any_case(self._pick("_-.").join(parts)),
                "".join(map(str.capitalize, parts)),
            ]
        )

    def _assigned(
        self, names: tuple[str, ...], separators: tuple[str, ...] = _ASSIGNMENTS
    ) -> str:
        name = self._pick(["", f"{self._pick(vocabulary.COMMON_WORDS)}_"]) + self._pick(
            names
        )
        return self._any_case(name) + self._pick(separators)

    def _login(self) -> str:
        return (
            f"{self._pick(['postgres', 'https', 'amqp'])}://{self._foreign_word(2, 3)}:"
        )

    def _token(self) -> str:
        alphabet = self._pick(
            [_HEX, _HEX, _HEX.upper(), _BASE32, _BASE62, _BASE62 + "+/"]
        )
        return self._noise(alphabet, 14, self._pick([24, 24, 64, 64, 200]))

    def _password(self) -> str:
        return self._noise(_BASE62 + self._pick(["!#%*", "!#%*&@$^"]), 6, 24)

    def _chosen_password(self) -> str:
        word = self._pick(
            [self._foreign_word(1, 3), self._pick(vocabulary.COMMON_WORDS)]
        )
        return (
            self._any_case(word)
            + self._noise(string.digits, 1, 4)
            + self._pick(["", "", "!"])
        )

    def _passphrase(self) -> str:
        return self._pick(
            [
                self._prose(),
                " ".join(
                    self._foreign_word(2, 4) for _ in range(self._pick([1, 3, 4, 6]))
                ),
            ]
        )

    def _web_token(self) -> str:
        header_and_payload = {"alg": self._pick(["HS256", "RS256"]), "typ": "JWT"}, {
            "sub": self._token(),
            "name": self._prose(),
        }
        segments = [
            base64.urlsafe_b64encode(json.dumps(part).encode()).decode().rstrip("=")
            for part in header_and_payload
        ]
        return ".".join([*segments, self._noise(_BASE62 + "-_", 20, 86)])

    def _reference(self) -> str:
        first, second = self._random.sample(
            vocabulary.COMMON_WORDS + vocabulary.SECRET_NAMES, 2
        )
        env_var = f"{first}_{second}".upper()
        snippets = [
            f"${env_var}",
            f"${{{env_var}",
            f"<{first}",
            f"{first}.{second}",
            f"{first}_{second}(",
            f"{first}[",
        ]
        return self._pick(
            [*snippets, f"/{first}/{second}.{self._foreign_word(1, 1)}", "{{"]
        )

    def _address(self) -> str:
        parts = [
            self._pick([self._foreign_word(1, 3), self._pick(vocabulary.COMMON_WORDS)])
            for _ in range(4)
        ]
        parts[self._random.randrange(4)] += self._noise(string.digits, 1, 6)
        return self._pick(
            ["//{}.{}.{}/{}", "{}.{}.{}.{}", "{}/{}/{}.{}", "{}-{}-{}.{}"]
        ).format(*parts)

    def _issued_key(self) -> str:
        prefix = self._pick([*vocabulary.SERVICE_PREFIXES, "-----BEGIN", "-----BEGIN"])
        if prefix.startswith("-"):
            return f"{prefix} PRIVATE KEY-----\n{self._noise(_BASE62 + '+/', 60, 400)}\n-----END PRIVATE KEY-----"
        return prefix + (
            self._noise(_BASE32, 16, 16)
            if prefix.isupper()
            else self._noise(_BASE62, 20, 40)
        )

    def _secrets(self) -> Iterator[tuple[str, str]]:
        yield self._assigned(vocabulary.SECRET_NAMES), self._token()
        yield self._assigned(vocabulary.SECRET_NAMES), self._token()
        yield self._assigned(vocabulary.SECRET_NAMES), self._password()
        yield f"{self._any_case(self._pick(vocabulary.SECRET_NAMES))} ", self._token()
        yield self._pick(
            ["", self._assigned(vocabulary.COMMON_WORDS)]
        ), self._issued_key()
        yield "", self._pick(["AKIA", "ASIA"]) + self._noise(
            self._pick([_BASE32, string.ascii_uppercase]), 16, 16
        )
        yield self._login(), self._pick([self._password(), self._chosen_password()])
        yield self._login(), self._token()
        yield self._assigned(
            vocabulary.PASSWORD_NAMES, (*_ASSIGNMENTS, " ")
        ), self._password()
        yield self._assigned(vocabulary.PASSWORD_NAMES), self._chosen_password()
        yield self._assigned(
            vocabulary.PASSWORD_NAMES, _QUOTED_ASSIGNMENTS
        ), self._passphrase()
        yield self._pick(
            ["", "Bearer ", self._assigned(vocabulary.SECRET_NAMES)]
        ), self._web_token()

    def _false_alarms(self) -> Iterator[tuple[str, str]]:
        neutral_context = self._pick(["", self._assigned(vocabulary.COMMON_WORDS)])
        secret_context = self._pick(
            [self._assigned(vocabulary.SECRET_NAMES)] * 3 + [self._login()]
        )
        masked_value = self._pick("xX*0") * self._random.randint(8, 32)
        yield secret_context, self._identifier(
            self._pick(vocabulary.PLACEHOLDER_WORDS),
            self._pick(vocabulary.SECRET_NAMES),
        )
        yield secret_context, self._pick(
            [self._identifier(), masked_value, self._pick(vocabulary.COMMON_WORDS)]
        )
        yield secret_context, self._reference()
        yield self._assigned(vocabulary.SECRET_NAMES, (": ",)), self._any_case(
            self._foreign_word(1, 4)
        )
        yield self._assigned(
            vocabulary.SECRET_NAMES, (*_ASSIGNMENTS, " ", " ")
        ), self._noise(string.digits, 1, 4)
        placeholder = f"{self._prose()} {self._pick(vocabulary.PLACEHOLDER_WORDS)} {self._pick(vocabulary.SECRET_NAMES)}"
        yield self._assigned(vocabulary.SECRET_NAMES, _QUOTED_ASSIGNMENTS), placeholder
        yield self._assigned(("key", "token"), _QUOTED_ASSIGNMENTS), self._passphrase()
        yield neutral_context, self._address()
        yield self._pick(["", secret_context]), self._pick(
            vocabulary.KEY_PREFIXES
        ) + self._pick([masked_value, "0000EXAMPLE0"])
        yield self._pick(
            ["", secret_context]
        ), f"AKIA{self._noise(_BASE32, 9, 9)}EXAMPLE"
        yield self._pick(
            [self._assigned(vocabulary.PUBLIC_NAMES), self._assigned(("public_key",))]
        ), self._token()
        yield self._pick(
            [neutral_context, f"{self._pick(vocabulary.PUBLIC_NAMES)} "]
        ), self._token()
        yield neutral_context, self._identifier() + self._noise(string.digits, 0, 4)
        yield neutral_context, self._pick(
            [
                self._any_case(self._foreign_word(4, 10)),
                self._noise(string.digits + "-", 8, 24),
            ]
        )

    def findings(self) -> Iterator[tuple]:
        """Yield one finding of each type. Secrets skew towards config paths, false positives towards tests and docs."""
        config_paths = vocabulary.CONFIG_PATHS
        low_risk_paths = vocabulary.LOW_RISK_PATHS
        for generate, typical_paths, is_secret in (self._secrets, config_paths, True), (
            self._false_alarms,
            low_risk_paths,
            False,
        ):
            for left_context, value in generate():
                directory = self._pick(
                    self._pick([typical_paths, config_paths + low_risk_paths])
                )
                path = self._pick(
                    [
                        None,
                        self._foreign_word(2, 3),
                        f"{directory}/{self._foreign_word(2, 3)}",
                    ]
                )
                yield f"{self._prose()} {left_context}", value, f" {self._prose()}", path, is_secret


def generate_synthetic_findings(
    spark: SparkSession, samples_per_type: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``samples_per_type`` findings for each secret and false positive type, using ``FINDINGS_SCHEMA``."""
    generator = _FindingGenerator(seed)
    return literal_table(
        spark,
        [finding for _ in range(samples_per_type) for finding in generator.findings()],
        FINDINGS_SCHEMA,
    )
