"""Generate weakly supervised training examples for the secret tagger when no labelled data is available.

Full documents sampled from the corpus provide ordinary text, and regex patterns label the secrets they detect.
To help the tagger generalize beyond those patterns, random credentials and hard negatives are injected between
words. All injected values are synthetic.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.llm import ragged
from cellmill.llm.kernels import Columns, map_text_chunks
from cellmill.llm.secret_patterns import Match, match_patterns
from cellmill.operators.joins import get_shuffle_partition_count

_WORDS_PER_VALUE = 12
_ALPHANUMERIC = string.ascii_letters + string.digits
_PASSWORD_SYMBOLS = "!#$%&*?^~.+=@"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

# Variable names for secret and non-secret values, assignment templates, and vendor API key prefixes.
_PASSWORD_NAMES = ("password", "passphrase", "passwd", "pwd", "pass", "secret")
_SECRET_NAMES = (
    *_PASSWORD_NAMES,
    "client_secret",
    "token",
    "auth",
    "api_key",
    "credential",
)
_NON_SECRET_NAMES = (
    "name",
    "version",
    "path",
    "url",
    "class",
    "date",
    "contact",
    "id",
    "phone",
    "host",
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = {}",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
    "{} is {}",
    "{} = '{}';",
)
_API_KEY_TEMPLATES = ("Authorization: Bearer {1}", *["{1}"] * 6)
_API_KEY_PREFIXES = ("ghp_", "sk-", "sk_live_", "xoxb-", "AIza", "glpat-")
# Opening and closing delimiters around a value, where {0} is a random word.
_WRAPPER_TEMPLATES = (
    ("(", ")"),
    ("{0}(", ");"),
    ('"', '"'),
    ("['", "']"),
    ("<{0}>", "</{0}>"),
    ("", "."),
    ("", ","),
)
# URL schemes that can embed credentials, and media types for data URIs.
_URL_SCHEMES = ("https", "postgres", "mysql", "mongodb", "redis", "ftp")
_MEDIA_TYPES = ("image/png", "image/jpeg", "image/gif", "font/woff2", "application/pdf")


def build_weak_examples(docs: DataFrame, max_examples: int = 400) -> DataFrame:
    """Build up to ``max_examples`` examples (``text`` and secret ``spans``) from full documents sampled by hash."""
    hashed_docs = (
        docs.select(F.col("text").cast("string"))
        .filter("text != ''")
        .withColumn("lot", F.xxhash64("text"))
    )
    sample_rate = max_examples / max(
        hashed_docs.agg(F.approx_count_distinct("lot")).first()[0], 1
    )
    candidates = hashed_docs.filter(
        F.col("lot") / 2.0**64 + 0.5 <= 2 * sample_rate
    ).distinct()
    # Oversample a small corpus so that the tagger always sees enough credentials.
    replica_index = F.explode(F.sequence(F.lit(0), F.lit(int(sample_rate))))
    seeded = candidates.withColumn("draw", replica_index).select(
        F.xxhash64("lot", "draw").alias("seed"), "text"
    )
    sampled = (
        seeded.orderBy("seed")
        .limit(max_examples)
        .repartition(get_shuffle_partition_count(docs.sparkSession), "seed")
    )
    return map_text_chunks(
        sampled, _label, "text string, spans array<struct<start: bigint, stop: bigint>>"
    )


def _label(chunk: pa.RecordBatch) -> Iterator[Columns]:
    matches = match_patterns(chunk["text"])
    rows = enumerate(zip(chunk["seed"].to_pylist(), chunk["text"].to_pylist()))
    texts, spans = zip(
        *(
            _inject_values(text, matches.get(row, []), random.Random(seed))
            for row, (seed, text) in rows
        )
    )
    yield {"text": list(texts), "spans": pa.array(spans, _SPANS_TYPE)}


def _inject_values(
    text: str, matches: list[Match], rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert synthetic values between words, never inside a match. Returns the new text and all its secret spans."""
    starts, stops, value_starts = (
        np.array([match[1:] for match in matches], np.int64).reshape(-1, 3).T
    )
    is_within_match = ragged.coverage_mask(starts + 1, stops, len(text) + 1)
    positions = [
        0,
        *(
            space.end()
            for space in re.finditer(r"\s", text)
            if rng.random() * _WORDS_PER_VALUE < 1
        ),
    ]
    positions = [position for position in positions if not is_within_match[position]]

    words = re.findall(r"[^\W\d_]{1,12}", text) or ["word"]
    values = [_generate_value(rng, words) for _ in positions]
    insertions = ["".join(value) + rng.choice(" \n") for value in values]
    shifts = ragged.lengths_to_bounds([len(insertion) for insertion in insertions])

    match_shifts = shifts[np.searchsorted(positions, starts, "right")]
    spans = list(
        zip((value_starts + match_shifts).tolist(), (stops + match_shifts).tolist())
    )
    for position, shift, (prefix, secret, _) in zip(positions, shifts.tolist(), values):
        if secret:
            spans.append(
                (
                    position + shift + len(prefix),
                    position + shift + len(prefix) + len(secret),
                )
            )
    segments = (
        text[start:stop] for start, stop in zip(positions, [*positions[1:], len(text)])
    )
    return "".join(
        insertion + segment for insertion, segment in zip(insertions, segments)
    ), sorted(spans)


def _generate_value(rng: random.Random, words: list[str]) -> tuple[str, str, str]:
    """Generate a random ``(prefix, secret, suffix)`` tuple. ``secret`` is empty for a negative example."""
    prefix, secret, suffix = rng.choice(
        [_generate_positive_example, _generate_negative_example]
    )(rng, words)
    (opening, closing), word = (
        rng.choice(_WRAPPER_TEMPLATES) if rng.random() < 0.3 else ("", "")
    ), rng.choice(words)
    return opening.format(word) + prefix, secret, suffix + closing.format(word)


def _generate_positive_example(
    rng: random.Random, words: list[str]
) -> tuple[str, str, str]:
    user, host, path = rng.choices(words, k=3)
    url_template = f"{rng.choice([*_URL_SCHEMES, path])}://{user}:{{1}}@{host}{rng.choice(['.example.org', ':5432', ''])}/{path}"
    if rng.random() < 0.5:
        templates = (*_ASSIGNMENT_TEMPLATES, *_API_KEY_TEMPLATES, url_template)
        names = _SECRET_NAMES
        secret = _key(rng)
    else:
        templates = (*_ASSIGNMENT_TEMPLATES, url_template, url_template, url_template)
        names = _PASSWORD_NAMES
        secret = _random_password(rng, rng.choice(words))
    prefix, suffix = (
        rng.choice(templates)
        .format(_random_qualified_name(rng, rng.choice(names), user), "\0")
        .split("\0")
    )
    return (
        prefix,
        secret.replace("@", "!") if suffix.startswith("@") else secret,
        suffix,
    )


def _generate_negative_example(
    rng: random.Random, words: list[str]
) -> tuple[str, str, str]:
    template = rng.choice([rng.choice(_ASSIGNMENT_TEMPLATES), "{1}"])
    name = rng.choice([*_NON_SECRET_NAMES, *rng.choices(words, k=5)])
    return (
        template.format(
            _random_qualified_name(rng, name, rng.choice(words)),
            _random_non_secret_value(rng, words),
        ),
        "",
        "",
    )


def _random_qualified_name(rng: random.Random, name: str, qualifier: str) -> str:
    return rng.choice(
        [name, name, f"{qualifier}_{name}".upper(), f"{qualifier}-{name}"]
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _key(rng: random.Random) -> str:
    return rng.choice(
        [
            _random_string(rng, _ALPHANUMERIC, 16, 48),
            _random_string(rng, string.ascii_uppercase + string.digits, 20, 32),
            _random_string(rng, string.ascii_lowercase + string.digits, 20, 40),
            _random_string(
                rng, rng.choice(["0123456789abcdef", "0123456789ABCDEF"]), 32, 64
            ),
            _random_string(rng, _ALPHANUMERIC + "+/", 22, 86)
            + rng.choice(["", "=", "=="]),
            rng.choice(_API_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
            "eyJ"
            + ".".join(
                _random_string(rng, _ALPHANUMERIC + "-_", 20, 60) for _ in range(3)
            ),
        ]
    )


def _random_password(rng: random.Random, word: str) -> str:
    parts = [
        word.title(),
        _random_string(rng, string.digits, 1, 4),
        _random_string(rng, _PASSWORD_SYMBOLS, 1, 2),
        word[::-1][:4],
    ]
    return rng.choice(
        [
            _random_string(rng, _ALPHANUMERIC + _PASSWORD_SYMBOLS, 8, 24),
            "".join(rng.sample(parts, len(parts))),
        ]
    )


def _random_non_secret_value(rng: random.Random, words: list[str]) -> str:
    first, second, third = rng.choices(words, k=3)
    numbers = [rng.randrange(256) for _ in range(4)]
    date = f"{1900 + numbers[0]}-{numbers[1] % 12 + 1:02}-{numbers[2] % 28 + 1:02}"
    base64_data = _random_string(rng, _ALPHANUMERIC + "+/", 40, 200) + rng.choice(
        ["", "=", "=="]
    )
    return rng.choice(
        [
            first + second.title() + third.title(),
            f"{first}_{second}_{third}".upper(),
            f"/{first}/{second}/{third}{numbers[0]}.txt",
            f"https://{first}.example.org/{second}-{third}?page={numbers[0]}",
            f"{rng.choice(_URL_SCHEMES)}://{first}:{numbers[0] * 40}/{second}",
            f"{first}.{second}{numbers[0]}@example.org",
            f"{first}.{second}({third.title()}[{numbers[0]}]);",
            ".".join(map(str, numbers)),
            date
            + rng.choice(
                [
                    "",
                    f"T{numbers[3] % 24:02}:{numbers[0] % 60:02}:{numbers[1] % 60:02}Z",
                ]
            ),
            str(uuid.UUID(int=rng.getrandbits(128))),
            f"data:{rng.choice(_MEDIA_TYPES)};base64,{base64_data}",
            f"{rng.choice(_SECRET_NAMES)} {rng.choice(['is ', '', '= '])}{first}",
            f'{rng.choice(_SECRET_NAMES)} = {first}.{second}["{third.upper()}"]',
        ]
    )
