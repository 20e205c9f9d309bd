"""Synthetic training data for secret detection, for teams that have no labelled findings yet.

Random strings in credential formats and benign hard negatives are injected into passages from the corpus. All values
are synthetic and none are real credentials.
"""

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.frames import bounded_sample, clean_text
from clickloom.llm.secret_candidates import find_candidates
from clickloom.runtime import create_small_df

FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"
PASSAGE_CHARS = 240
# Fraction of examples generated without a surrounding passage.
NO_CONTEXT_FRACTION = 0.1
_BASE62 = string.ascii_letters + string.digits

# Typical contexts for credentials and benign identifiers; {} is replaced with the value.
SECRET_TEMPLATES = (
    'token = "{}"',
    'TOKEN = "{}"',
    "API_KEY={}",
    '"password": "{}"',
    "client_secret: {}",
    "auth = '{}'",
    "private_key={}",
    "pwd={};",
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com",
)
BENIGN_TEMPLATES = (
    "commit {}",
    "sha256: {}",
    "checksum {}",
    "request id {}",
    "order number {}",
    'ETag: "{}"',
)
PLACEHOLDERS = (
    "changeme",
    "your_api_key_here",
    "xxxxxxxxxxxx",
    "${DB_PASSWORD}",
    "<your-token>",
    "os.environ.get",
)
# Publicly documented access token prefixes.
TOKEN_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza", "hf_", "eyJ")


def generate_synthetic_findings(
    docs: DataFrame, count: int = 3000, seed: int = 42, text_col: str = "text"
) -> DataFrame:
    """Generate about ``count`` labelled findings in passages from a hash-based sample of up to ``count`` documents."""
    excerpt_expr = f"substr(text, 1 + pmod(hash(text), greatest(length(text) - {PASSAGE_CHARS}, 1)), {PASSAGE_CHARS})"
    excerpts = docs.select(clean_text(text_col).alias("text")).selectExpr(
        f"{excerpt_expr} AS text"
    )
    passages = [
        row.text.split(" ") for row in bounded_sample(excerpts, count, seed).collect()
    ] or [[]]
    words = [
        word
        for passage in passages
        for word in passage
        if word.isascii() and word.isalpha()
    ] or ["example"]

    rng = random.Random(seed)
    texts = []
    injected_spans = []
    for index in range(count):
        is_secret = index % 2 == 0
        template, value = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng, words)
        )
        passage = (
            passages[index % len(passages)]
            if rng.random() > NO_CONTEXT_FRACTION
            else []
        )
        insert_at, (prefix, suffix) = rng.randint(0, len(passage)), template.split("{}")
        before = " ".join([*passage[:insert_at], prefix])
        texts.append(before + value + " ".join([suffix, *passage[insert_at:]]))
        injected_spans.append((len(before), len(before) + len(value), is_secret))
    findings = {
        (text[:start], text[start:end], text[end:], injected_spans[index][2]): None
        for index, text, candidates in find_candidates(pa.array(texts))
        for start, _, end, _ in candidates
        if start < injected_spans[index][1] and injected_spans[index][0] < end
    }
    columns = ("before", "candidate", "after", "is_secret")
    return create_small_df(
        docs.sparkSession,
        (dict(zip(columns, finding)) for finding in findings),
        FINDINGS_SCHEMA,
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_hex(rng: random.Random) -> str:
    return rng.choice([str.lower, str.lower, str.upper])(
        _random_string(rng, "0123456789abcdef", 32, 64)
    )


def _generate_secret(rng: random.Random) -> tuple[str, str]:
    standalone_secrets = [
        rng.choice(TOKEN_PREFIXES) + _random_string(rng, _BASE62, 24, 48),
        "AKIA" + _random_string(rng, string.ascii_uppercase + string.digits, 16, 16),
        _random_string(rng, _BASE62 + "+/", 32, 64),
    ]
    if rng.random() < 0.3:
        return "{}", rng.choice(standalone_secrets)
    contextual_secrets = [
        _random_hex(rng),
        _random_hex(rng),
        _random_string(rng, _BASE62, 8, 24),
    ]
    return rng.choice(SECRET_TEMPLATES), rng.choice(
        standalone_secrets + contextual_secrets
    )


def _generate_hard_negative(
    rng: random.Random, words: Sequence[str]
) -> tuple[str, str]:
    parts = []
    while sum(map(len, parts)) < 20:
        parts.append(rng.choice(words).lower())
    unique_id = str(uuid.UUID(int=rng.getrandbits(128)))
    digits = _random_string(rng, string.digits, 20, 30)
    repeated_chars = (_random_string(rng, _BASE62 + "-_" * 5, 1, 2) * 60)[
        : rng.randint(20, 60)
    ]
    apply_case = rng.choice([str.lower, str.lower, str.capitalize, str.upper])
    return rng.choice(
        [
            (
                rng.choice(BENIGN_TEMPLATES),
                rng.choice([_random_hex(rng), unique_id, digits]),
            ),
            (rng.choice(SECRET_TEMPLATES), rng.choice(PLACEHOLDERS)),
            (
                rng.choice(["{}", "sort_key = {}"]),
                apply_case(rng.choice("_-/").join(parts)),
            ),
            ("{}", rng.choice(["".join(map(str.capitalize, parts)), unique_id])),
            ("{}", repeated_chars),
            (
                "{}" + rng.choice(["", rng.choice(string.punctuation)]),
                apply_case("".join(parts)),
            ),
        ]
    )
