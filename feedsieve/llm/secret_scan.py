"""Detect credentials in text using known patterns and Shannon entropy.

Every long run of token characters is a candidate. For each character class, a window slides over
the candidate's substrings in that class, and a substring is reported if the entropy of any window
reaches the class's threshold. An allow-list suppresses entropy findings, but never matches of the
known patterns. The scan is a projection and requires no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    concat_ws,
    greatest,
    lit,
    struct,
    substr,
    when,
)

from feedsieve.llm.rows import sanitize_text


class SecretPattern(NamedTuple):
    """A known credential format. The pattern's last capture group is the secret itself."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A token alphabet with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
#: Narrowest alphabet first. About 95% of random windows over an alphabet reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 20, 3.0),
    CharacterClass("entropy_base36", "0-9a-z", 20, 3.6),
    CharacterClass("entropy_base32", "0-9A-Z", 20, 3.5),
    CharacterClass("entropy_base64", "0-9a-zA-Z+/_-", 24, 4.0),
)
#: Candidates containing a match for any of these patterns are ignored regardless of entropy.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|x{8}",  # documentation placeholders
    r"(?i)abcdefgh|01234567|12345678",  # sequential characters
    r"^(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+(?![a-z0-9])|[+/_-](?:[0-9]++|v[0-9])?)++$",  # names, paths
    r"^[A-Z_-]+$",  # uppercase words
)

_CANDIDATE_PATTERN = r"[0-9a-zA-Z+/_-]{%d,}"
_SPANS_DDL = "array<struct<kind string, start int, end int>>"


def scan_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end``, in code points.

    Findings are sorted by start, with ties broken by the order of ``SECRET_PATTERNS`` and
    ``classes``. Matches of a single pattern are leftmost and non-overlapping. A high-entropy
    substring is omitted if it lies within a finding of an earlier kind. Null and empty texts have
    no findings. Each row is scanned independently and in full, so duplicate rows and nulls in
    other columns are allowed.
    """
    scanner = _Scanner(allow_list, classes)

    @arrow_udf(_SPANS_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        return scanner.scan(texts)

    return docs.withColumn("secrets", scan(sanitize_text()))


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping findings in the text with a single mask."""

    def mask_span(acc: Column, span: Column) -> Column:
        offset = acc["done"]
        segment = concat(substr(text, offset + 1, span["start"] - offset), lit(mask))
        redacted = concat_ws("", acc["written"], when(span["start"] >= offset, segment))
        return struct(
            redacted.alias("written"), greatest(offset, span["end"]).alias("done")
        )

    return aggregate(
        secrets,
        struct(lit("").alias("written"), lit(0).alias("done")),
        mask_span,
        lambda acc: concat(acc["written"], substr(text, acc["done"] + 1)),
    )


def iter_window_entropies(token: bytes, window: int) -> Iterator[float]:
    """Yield each sliding window's entropy in bits per character, updating counts incrementally."""
    deltas = [
        0.0,
        *((n + 1) * math.log2(n + 1) - n * math.log2(n) for n in range(1, window)),
    ]
    counts, weighted_log_sum = [0] * 256, 0.0
    for position, incoming_byte in enumerate(token):
        if position >= window:
            outgoing_byte = token[position - window]
            counts[outgoing_byte] -= 1
            weighted_log_sum -= deltas[counts[outgoing_byte]]
        weighted_log_sum += deltas[counts[incoming_byte]]
        counts[incoming_byte] += 1
        if position >= window - 1:
            yield math.log2(window) - weighted_log_sum / window


class _Scanner:
    def __init__(self, allow_list: Sequence[str], classes: Sequence[CharacterClass]):
        self._shapes = [
            (rule, re.compile(rule.pattern, re.ASCII)) for rule in SECRET_PATTERNS
        ]
        self._classes = [
            (cc, re.compile(f"[{cc.alphabet}]{{{cc.window},}}")) for cc in classes
        ]
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        min_length = min([20, *(cc.window for cc in classes)])
        self._candidate = re.compile(_CANDIDATE_PATTERN % min_length)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's findings, prefiltering in Arrow since few texts can have any."""
        findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        prefilter = f"(?:{SECRET_PATTERNS[0].pattern})|{self._candidate.pattern}"
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            findings[row] = sorted(
                self._finds(texts[row].as_py()), key=lambda finding: finding[1]
            )
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(findings, pa.list_(span_type))

    def _finds(self, text: str) -> Iterator[tuple[str, int, int]]:
        reported = bytearray(len(text))

        def record_finding(kind: str, start: int, end: int) -> tuple[str, int, int]:
            reported[start:end] = b"\1" * (end - start)
            return kind, start, end

        for rule, pattern in self._shapes:
            for match in pattern.finditer(text):
                if len(match[pattern.groups]) >= rule.min_length:
                    yield record_finding(rule.kind, *match.span())
        for candidate in self._candidate.finditer(text):
            if any(pattern.search(candidate[0]) for pattern in self._allowed):
                continue
            for char_class, pattern in self._classes:
                for token in pattern.finditer(text, *candidate.span()):
                    if reported.find(0, *token.span()) >= 0 and _is_random(
                        token[0], char_class
                    ):
                        yield record_finding(char_class.kind, *token.span())


def _is_random(token: str, char_class: CharacterClass) -> bool:
    """Check for high entropy and mixed character types, which rules out words and numbers."""
    tail = token[1:]
    n_char_types = sum(
        any(map(check, tail)) for check in (str.isdigit, str.islower, str.isupper)
    )
    entropies = iter_window_entropies(token.encode(), char_class.window)
    return n_char_types > 1 and any(
        entropy >= char_class.min_entropy for entropy in entropies
    )
