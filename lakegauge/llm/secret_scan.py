"""Find and redact credentials: keyword prefilter, anchored patterns, then embedded checksums.

An Aho-Corasick automaton finds the keywords of all rules in one scan. Secrets without a keyword
are detected by their shape, such as a run of hexadecimal digits, which a second automaton matches
against the text's character classes. A rule's pattern is tried only at prefilter hits, and a match
is reported only if it passes the rule's check. No shuffle is required.
"""

from __future__ import annotations

import heapq
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import add_text_features, configure_arrow_batch_size

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Maps text to its shape: "h" for a lowercase hex digit, "-" for a space or dash, "." otherwise.
CHAR_CLASS_TABLE = bytes(
    ord("h" if chr(byte) in "0123456789abcdef" else "-" if chr(byte) in " -" else ".")
    for byte in range(256)
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    ``pattern`` must match at the start of one of the case-insensitive ASCII ``keywords`` or one
    of the ``shapes``. Capture group ``group`` holds the secret value and must end the match. A
    match is reported only if ``check`` accepts that value.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    shapes: tuple[str, ...] = ()
    group: int = 0
    check: Callable[[str], bool] = bool


def ends_in_crc32(token: str) -> bool:
    """Return whether the last 6 characters are the base62 CRC-32 of the preceding 30."""
    checksum = sum(
        BASE62.index(digit) * 62**exponent
        for exponent, digit in enumerate(token[:-7:-1])
    )
    return checksum == zlib.crc32(token[-36:-6].encode())


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(digit, 36)) for digit in compact[4:] + compact[:4])) % 97
        == 1
    )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        keywords=("password", "passwd", "secret", "token", "api_key", "apikey"),
        group=2,
        check=lambda value: len(value) >= 8,
    ),
    SecretRule(
        "access", r"AKIA[A-Z0-9]+", keywords=("akia",), check=lambda key: len(key) >= 16
    ),
    SecretRule("hex", r"[0-9a-f]+", shapes=("h" * 32,)),
)

RULES = (
    *BASE_RULES,
    SecretRule(
        "checked_token",
        r"(?<![A-Za-z0-9])(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        check=ends_in_crc32,
    ),
    SecretRule(
        "card",
        r"\b(?<!\d[.-])(?:4\d|5[1-5]|2[2-7]|35|6[025])\d\d([ -]?)\d{4}\1\d{4}\1\d{4}\b",
        shapes=("h" * 16, "hhhh-hhhh-hhhh-hhhh"),
        check=passes_luhn,
    ),
    SecretRule(
        "iban",
        r"\b(?i:iban):? *([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b",
        keywords=("iban",),
        group=1,
        check=passes_mod_97,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END \1?PRIVATE KEY-----",
        keywords=("-----begin ",),
    ),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` array with each match's ``kind``, ``start``, ``end`` and ``value_start``.

    Positions are zero-based code point offsets into ``text``, with an exclusive end. Spans are
    sorted by start, then by rule order. Matches of one kind are leftmost and non-overlapping, and
    a match that fails its check still consumes its characters. Null and empty texts have no
    matches; duplicate rows are preserved.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        scanner = _Scanner(rules)
        return {"secrets": [scanner.scan(text) for text in texts.to_pylist()]}

    secret_fields = "kind: string, start: int, end: int, value_start: int"
    return add_text_features(
        docs, scan_batch, f"secrets array<struct<{secret_fields}>>"
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each secret value in ``text`` with ``mask``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(rules)
        return pa.array(
            [scanner.redacted(text.as_py() or "", mask) for text in texts], pa.string()
        )

    configure_arrow_batch_size(docs.sparkSession)
    redacted_text = F.arrow_udf(redact, "string")(F.make_valid_utf8("text"))
    return docs.withColumn("text", F.coalesce(redacted_text, "text"))


def format_spans(secrets: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = _Prefilter([rule.keywords for rule in rules])
        self._shapes = _Prefilter([rule.shapes for rule in rules])

    def scan(self, text: str) -> list[tuple[str, int, int, int]]:
        findings, match_ends = [], [0] * len(self._rules)
        for start, rule_index in self._hits(text):
            if start >= match_ends[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                rule, match_ends[rule_index] = self._rules[rule_index], match.end()
                if rule.check(match[rule.group]):
                    findings.append((rule.kind, *match.span(), match.start(rule.group)))
        return findings

    def redacted(self, text: str, mask: str) -> str | None:
        """Return the masked text, or None if it has no secrets, to avoid resending it to the JVM."""
        segments, position = [], 0
        for start, end in sorted((start, end) for _, _, end, start in self.scan(text)):
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return mask.join([*segments, text[position:]]) if segments else None

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        ascii_bytes = text.encode("ascii", "replace")
        keyword_hits = self._keywords.hits(ascii_bytes.lower().decode())
        return heapq.merge(
            keyword_hits,
            self._shapes.hits(ascii_bytes.translate(CHAR_CLASS_TABLE).decode()),
        )


class _Prefilter:
    def __init__(self, keywords_by_rule: Sequence[Sequence[str]]) -> None:
        self._automaton = ahocorasick.Automaton()
        self._longest = 0
        for rule_index, keywords in enumerate(keywords_by_rule):
            for keyword in map(str.lower, keywords):
                self._automaton.add_word(
                    keyword,
                    [*self._automaton.get(keyword, []), (len(keyword), rule_index)],
                )
                self._longest = max(self._longest, len(keyword))
        self._automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(start, rule_index)`` for each keyword match, sorted by start offset."""
        pending: list[tuple[int, int]] = []
        for end_index, matches in self._automaton.iter(text) if self._longest else ():
            for length, rule_index in matches:
                heapq.heappush(pending, (end_index + 1 - length, rule_index))
            while pending[0][0] <= end_index - self._longest:
                yield heapq.heappop(pending)
        yield from sorted(pending)
