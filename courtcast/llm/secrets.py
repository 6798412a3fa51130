"""Detect and redact credentials within the tasks that scan the documents.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regular expression runs only
where its keyword was found, anchored at that offset. Formats with a checksum are also validated.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from courtcast.llm import checksums
from courtcast.llm.arrays import to_list_array, merge_spans, to_struct_array
from courtcast.llm.text import TextBuffer, make_text_udf

PLACEHOLDER = "[REDACTED]"

# Keyword matching lowercases the text and maps every hexadecimal digit to "0", so a rule without
# a fixed prefix can use a run of zeros as its keyword.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Each ``valid`` match of the ASCII ``pattern`` starts with a keyword.

    A rule's matches are leftmost and non-overlapping, whether or not they pass validation.
    """

    name: str
    keywords: Sequence[str]
    pattern: str
    valid: Callable[[re.Match], bool] = bool


# Heuristic rules based only on pattern and length.
GENERIC_SECRET_RULES = (
    SecretRule(
        "assign",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ["AKIA"], r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretRule("hex", ["0" * 24], r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
)

# Published credential formats.
FORMATTED_SECRET_RULES = (
    SecretRule(
        "service_token",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        lambda match: checksums.has_valid_crc32_suffix(match[0]),
    ),
    SecretRule(
        "card",
        ["0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"],
        r"(?<!\d[.,])\b(?:(?:4\d|5[1-5]|6[05])\d\d([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{13})\b",
        lambda match: checksums.is_valid_luhn(match[0]),
    ),
    SecretRule(
        "wallet_key",
        ["xprv", "yprv", "zprv"],
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        lambda match: checksums.is_valid_base58check(match[0]),
    ),
    SecretRule(
        "age_key",
        ["AGE-SECRET-KEY-1"],
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        lambda match: checksums.is_valid_bech32(match[0]),
    ),
    SecretRule(
        "web_token",
        ["eyJ"],
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        lambda match: checksums.has_jwt_header(match[0]),
    ),
    SecretRule(
        "private_key",
        ["-----BEGIN "],
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]{32,}+-----END \1-----",
    ),
)

SECRET_RULES = GENERIC_SECRET_RULES + FORMATTED_SECRET_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: ``kind``, ``start`` and ``end`` in code points.

    Secrets are sorted by start offset, then by rule order. Matches of different rules may overlap.
    Null and empty texts have no secrets. Each row is scanned in full and independently, regardless
    of its id.
    """
    rule_names = pa.array([rule.name for rule in rules])

    def find_spans(column: pa.Array) -> pa.Array:
        texts = TextBuffer(column)
        start, rule_idx, end, row = _scan_for_secrets(texts, rules)
        spans = to_struct_array(
            kind=rule_names.take(rule_idx),
            start=texts.code_points(row, start),
            end=texts.code_points(row, end),
        )
        return to_list_array(row, spans, len(texts))

    secrets_udf = make_text_udf(
        find_spans, "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    return docs.select("doc_id", secrets_udf("text").alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlaps and preserving nulls."""

    def redact_batch(column: pa.Array) -> pa.Array:
        """Redact texts, returning null for those without secrets to avoid sending them back."""
        texts = TextBuffer(column)
        start, _, end, row = _scan_for_secrets(texts, rules)
        row, start, end = merge_spans(row, start, end)
        has_secrets = np.bincount(row, minlength=len(texts)) > 0
        return pc.if_else(
            has_secrets, texts.replaced(start, end, placeholder.encode()), None
        )

    redacted_text = make_text_udf(redact_batch, "BINARY")("text").cast("string")
    return docs.withColumn("text", coalesce(redacted_text, "text"))


def _scan_for_secrets(texts: TextBuffer, rules: Sequence[SecretRule]) -> np.ndarray:
    """Return the start, rule index, end and row of each secret in ``texts.data``, in that order."""
    patterns = [re.compile(rule.pattern.encode()) for rule in rules]
    data = texts.data.tobytes()
    matches, last_match_end = [], [0] * len(rules)
    for last_idx, (length, rule_indices) in _build_keyword_automaton(rules).iter(
        _folded(data)
    ):
        start = last_idx + 1 - length
        for rule_idx in rule_indices:
            if start < last_match_end[rule_idx]:
                continue
            row = texts.bounds.searchsorted(start, side="right") - 1
            if match := patterns[rule_idx].match(
                data, start, texts.bounds[row + 1] - 1
            ):
                last_match_end[rule_idx] = match.end()
                if rules[rule_idx].valid(match):
                    matches.append((start, rule_idx, match.end(), row))
    return np.array(sorted(matches), np.int64).reshape(-1, 4).T


def _build_keyword_automaton(rules: Sequence[SecretRule]) -> ahocorasick.Automaton:
    rule_indices = defaultdict(set)
    for rule_idx, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_indices[_folded(keyword.encode())].add(rule_idx)
    automaton = ahocorasick.Automaton()
    for keyword in rule_indices:
        automaton.add_word(keyword, (len(keyword), rule_indices[keyword]))
    automaton.make_automaton()
    return automaton


def _folded(data: bytes) -> str:
    return data.translate(_NORMALIZATION_TABLE).decode("latin-1")
