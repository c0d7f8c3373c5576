"""Credential detection in text, to keep secrets out of model training data.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex runs only at its
keyword hits, anchored at the keyword, and its checksum is validated last. Adding rules therefore
has little effect on scan time.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from jobloom.llm.batches import make_text_udf
from jobloom.llm.columns import sanitise_text
from jobloom.llm.secret_rules import BASE_RULES, CHECKSUM_RULES, SecretRule

_OFFSET_FIELDS = [(name, pa.int32()) for name in ("start", "end", "value_start")]
_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), *_OFFSET_FIELDS]))
_NORMALISATION_TABLE = bytes.maketrans(
    string.hexdigits.encode(), b"0" * len(string.hexdigits)
).lower()


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = (*BASE_RULES, *CHECKSUM_RULES),
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. ``value_start`` is the offset of the secret value itself, which in
    ``password=...`` comes after the key name.

    Each rule finds its leftmost non-overlapping matches, then drops those that fail validation.
    Spans from different rules may overlap; they are sorted by start offset, then by rule order.
    Null and empty texts have no spans. Each row is scanned in full and independently, with no
    shuffle.
    """
    scanner = _SecretScanner(rules)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(doc_text) for doc_text in texts.to_pylist()], _SPANS_TYPE
        )

    return docs.withColumn(
        "secrets", make_text_udf(scan, _SPANS_TYPE)(sanitise_text(text))
    )


def _normalise_for_keyword_search(text: str) -> str:
    """Convert text to lowercase ASCII and replace every hex digit with 0, preserving offsets.

    This lets the keyword search find secrets that consist only of digits.
    """
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        if not rules or not all(rule.keywords and all(rule.keywords) for rule in rules):
            raise ValueError("there must be rules, and each of them needs keywords")
        self._rules = rules
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalise_for_keyword_search(keyword)].add(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        starts_by_rule = defaultdict(list)
        for last, (length, rule_ids) in self._keywords.iter(
            _normalise_for_keyword_search(text)
        ):
            for rule_id in rule_ids:
                starts_by_rule[rule_id].append(last + 1 - length)
        secret_spans = [
            (rule.kind, *match.span(), match.start(rule.group))
            for rule_id, rule in enumerate(self._rules)
            for match in _iter_valid_matches(
                rule, text, sorted(starts_by_rule[rule_id])
            )
        ]
        return sorted(secret_spans, key=lambda span: span[1])


def _iter_valid_matches(
    rule: SecretRule, text: str, starts: Sequence[int]
) -> Iterator[re.Match[str]]:
    prev_match_end = 0
    for start in starts:
        if start >= prev_match_end and (match := rule.pattern.match(text, start)):
            prev_match_end = match.end()
            if rule.valid(match[rule.group]):
                yield match
