"""Detect and redact credentials using regex rules and Shannon entropy.

Uses only built-in, row-level Spark functions, so there are no shuffles or Python UDFs.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.spans import span_gaps, let, merge_spans, prefix_scan

ENTROPY_KIND = "entropy"
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """Regex rule that flags a match if group `value_group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of `alphabet` characters if any `window` reaches `min_bits`."""

    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        value_group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", min_length=16),
    Rule("hex", "[0-9a-f]{32,}", min_length=32),
)

# Hex, Base32 and Base64. Each threshold is slightly below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + "234567", window=20, min_bits=3.6),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

# High-entropy false positives: numbers, UUIDs, words and word-based identifiers or paths,
# alphabet sequences, and documentation placeholders.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[A-Z_/-]+$",
    r"^(?!.*[A-Z][^a-z])[A-Za-z_/-]+$",
    r"(?i)abcdefgh|0123456789",
    r"(?i)example|placeholder|changeme|dummy",
)

# Fixed-point unit for sums of c * log2(c), which avoids floating-point drift on long strings.
_ENTROPY_RESOLUTION = 2**-30


def find_secret_spans(
    text: Column,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all secrets in the text as `start`, `end` (code points, end exclusive) and `kind`.

    Spans are sorted by start, then by rule, with entropy matches last. Spans of different kinds
    may overlap. The allow list applies only to entropy matches, never to rule matches. Null or
    empty text returns an empty array.
    """
    text = F.coalesce(text, F.lit(""))

    def match_rule(rule: Rule, rank: int) -> Column:
        def is_secret(match: Column) -> Column:
            value = F.regexp_extract(match, rule.pattern, rule.value_group)
            return F.length(value) >= rule.min_length

        return _find_secret_matches(text, rule.pattern, is_secret, rank)

    def match_entropy(char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            is_allowed = candidate.rlike(
                "|".join(f"(?:{entry})" for entry in allow_list) or "^$"
            )
            entropy = max_window_entropy(
                candidate, char_class, enough=char_class.min_bits
            )
            return ~is_allowed & (entropy >= char_class.min_bits)

        pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        return _find_secret_matches(text, pattern, is_secret, len(rules))

    matches = [
        *(match_rule(rule, rank) for rank, rule in enumerate(rules)),
        *map(match_entropy, classes),
    ]
    kinds = F.lit([*(rule.kind for rule in rules), ENTROPY_KIND])
    return F.transform(
        F.sort_array(F.array_distinct(F.concat(*matches))),
        lambda span: F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            kinds[span["rank"]].alias("kind"),
        ),
    )


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the candidate's maximum sliding-window Shannon entropy, in bits per character.

    Window entropy is log2(w) - sum(c * log2(c)) / w over the character counts. Each step changes
    only two counts, so the sum is updated incrementally. Counting stops early at the first window
    that reaches `enough` bits, which keeps long encoded files cheap to scan.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) / _ENTROPY_RESOLUTION)
        for count in range(window + 2)
    ]
    deltas = F.array(
        *(F.lit(curr - prev).cast("long") for prev, curr in pairwise(terms))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def max_entropy(state: Column) -> Column:
        return math.log2(window) - state["least"] * _ENTROPY_RESOLUTION / window

    def slide_window(state: Column, incoming: Column, outgoing: Column) -> Column:
        counts = state["counts"]
        is_filling = outgoing.isNull()
        added = deltas[counts[incoming]]
        removed = F.when(is_filling, 0).when(outgoing == incoming, added)
        total = state["total"] + added - removed.otherwise(deltas[counts[outgoing] - 1])
        new_counts = F.transform(
            counts,
            lambda n, i: n
            + (i == incoming).cast("int")
            - i.eqNullSafe(outgoing).cast("int"),
        )
        min_total = F.when(is_filling, total).otherwise(F.least(total, state["least"]))
        return make_state(new_counts, total, min_total)

    def scan_windows(symbols: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            updated = slide_window(acc, symbols[i], F.get(symbols, i - window))
            return F.when((i >= window) & (max_entropy(acc) >= enough), acc).otherwise(
                updated
            )

        zero = F.lit(0).cast("long")
        initial = make_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), zero, zero
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, step, max_entropy
        )

    alphabet = F.lit(char_class.alphabet)
    return let(
        F.transform(F.split(candidate, ""), lambda char: F.instr(alphabet, char) - 1),
        scan_windows,
    )


def redact_spans(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Merge overlapping spans and replace each with `placeholder`. Null text stays null."""

    def join_segments(merged_spans: Column, chars: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            gap_chars = F.slice(chars, gap["start"] + 1, gap["end"] - gap["start"])
            return F.array_join(gap_chars, "")

        return F.array_join(
            F.transform(span_gaps(merged_spans, F.size(chars)), extract_segment),
            placeholder,
        )

    def redact(merged_spans: Column) -> Column:
        redacted = let(
            F.split(text, ""), lambda chars: join_segments(merged_spans, chars)
        )
        return F.when(F.size(merged_spans) > 0, redacted).otherwise(text)

    return let(merge_spans(spans), redact)


def redact_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Redact secrets in the `text` column, preserving all rows and other columns."""
    text = F.col("text")
    return documents.withColumn(
        "text", redact_spans(text, find_secret_spans(text, allow_list=allow_list))
    )


def _find_secret_matches(
    text: Column, pattern: str, is_secret: Callable[[Column], Column], rank: int
) -> Column:
    """Return `start`, `rank` and `end` of leftmost non-overlapping matches passing `is_secret`."""

    def to_span(match: Column, end: Column) -> Column:
        fields = (
            (end - F.length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
        )
        return F.when(is_secret(match), F.struct(*fields))

    def locate_matches(matches: Column) -> Column:
        # A match's end offset is the cumulative length of all gaps and matches up to that point.
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, prefix_scan(lengths, operator.add), to_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
