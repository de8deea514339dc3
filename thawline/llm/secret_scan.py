"""Secret scanning with assignment-aware lexing.

Three regex patterns detect the simple cases. In addition, source code and configuration are lexed into
assignments, constants are propagated through variables and concatenations, and each literal is scored by
the name of the variable it flows into. For example, `a = "x9k2..."; db_password = a` flags the string even
though its immediate context does not suggest a secret.
"""

import re
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from thawline.llm.assignments import Literal, parse_assignments
from thawline.llm.batches import iter_values

FORMAT_KINDS = ("assign", "access", "hex")
KINDS = (*FORMAT_KINDS, "literal")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

# Every format match and assignment contains one of these, so other texts can be skipped.
_PREFILTER_PATTERN = "[:=<(]|#define|ENV|AKIA|[0-9a-f]{16}"

# Confidence that a variable holds a secret when its name contains the given word.
SENSITIVE_WORDS = {
    **dict.fromkeys(["password", "passwd", "passphrase", "secret", "apikey"], 1.0),
    **dict.fromkeys(
        ["token", "credential", "credentials", "pwd", "authorization"], 0.9
    ),
    **dict.fromkeys(["pass", "auth", "bearer"], 0.7),
    "key": 0.4,
}
# Words that indicate a secret when they directly precede "key".
KEY_QUALIFIERS = {
    "access",
    "api",
    "app",
    "auth",
    "client",
    "encryption",
    "license",
    "master",
    "private",
    "signing",
}
# Names ending in one of these words refer to metadata about a secret, not to its value.
METADATA_WORDS = {
    "dir",
    "endpoint",
    "env",
    "error",
    "field",
    "file",
    "header",
    "hint",
    "id",
    "label",
    "length",
    "message",
    "method",
    "name",
    "path",
    "pattern",
    "policy",
    "prompt",
    "size",
    "type",
    "uri",
    "url",
}

_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_PATTERN = re.compile(
    r"^[<{%]|change.?me|example|placeholder|redacted|your[_ -]|xxxx|\*\*\*\*", re.I
)
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.-]")))

# Character diversity is the number of distinct characters.
_MIN_CHAR_DIVERSITY = 6
_HIGH_CONFIDENCE_CHAR_DIVERSITY = 12

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "confidence": pa.float64(),
    }
)


@dataclass(eq=False)
class _Constant:
    """Summary features of a variable's value. The string is never built, so repeated self-concatenation stays cheap."""

    variety: int = 0
    classes: int = 0
    spaces: int = 0
    placeholder: bool = False
    parts: list = field(default_factory=list)
    score: float = 0.0

    @classmethod
    def of(cls, literal: Literal) -> "_Constant":
        value = literal.value
        # A leading capital is ordinary spelling, so the uppercase search starts at the second character.
        class_mask = sum(
            1 << bit
            for bit, pattern in enumerate(_CHARACTER_CLASSES)
            if pattern.search(value, bit == 1)
        )
        return cls(
            len(set(value)),
            class_mask,
            value.count(" "),
            bool(_PLACEHOLDER_PATTERN.search(value)),
            [literal],
        )

    def append(self, other: "_Constant") -> None:
        self.variety = min(
            self.variety + other.variety, _HIGH_CONFIDENCE_CHAR_DIVERSITY
        )
        self.classes |= other.classes
        self.spaces = min(self.spaces + other.spaces, 2)
        self.placeholder |= other.placeholder
        self.parts.append(other)

    def plausibility(self) -> float:
        """Score how much the value resembles a secret.

        Placeholders, sentences and low-diversity values score 0. Diverse values that mix character classes
        score up to 1.
        """
        if self.placeholder or self.spaces > 1 or self.variety < _MIN_CHAR_DIVERSITY:
            return 0.0
        return (
            0.4 * min(self.variety / _HIGH_CONFIDENCE_CHAR_DIVERSITY, 1)
            + (0, 0, 0.4, 0.6, 0.6)[self.classes.bit_count()]
        )


def find_secrets(docs: DataFrame, *, min_confidence: float = 0.5) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (start, end, kind, confidence), for each row of `docs`.

    Spans are sorted by start offset, then by the order of `KINDS`. Matches of `FORMAT_KINDS` have
    confidence 1. A `literal` span flows into a sensitive variable and is not contained in a format match.

    Rows are scanned independently without a shuffle, so duplicate rows and null IDs need no special handling.
    Texts are never truncated. Null and empty texts have no spans, and empty input returns no rows.
    """

    @arrow_udf("array<struct<start int, end int, kind string, confidence double>>")
    def scan(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
        )
        spans = [
            find_secret_spans(text, min_confidence) if text else []
            for text in iter_values(candidates)
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return docs.select("doc_id", scan("text").alias("spans"))


def find_secret_spans(
    text: str, min_confidence: float
) -> list[tuple[int, int, str, float]]:
    """Return (start, end, kind, confidence) for each secret in the text."""
    spans = [
        (*match.span(), "assign", 1.0)
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
    ]
    spans += [
        (*match.span(), kind, 1.0)
        for kind, pattern in _KEY_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    spans += [
        (*offsets, "literal", score)
        for offsets, score in _score_sensitive_literals(text, min_confidence).items()
    ]
    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]))):
        if span[2] != "literal" or span[1] > max_end:
            filtered_spans.append(span)
            max_end = max(max_end, span[1])
    return filtered_spans


def score_name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or key with this name holds a secret."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in METADATA_WORDS or "public" in words:
        return 0.0
    if any(
        first in KEY_QUALIFIERS and second == "key"
        for first, second in zip(words, words[1:])
    ):
        return 1.0
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in words)


def _score_sensitive_literals(
    text: str, min_confidence: float
) -> dict[tuple[int, int], float]:
    """Propagate constants through the assignments in order, and give each literal the highest score of its targets."""
    bindings: dict[str, _Constant] = {}
    scores: dict[tuple[int, int], float] = {}
    for name, terms in parse_assignments(text):
        value = _Constant()
        for term in terms:
            if not isinstance(term, Literal):
                value.append(bindings.get(term) or _Constant())
            else:
                value.append(
                    bindings[term.value]
                    if term.bare and term.value in bindings
                    else _Constant.of(term)
                )
        bindings[name] = value
        score = round(score_name_sensitivity(name) * value.plausibility(), 2)
        pending = [value] if score >= min_confidence else []
        while pending:
            part = pending.pop()
            if isinstance(part, Literal):
                scores[part.start, part.start + len(part.value)] = score
            elif part.score < score:
                part.score = score
                pending += part.parts
    return scores
