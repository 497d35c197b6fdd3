"""Detect and redact credentials using regex patterns and assignments to sensitive names."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from subtally.llm.batches import map_texts, row_struct

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

# Maps each kind to (regex, capture group to check, minimum length of that group).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}

# How strongly each part of a name indicates a credential, and suffixes that indicate metadata.
_SENSITIVE_PART_WEIGHTS = {
    "apikey": 1.0,
    "auth": 0.8,
    "authorization": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "key": 0.6,
    "pass": 0.9,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "pwd": 0.9,
    "secret": 1.0,
    "token": 0.9,
}
_METADATA_SUFFIXES = frozenset(
    "count dir field file id length name path type url".split()
)
_NAME_PART = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\[.*\]|\$?\{.*\}|change_?me|your[-_ ].*|example.*|required"
)

_STRING_LITERAL = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`"""
_ASSIGNMENT_TARGET = re.compile(
    r"""(?<![\w.-])-{0,2}(?P<name>[^\W\d][\w.-]*+)["']?\]?[ \t]*+"""
    r"(?::[ \t]*+(?:str|string|String|bytes)[ \t]*+)?(?P<operator>:=|=>|=(?!=)|:(?![:/]))"
)
_OPERAND = re.compile(
    rf"[ \t]*+(?:[bfru]{{0,2}}(?P<string>{_STRING_LITERAL})|\$\{{?(?P<variable>[\w.]++)\}}?"
    r"""|(?P<bare>[^\s"'`,;(){}\[\]]++)(?![(\[]))"""
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+\s*+|\.[ \t]|(?=["']))""")
_INTERPOLATION = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)")
_END_OF_STATEMENT = re.compile(r"[ \t]*+(?:[\r\n;}#]|\Z)")

Span = tuple[int, int]


class _AssignedValue:
    """The right-hand side of an assignment: its literal spans and the constants it references."""

    def __init__(self):
        self.literals: list[Span] = []
        self.constants: list[_AssignedValue] = []


def _iter_assignments(text: str) -> Iterator[tuple[str, _AssignedValue]]:
    """Yield the name and value of each assignment in code, JSON, YAML, INI or shell syntax."""
    constants: dict[str, _AssignedValue] = {}
    position = 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        value, position = _parse_expression(text, target, constants)
        constants[target["name"]] = value
        yield target["name"], value


def _parse_expression(
    text: str, target: re.Match, constants: dict[str, _AssignedValue]
) -> tuple[_AssignedValue, int]:
    value, position = _AssignedValue(), target.end()
    while operand := _OPERAND.match(text, position):
        kind, position = operand.lastgroup, operand.end()
        start, end = operand.span(kind)
        names = [operand[kind]]
        if kind == "string":
            names = [
                "".join(groups) for groups in _INTERPOLATION.findall(operand[kind])
            ]
            if _INTERPOLATION.sub("", operand[kind][1:-1]):
                value.literals.append((start + 1, end - 1))
        elif kind == "bare" and operand[kind] not in constants:
            # Treat an unquoted word after a colon as prose unless it ends the statement.
            if target["operator"] != ":" or _END_OF_STATEMENT.match(text, end):
                value.literals.append((start, end))
        value.constants += [constants[name] for name in names if name in constants]
        if not (concat_match := _CONCAT_OPERATOR.match(text, position)):
            break
        position = concat_match.end()
    return value, position


def _score_name_sensitivity(name: str) -> float:
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    if not parts or parts[-1] in _METADATA_SUFFIXES or "public" in parts:
        return 0.0
    return max(_SENSITIVE_PART_WEIGHTS.get(part, 0.0) for part in parts)


def _entropy_bits(literal: str) -> float:
    if _PLACEHOLDER.fullmatch(literal):
        return 0.0
    bits = sum(
        count * math.log2(len(literal) / count) for count in Counter(literal).values()
    )
    return bits / 2 if literal.replace(" ", "").isalpha() else bits


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Span]:
    """Yield the spans of literals that flow into a sensitive name. Entropy is capped at 40 bits."""
    entropy: dict[_AssignedValue, float] = {}
    pending = []
    for name, value in _iter_assignments(text):
        literal_entropy = sum(
            _entropy_bits(text[start:end]) for start, end in value.literals
        )
        entropy[value] = min(
            40.0,
            literal_entropy + sum(entropy[constant] for constant in value.constants),
        )
        if _score_name_sensitivity(name) * entropy[value] / 40 >= min_score:
            pending.append(value)
    while pending:
        value = pending.pop()
        if entropy.pop(value, None) is not None:
            yield from value.literals
            pending += value.constants


def find_secret_spans(text: str, min_score: float = 0.55) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each secret, sorted by start and then kind.

    Offsets are in code points, and ``end`` is exclusive.
    """
    has_assignment = "=" in text or ":" in text
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        if has_assignment or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    if has_assignment:
        matched_mask = bytearray(len(text))
        for _, start, end in spans:
            matched_mask[start:end] = b"\1" * (end - start)
        literals = _find_assigned_secrets(text, min_score)
        spans += [
            ("literal", start, end)
            for start, end in literals
            if 0 in matched_mask[start:end]
        ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(
    docs: DataFrame,
    min_score: float = 0.55,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return ``carry`` and ``spans``, an array of ``kind``, ``start`` and ``end``, for every row.

    Three kinds are detected by fixed patterns. A ``literal`` is a value that the patterns miss
    and that is assigned to a sensitive name, directly or through constants, concatenation or
    interpolation. Each row is scanned independently and in full, regardless of its id. A null or
    empty text has no spans. Other columns are ignored.
    """

    def scan_batch(texts):
        return [
            [
                find_secret_spans(text.decode(errors="replace"), min_score)
                for text in texts
            ]
        ]

    return map_texts(
        docs, scan_batch, "spans array<struct<kind:string,start:long,end:long>>", carry
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = 0.55
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans.

    Everything else, including null texts, is left unchanged.
    """

    def redact_text(raw_text: bytes) -> str | None:
        text = raw_text.decode(errors="replace")
        parts = []
        position = 0
        for _, start, end in find_secret_spans(text, min_score):
            if start >= position:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None

    redacted_df = map_texts(
        docs,
        lambda texts: [list(map(redact_text, texts))],
        "new string",
        [row_struct()],
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    return redacted_df.select(row.alias("row")).select("row.*")
