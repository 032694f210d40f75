"""Vectorized feature extraction for the random forest that classifies candidate credentials."""

import binascii
import re
from functools import lru_cache
from itertools import combinations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import from_binary, parent_indices

# Words commonly found in identifiers and placeholders.
DICTIONARY = (
    "access",
    "account",
    "admin",
    "api",
    "app",
    "auth",
    "build",
    "cache",
    "change",
    "class",
    "client",
    "code",
    "config",
    "connection",
    "content",
    "create",
    "data",
    "default",
    "demo",
    "dummy",
    "enter",
    "env",
    "error",
    "example",
    "factory",
    "fake",
    "file",
    "get",
    "handler",
    "here",
    "http",
    "image",
    "index",
    "insert",
    "item",
    "key",
    "list",
    "local",
    "manager",
    "message",
    "model",
    "module",
    "name",
    "none",
    "null",
    "number",
    "object",
    "page",
    "password",
    "path",
    "placeholder",
    "private",
    "public",
    "redacted",
    "release",
    "replace",
    "request",
    "response",
    "sample",
    "secret",
    "server",
    "service",
    "session",
    "set",
    "string",
    "test",
    "todo",
    "token",
    "type",
    "update",
    "user",
    "value",
    "version",
    "your",
)

CREDENTIAL_NAMES = ("credential", "key", "passwd", "password", "pwd", "secret", "token")

# Nearby keywords that indicate, respectively, a credential, a digest or identifier, and an example value.
CONTEXT_KEYWORDS = (
    [
        "apikey",
        "auth",
        "authorization",
        "bearer",
        *CREDENTIAL_NAMES,
        *(f"{name}s" for name in CREDENTIAL_NAMES),
    ],
    [
        "checksum",
        "commit",
        "digest",
        "etag",
        "fingerprint",
        "hash",
        "id",
        "md",
        "order",
        "revision",
        "sha",
        "uuid",
    ],
    ["dummy", "example", "fake", "mock", "placeholder", "sample", "test"],
)

# Path keywords that indicate, respectively, configuration, tests or documentation, and generated files.
PATH_KEYWORDS = (
    [
        "conf",
        "config",
        "credentials",
        "deploy",
        "env",
        "prod",
        "production",
        "secrets",
        "settings",
    ],
    [
        "doc",
        "docs",
        "example",
        "examples",
        "fixtures",
        "readme",
        "sample",
        "spec",
        "test",
        "tests",
        "tutorial",
    ],
    ["dist", "lock", "min", "sum", "vendor"],
)

# Patterns for the text immediately before a candidate: an assignment, a partial URL, a query
# parameter name, and a base64 data URI header.
_PREFIX_PATTERNS = (
    r"""(:|=|=>)["'` \t]*$""",
    r"""(://|www\.)[^\s"'<>]*$""",
    r"[?&][\w-]+=$",
    r"base64,$",
)
# Patterns for the text immediately after a candidate: an @host, and a file extension.
_SUFFIX_PATTERNS = (r"^@", r"^\.[A-Za-z0-9]{2,5}\b")

# Magic bytes of PNG, JPEG, GIF, WebP and WAV, PDF, ZIP, gzip, WOFF, SVG and XML files.
_FILE_SIGNATURES = (
    b"\x89PNG",
    b"\xff\xd8\xff",
    b"GIF8",
    b"RIFF",
    b"%PDF",
    b"PK\x03",
    b"\x1f\x8b\x08",
    b"wOF",
    b"<svg",
    b"<?xml",
)
_BASE64_HEAD = re.compile(r"[A-Za-z0-9+/]{8}")

_BYTES = [bytes([byte]) for byte in range(256)]
_CHAR_CLASSES = np.array(
    [
        [byte.islower(), byte.isupper(), byte.isdigit(), True].index(True)
        for byte in _BYTES
    ]
)
_IS_HEXADECIMAL = np.array([byte in b"0123456789abcdefABCDEF" for byte in _BYTES])


@lru_cache(maxsize=1)
def _build_automaton(dictionary: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary:
        automaton.add_word(word.lower())
    automaton.make_automaton()
    return automaton


def character_features(values: pa.Array) -> list[np.ndarray]:
    """Compute each value's byte entropy and its ratios of character classes, class transitions, repeats and runs."""
    offsets, data = from_binary(values)
    rows = parent_indices(offsets).astype(np.int64)
    char_classes = _CHAR_CLASSES[data]
    lengths = np.diff(offsets)
    safe_lengths = np.maximum(lengths, 1)
    is_same_row = rows[1:] == rows[:-1]

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows, mask, len(values)) / safe_lengths

    def pair_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows[1:], mask & is_same_row, len(values)) / np.maximum(
            lengths - 1, 1
        )

    row_byte_keys, counts = np.unique(rows << 8 | data, return_counts=True)
    probs = counts / safe_lengths[row_byte_keys >> 8]
    deltas = np.diff(data.astype(int))
    class_pairs = 1 << char_classes[1:] | 1 << char_classes[:-1]
    return [
        np.bincount(row_byte_keys >> 8, -probs * np.log2(probs), len(values)),
        byte_ratio(_IS_HEXADECIMAL[data]),
        *(byte_ratio(char_classes == char_class) for char_class in range(4)),
        *(
            pair_ratio(class_pairs == (1 << class_a | 1 << class_b))
            for class_a, class_b in combinations(range(4), 2)
        ),
        *(pair_ratio(deltas == delta) for delta in (0, 1)),
    ]


def keyword_proximity(
    texts: pa.Array, keyword_groups: tuple[list[str], ...], from_end: bool = False
) -> list[np.ndarray]:
    """Return, for each keyword group, the inverse word distance to its nearest match in each text, or 0 if none.

    Distance is measured from the start of the text unless ``from_end`` is set. Identifiers are split into words.
    """
    camel_split = pc.replace_substring_regex(texts, "([a-z])([A-Z])", r"\1 \2")
    letters_only = pc.replace_substring_regex(camel_split, "[^A-Za-z]+", " ")
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(letters_only))
    )
    offsets = tokens.offsets.to_numpy()
    scores = np.zeros((len(keyword_groups), len(texts)))
    rows = parent_indices(offsets)
    positions = np.arange(offsets[-1])
    distances = (
        offsets[rows + 1] - positions if from_end else positions - offsets[rows] + 1
    )
    for group_scores, keywords in zip(scores, keyword_groups):
        np.maximum.at(
            group_scores,
            rows,
            np.array(pc.is_in(tokens.flatten(), pa.array(keywords))) / distances,
        )
    return list(scores)


def _is_base64_file(value: str) -> bool:
    head = _BASE64_HEAD.match(value)
    return bool(head) and binascii.a2b_base64(head[0]).startswith(_FILE_SIGNATURES)


def extract_features(
    findings: pa.RecordBatch, dictionary: tuple[str, ...]
) -> np.ndarray:
    """Build one feature row per finding from ``value``, ``before``, ``after`` and ``path``, which must be non-null."""
    values = findings["value"].to_pylist()
    before = findings["before"]
    after = findings["after"]
    lengths = np.array([len(value) for value in values])
    find_words = _build_automaton(dictionary).iter_long if dictionary else lambda _: ()
    matched_chars = np.array(
        [sum(length for _, length in find_words(value.lower())) for value in values]
    )
    features = [
        lengths,
        *character_features(findings["value"]),
        matched_chars / np.maximum(lengths, 1),
        [_is_base64_file(value) for value in values],
        *(
            proximity > 0
            for proximity in keyword_proximity(findings["path"], PATH_KEYWORDS)
        ),
        *keyword_proximity(before, CONTEXT_KEYWORDS, from_end=True),
        *keyword_proximity(after, CONTEXT_KEYWORDS),
        *(pc.match_substring_regex(before, pattern) for pattern in _PREFIX_PATTERNS),
        *(pc.match_substring_regex(after, pattern) for pattern in _SUFFIX_PATTERNS),
    ]
    return np.column_stack([np.array(feature).astype(float) for feature in features])
