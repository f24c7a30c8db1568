"""Per-document text counts from which the quality signals are derived."""

import operator
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = ("n_lines", "n_doubled_words", "n_upper_words", "n_blocked_words")
COUNTS = BASE_COUNTS + EXTRA_COUNTS
REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def text_counts(text: Column, blocked_words: Iterable[str]) -> Column:
    """Return a struct of the `COUNTS` for a UTF-8 text, splitting words on ASCII whitespace.

    - `word_chars`: code points in words.
    - `n_symbols`: characters among `#*$%&|<>`.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence.
    - `n_doubled_words`: words that equal the previous word.
    - `n_upper_words`: uppercase words of two or more characters.
    - `n_blocked_words`: occurrences of blocked words, ignoring case and surrounding punctuation.
    """
    blocklist = frozenset(word.lower().encode() for word in blocked_words)
    struct_type = pa.struct([(name, pa.int64()) for name in COUNTS])

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def text_counts_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_counts(text.as_py(), blocklist) for text in texts],
            struct_type,
        )

    return text_counts_udf(text)


def _compute_text_counts(text: bytes, blocklist: frozenset[bytes]) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    decoded = text.decode(errors="replace")
    normalized_words = decoded.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _NOT_WORD_CHARS)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_doubled_words": sum(map(operator.eq, words, words[1:])),
        "n_upper_words": sum(
            len(word) > 1 for word in filter(str.isupper, decoded.split())
        ),
        "n_blocked_words": sum(map(blocklist.__contains__, normalized_words)),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    shifted = [words[start:] for start in range(REPEAT_WINDOW)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    n_covered = covered_end = 0
    for start, ngram in enumerate(zip(*shifted)):
        if ngram_counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW
    return n_covered
