"""Tokenize text with a `tokenizers` file and chunk the token ids to a model's context length."""

import re
import string
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    sequence,
    substring,
)
from tokenizers import Tokenizer

from indexledger.llm.documents import doc_key, text_bytes
from indexledger.session import repartition_if_small

ID_BYTES = 4

# Token ids use more memory than the source text, so the UDF emits small batches.
_TEXTS_PER_BATCH = 256
# Limits for the per-worker word cache. They only affect speed; frequent words are cached early.
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 32
_FULL_STOP = re.compile(rb"\.(?<=[a-z]\.)")
_COMMA = re.compile(rb",(?<=[a-z],)")
_COMBINING_MARK_LEADS = b"\xcc\xcd"


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of at most `max_tokens`.

    Each row has the `doc_key`, the zero-based `piece` index, its `start` token offset, its `length`
    and its `ids` packed as little-endian uint32. Only the last piece can be shorter than the
    limit, and null or empty text produces one piece containing only `eos_id`. The tokenizer file
    is read on the driver and broadcast, so executors do not need a copy.
    """
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    eos_bytes = _pack_ids([eos_id])

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = broadcast_state.value
        if "encode" not in state:
            state["encode"] = _build_encoder(Tokenizer.from_str(state["definition"]))
        for texts in batches:
            for start in range(0, len(texts), _TEXTS_PER_BATCH):
                batch = texts[start : start + _TEXTS_PER_BATCH].to_pylist()
                yield pa.array(
                    [state["encode"](text) + eos_bytes for text in batch], pa.binary()
                )

    piece_bytes = max_tokens * ID_BYTES
    last_piece = expr(f"CAST((length(all_ids) - 1) DIV {piece_bytes} AS INT)")
    return (
        repartition_if_small(docs.select(doc_key(), "text"))
        .select("doc_key", tokenize(text_bytes()).alias("all_ids"))
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .withColumn(
            "ids", substring("all_ids", col("piece") * piece_bytes + 1, piece_bytes)
        )
        .selectExpr(
            "doc_key",
            "piece",
            f"piece * {max_tokens}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed ids without adding special tokens."""
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return _pack_ids(encoding.ids)

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(token.normalized for token in added_tokens) or not _supports_word_caching(
        tokenizer
    ):
        return encode_uncached
    special_tokens = [token.content.encode() for token in added_tokens]
    cache = _WordIdCache(tokenizer)

    def encode_cached(text: bytes) -> bytes:
        if any(token in text for token in special_tokens):
            return encode_uncached(text)
        return b"".join(map(cache.__getitem__, _split_words(text)))

    return encode_cached


class _WordIdCache(dict):
    """Lazily populated cache of packed token ids by word. Stops adding entries when full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        pre_tokens = _word_pre_tokens(self.tokenizer, word)
        ids = _pack_ids(
            [token.id for part in pre_tokens for token in self.model.tokenize(part)]
        )
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _split_words(text: bytes) -> list[bytes]:
    """Split text into words so that `Word`, `word,` and `word.` share one cache entry."""
    # Uppercase and lowercase letters do not always compose with the same combining marks.
    if not any(lead_byte in text for lead_byte in _COMBINING_MARK_LEADS):
        text = text.lower()
    return _COMMA.sub(b" ,", _FULL_STOP.sub(b" .", text)).split()


def _word_pre_tokens(tokenizer: Tokenizer, word: bytes) -> list[str]:
    text = word.decode(errors="replace")
    return [text] if word.isalpha() and word.islower() else _pre_tokens(tokenizer, text)


def _pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    normalized = tokenizer.normalizer.normalize_str(text)
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer lowercases, drops whitespace and splits off punctuation."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    probe = (
        f" {string.ascii_letters}, two.\t3  4\n\n. ,\x0bIt's 's...\x0cÉa.5\r\nend,'s "
    )
    parts_by_word = [
        _word_pre_tokens(tokenizer, word) for word in _split_words(probe.encode())
    ]
    return _pre_tokens(tokenizer, probe) == [
        part for parts in parts_by_word for part in parts
    ]
