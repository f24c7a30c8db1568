"""Remove every long substring that occurs more than once in a corpus (Lee et al., ACL 2022).

A suffix array with an entry per byte would be dozens of times the size of the corpus. This one is
built over phrases, about one per 65 bytes, and omits those that occur only once:

1. Split each distinct text into phrases.
2. Sort the suffixes of the phrase strings, and compare adjacent ones.
3. Use their common prefixes to find the windows that are definitely duplicated or definitely not.
4. Compare the unresolved windows, which extend past the first or last phrase of a match, by a hash
   of their bytes. This makes the boundaries of every duplicate span byte-exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from indexledger.llm.arrow_rows import flat_map_rows
from indexledger.llm.documents import hint_shuffle_hash, text_bytes
from indexledger.llm.phrases import PhraseConfig
from indexledger.llm.suffix_array import END, sort_suffixes
from indexledger.operators.groups import join_null_safe
from indexledger.session import materialize, repartition_if_small

# Suffix sort depth in phrases. A window has about six; step 4 resolves those beyond this depth.
_SUFFIX_SORT_DEPTH = 9


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs
    elsewhere, in another row or in the same one (overlaps included). All occurrences are removed,
    so a duplicate row of at least `min_bytes` ends up empty. Matches never cross document
    boundaries. A span has a `start` and an exclusive `end`; either may fall within a multi-byte
    character. A null text is treated as empty.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    keyed_docs = docs.select(
        col("doc_id").cast("long"), _text_key(), text_bytes().alias("text")
    )
    eligible_texts = keyed_docs.filter(length("text") >= min_bytes).select(
        "text_key", "text"
    )
    spans = materialize(
        _repeated_spans(eligible_texts, PhraseConfig(min_bytes)), "repeated-spans"
    )
    with_spans = keyed_docs.join(hint_shuffle_hash(spans), "text_key", "left")
    deduped = flat_map_rows(
        with_spans.select("doc_id", "text", "start", "end"),
        _remove_spans,
        "doc_id long, n_bytes long, start array<int>, end array<int>, kept binary",
    )
    return deduped.select(
        "doc_id", "n_bytes", arrays_zip("start", "end").alias("spans"), "kept"
    )


def _text_key() -> Column:
    halves = [xxhash64(lit(half), "text").alias(half) for half in ("high", "low")]
    return struct(*halves).alias("text_key")


def _repeated_spans(texts: DataFrame, config: PhraseConfig) -> DataFrame:
    parsed = _parse_distinct(texts, config)
    classified = _classify_windows(parsed, _find_repeated_phrases(parsed), config)
    unique = _unique_windows(
        _extract_candidate_excerpts(texts, classified, config.window), config.window
    )
    resolved = classified.join(unique, "string", "left")
    return flat_map_rows(
        resolved.select(
            "text_key", "sure_from", "sure_to", "first", "end", "open", "unique.*"
        ),
        partial(_build_removal_spans, config.window),
        "text_key struct<high long, low long>, start array<int>, end array<int>",
    )


def _parse_distinct(texts: DataFrame, config: PhraseConfig) -> DataFrame:
    """Return each distinct text's phrase parse, its number of `copies` and a unique `string` id."""
    parsed = flat_map_rows(
        repartition_if_small(texts),
        lambda key, text: [(key, len(text), *config.parse(text))],
        "text_key struct<high long, low long>, n_bytes int, "
        "anchors array<int>, chosen_from array<int>, phrases array<long>",
    )
    distinct = parsed.groupBy(parsed.columns).agg(F.count("*").alias("copies"))
    return materialize(
        distinct.withColumn("string", monotonically_increasing_id()), "phrases"
    )


def _find_repeated_phrases(parsed: DataFrame) -> DataFrame:
    """Find suffix array matches in the compressed string of each text with a repeated phrase.

    `origin` maps each symbol of that string to its anchor. `found` holds the `position` of each
    matching suffix and, as `shared`, the length of its common prefix with another suffix.
    """
    phrases = parsed.selectExpr(
        "string", "1 AS uses", "posexplode(phrases) AS (position, phrase)"
    )
    singletons = _find_singletons(phrases, "phrase")
    singleton_positions = singletons.groupBy("string").agg(
        collect_list("position").alias("singles")
    )
    compressed = flat_map_rows(
        parsed.join(singleton_positions, "string", "left")
        .filter("singles IS NULL OR size(singles) < size(phrases) - 1")
        .select("string", "phrases", "singles"),
        _compress_phrases,
        "string long, symbols array<long>, origin array<long>, looped array<long>",
    )
    strings = materialize(compressed, "phrase-strings")
    matches = (
        sort_suffixes(strings.select("string", "symbols"), _SUFFIX_SORT_DEPTH)
        .filter("shared > 0")
        .groupBy("string")
        .agg(collect_list(struct("position", "shared")).alias("found"))
    )
    return strings.drop("symbols").join(matches, "string")


def _find_singletons(df: DataFrame, *keys: str) -> DataFrame:
    """Return the `string` and `position` of each key whose `uses` sum to one."""
    location_aggs = [F.min(column).alias(column) for column in ("string", "position")]
    key_counts = df.groupBy(*keys).agg(F.sum("uses").alias("uses"), *location_aggs)
    return key_counts.filter("uses = 1").select("string", "position")


def _compress_phrases(
    string: int, phrases: np.ndarray, singles: np.ndarray | None
) -> Iterator[tuple]:
    """Drop the phrases that do not need suffix sorting.

    A run of singleton phrases collapses to one `END`. A long run of the same phrase is trimmed to
    what the sort compares; the dropped positions, `looped`, are known to match to the full depth.
    """
    symbols = phrases.copy()
    if singles is not None:
        symbols[singles] = END
    equals_previous = symbols == np.append(END, symbols[:-1])
    run_ids = np.cumsum(~equals_previous)
    remaining_in_run = (
        np.searchsorted(run_ids, run_ids, side="right") - np.arange(len(run_ids)) - 1
    )
    is_trimmed = (
        equals_previous & (symbols != END) & (remaining_in_run >= _SUFFIX_SORT_DEPTH)
    )
    source_indices = np.flatnonzero(~is_trimmed & ~(equals_previous & (symbols == END)))
    yield string, symbols[source_indices], source_indices, np.flatnonzero(is_trimmed)


def _classify_windows(
    parsed: DataFrame, matches: DataFrame, config: PhraseConfig
) -> DataFrame:
    """Return each text's ranges of window starts that are confirmed or candidate duplicates.

    All windows in a candidate range, from `first` to `end`, have the same first `phrase`. The range
    is flagged `open` unless all of them are confirmed.
    """

    def classify(
        key,
        string,
        n_copies,
        n_bytes,
        anchors,
        first,
        phrases,
        source_indices,
        trimmed_indices,
        positions,
        lengths,
    ):
        lengths_by_anchor = np.zeros(len(anchors), np.int64)
        if source_indices is not None:
            np.maximum.at(lengths_by_anchor, source_indices[positions], lengths)
            lengths_by_anchor[trimmed_indices] = _SUFFIX_SORT_DEPTH
        if n_copies > 1:
            sure_from, sure_to = np.array([0]), np.array([n_bytes - config.window + 1])
        else:
            sure_from, sure_to = _merge_ranges(
                *config.sure_windows(anchors, lengths_by_anchor)
            )
        end = config.possible_until(
            n_bytes, first, lengths_by_anchor, _SUFFIX_SORT_DEPTH
        )
        confirmed_end = np.append(0, sure_to)[
            np.searchsorted(sure_from, first, side="right")
        ]
        ranges = [
            values[end > first] for values in (phrases, first, end, end > confirmed_end)
        ]
        if len(sure_from) or len(ranges[0]):
            yield key, string, *(
                part.astype(np.int64) for part in (sure_from, sure_to, *ranges)
            )

    parsed_cols = [
        "text_key",
        "string",
        "copies",
        "n_bytes",
        "anchors",
        "chosen_from",
        "phrases",
    ]
    matched_texts = (
        parsed.join(matches, "string", "left")
        .filter("copies > 1 OR found IS NOT NULL")
        .select(*parsed_cols, "origin", "looped", "found.position", "found.shared")
    )
    schema = (
        "text_key struct<high long, low long>, string long, sure_from array<long>, "
        "sure_to array<long>, phrase array<long>, first array<long>, end array<long>, "
        "open array<long>"
    )
    return materialize(flat_map_rows(matched_texts, classify, schema), "judged-windows")


def _extract_candidate_excerpts(
    texts: DataFrame, classified: DataFrame, window: int
) -> DataFrame:
    """Return the distinct excerpts covering the unresolved windows and their potential matches.

    Equal windows have the same first phrase, so every range that shares its phrase with an
    unresolved range is included.
    """
    ranges = classified.select(
        "text_key", "string", inline(arrays_zip("phrase", "first", "end", "open"))
    )
    unresolved_phrases = ranges.filter("open = 1").select("phrase").distinct()
    candidate_ranges = (
        join_null_safe(ranges, unresolved_phrases, ["phrase"])
        .groupBy("text_key")
        .agg(
            F.min("string").alias("string"),
            collect_list(struct("phrase", "first", "end")).alias("ranges"),
        )
    )

    def slice_excerpts(string, text, phrases, starts, ends):
        for phrase, first, end in zip(phrases.tolist(), starts.tolist(), ends.tolist()):
            yield string, phrase, first, text[first : end + window - 1]

    excerpts = flat_map_rows(
        join_null_safe(texts, candidate_ranges, ["text_key"]).select(
            "string", "text", "ranges.phrase", "ranges.first", "ranges.end"
        ),
        slice_excerpts,
        "string long, phrase long, first int, excerpt binary",
    )
    location_aggs = [F.min(column).alias(column) for column in ("string", "first")]
    distinct = excerpts.groupBy("phrase", "excerpt").agg(
        F.count("*").alias("uses"), *location_aggs
    )
    return materialize(distinct, "excerpts")


def _unique_windows(excerpts: DataFrame, window: int) -> DataFrame:
    """Build a sparse bitmap per text of the start offsets of windows that occur only once."""

    def hash_windows(phrase, excerpt, count, string, first):
        starts = range(len(excerpt) - window + 1)
        hashes = [
            xxh3_64_intdigest(excerpt[start : start + window]) for start in starts
        ]
        yield phrase, np.array(hashes, np.uint64).view(np.int64), count, string, first

    # Rebalance by phrase to co-locate most equal windows while still splitting skewed phrases.
    hashed = flat_map_rows(
        excerpts.hint("rebalance", "phrase"),
        hash_windows,
        "phrase long, hashes array<long>, uses long, string long, first int",
    )
    windows = hashed.select("*", posexplode("hashes").alias("at", "hash"))
    bitmap_words = collect_list(struct("word_no", "bits"))
    return (
        _find_singletons(
            windows.withColumn("position", expr("first + at")), "phrase", "hash"
        )
        .groupBy("string", expr("position DIV 64 AS word_no"))
        .agg(expr("bit_or(shiftleft(1L, position % 64)) AS bits"))
        .groupBy("string")
        .agg(struct(bitmap_words["word_no"], bitmap_words["bits"]).alias("unique"))
    )


def _build_removal_spans(
    window, key, sure_from, sure_to, first, end, is_open, word_nos, bits
) -> Iterator[tuple]:
    """Yield the byte spans of confirmed duplicate windows and non-unique unresolved windows."""
    start_mask = np.zeros((end.max(initial=0) // 64 + 1, 64), bool)
    for low, high in zip(first[is_open > 0], end[is_open > 0]):
        start_mask.reshape(-1)[low:high] = True
    if word_nos is not None:
        unique_mask = np.unpackbits(
            bits.astype("<i8").view(np.uint8), bitorder="little"
        )
        start_mask[word_nos] &= unique_mask.reshape(-1, 64) == 0
    edges = np.flatnonzero(np.diff(start_mask.reshape(-1), prepend=False))
    starts = np.append(sure_from, edges[0::2])
    ends = np.append(sure_to, edges[1::2])
    if len(starts):
        yield key, *(
            bounds.astype(np.int32)
            for bounds in _merge_ranges(starts, ends + window - 1)
        )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = starts > np.append(-1, ends)[:-1]
    return starts[after_gap], ends[np.roll(after_gap, -1)]


def _remove_spans(doc_id, text, starts, ends) -> Iterator[tuple]:
    if starts is None:
        yield doc_id, len(text), [], [], text
    else:
        deduped_text = b"".join(
            text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
        )
        yield doc_id, len(text), starts, ends, deduped_text
