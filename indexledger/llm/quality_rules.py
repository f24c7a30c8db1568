"""Quality rules whose thresholds are learned per language and source.

German has longer words than English, and a code forum more symbols than a newspaper, so one fixed
cutoff is wrong for most of a corpus. Here each signal is sketched per language and source, and a
document fails a rule when it lies far outside the quartiles of its own group.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from indexledger.llm.documents import doc_key, text_bytes, exclude_keys
from indexledger.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from indexledger.llm.text_counts import BASE_COUNTS, EXTRA_COUNTS, text_counts
from indexledger.operators.groups import join_null_safe
from indexledger.session import materialize, repartition_if_small

# Common English insults, for the rule against abusive text.
INSULTS = tuple("""
    asshole bastard bitch clown cretin dimwit dirtbag disgusting douchebag dumbass halfwit idiot
    idiots imbecile jackass loser losers lowlife moron morons nitwit pathetic scum scumbag stupid
    trash vermin worthless
    """.split())

_GROUP_KEYS = ("lang", "source")
_BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Signal:
    """A ratio of two SQL expressions over the text counts, judged against its group's quartiles.

    `slack` is the least distance of a threshold from its quartile. Without it, a group in which
    nearly all documents have the same value would reject every other one.
    """

    name: str
    numerator: str
    denominator: str
    slack: float
    two_sided: bool = False

    def value(self) -> Column:
        """The ratio; null where the denominator is 0."""
        return try_divide(expr(self.numerator), expr(self.denominator))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", slack=2.0, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", slack=0.1),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", slack=0.35),
    Signal("repeated_words", "n_repeat_words", "n_words", slack=0.25),
    Signal("doubled_words", "n_doubled_words", "n_words", slack=0.25),
    Signal("capitals", "n_upper_words", "n_words", slack=0.25),
    # Counted, since a long text does not dilute abuse. A single use may well be a mention.
    Signal("blocked_words", "n_blocked_words", "1", slack=1.5),
)


@dataclass(frozen=True)
class QualityRules:
    """Which signals are judged, and how strictly.

    A threshold lies `fence` interquartile ranges beyond its quartile. A source with fewer than
    `min_group_size` documents in a language takes the thresholds of the whole language, and a
    language that small those of the corpus.
    """

    signals: Sequence[Signal] = SIGNALS
    fence: float = 3.0
    min_group_size: int = 50
    blocked_words: Iterable[str] = INSULTS


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per document its `doc_id`, its text counts, `base_failed`, `kept` and `failed_rules`.

    A text of under 20 words, or one in which over 30 percent of the words are repeats, has
    `base_failed` and is never kept; this includes null and empty texts. Any other is kept unless a
    signal is beyond a threshold; a value on the threshold passes. A null language or source is a
    group like any other, and repeated rows weigh on their group's thresholds as often as they come.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_key.doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "failed_rules",
        *EXTRA_COUNTS
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps, with all their columns."""
    rejected = _apply_quality_rules(docs, rules).filter("NOT kept")
    keys = rejected.select(
        struct("doc_key", *_GROUP_KEYS).alias("judged_as")
    ).distinct()
    key = struct(doc_key(), *_group_columns()).alias("judged_as")
    return exclude_keys(docs, key, materialize(keys, "low-quality"))


def sketch_signals(counted: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """A quantile sketch per `lang`, `source` and `signal`, from rows that hold the text counts."""
    values = create_map(*(part for s in signals for part in (lit(s.name), s.value())))
    measured = counted.select(*_GROUP_KEYS, explode(values).alias("signal", "value"))
    return build_sketches(measured, [*_GROUP_KEYS, "signal"], "value")


def learn_thresholds(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Per `lang` and `source`, the map `limits` from each signal to its `lower` and `upper` one."""
    enough = col("n_values") >= rules.min_group_size
    of_corpus = _tukey_fences(sketches, [], rules).select("limits").scalar()
    of_language = _tukey_fences(sketches, ["lang"], rules).filter(enough)
    fallbacks = of_language.select("lang", col("limits").alias("of_language"))
    limits = coalesce(when(enough, col("limits")), "of_language", of_corpus)
    groups = join_null_safe(
        _tukey_fences(sketches, _GROUP_KEYS, rules), fallbacks, ["lang"], "left"
    )
    return groups.select(*_GROUP_KEYS, limits.alias("limits"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = repartition_if_small(docs.select(doc_key(), *_group_columns(), "text"))
    counts = text_counts(text_bytes(), rules.blocked_words).alias("counts")
    counted = materialize(
        texts.select("doc_key", *_GROUP_KEYS, counts).select(
            "doc_key", *_GROUP_KEYS, "counts.*"
        ),
        "text-counts",
    )
    sketches = materialize(sketch_signals(counted, rules.signals), "signal-sketches")
    # Stored, the thresholds are broadcast while they are few. Beyond that a hot source is split.
    thresholds = materialize(learn_thresholds(sketches, rules), "thresholds")
    failed = array_compact(
        array(*(when(_is_outlier(s), s.name) for s in rules.signals))
    )
    return (
        join_null_safe(counted, thresholds, _GROUP_KEYS, "left")
        .withColumns({"base_failed": expr(_BASE_FAILED), "failed_rules": failed})
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def _group_columns() -> list[Column]:
    return [col(name).cast("string").alias(name) for name in _GROUP_KEYS]


def _tukey_fences(
    sketches: DataFrame, keys: Sequence[str], rules: QualityRules
) -> DataFrame:
    """Tukey's fences around the quartiles of the sketches, after merging them by `keys`."""
    per_signal = [*keys, "signal"]
    merged = merge_sketches(sketches, per_signal)
    quartiles = estimate_quantiles(merged, per_signal, {"first": 0.25, "third": 0.75})
    slacks = create_map(
        *(lit(part) for s in rules.signals for part in (s.name, s.slack))
    )
    margin = greatest(
        rules.fence * (col("third") - col("first")), slacks[col("signal")]
    )
    fences = struct(
        (col("first") - margin).alias("lower"), (col("third") + margin).alias("upper")
    )
    return quartiles.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"),
        map_from_entries(collect_list(struct("signal", fences))).alias("limits"),
    )


def _is_outlier(signal: Signal) -> Column:
    limit = col("limits")[signal.name]
    too_high = signal.value() > limit["upper"]
    return (
        too_high | (signal.value() < limit["lower"]) if signal.two_sided else too_high
    )
