"""Quality rules with adaptive per-language, per-source thresholds, in pure Spark SQL.

Typical values differ between a forum and a code site, or between German and English. Each signal
therefore gets a quantile sketch per language and source, and a document fails if it falls far
outside its group's interquartile range (IQR). Unlike a percentile cutoff, an IQR-based threshold
removes nothing from a clean group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oddsmith.functions.sql import double, literal, matching_names, struct
from oddsmith.llm import quantile_sketch
from oddsmith.llm.words import WORD_PATTERN
from oddsmith.operators.frames import aggregate, derive, melt, project
from oddsmith.sources.scratch import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_GROUP_COLUMNS = ("lang", "source")
_SYMBOLS = "r'[#*$%&|<>]+'"


@dataclass(frozen=True)
class Signal:
    """A ratio of per-document counts, flagged when too high or, if two-sided, also when too low.

    ``least_spread`` is a floor on the IQR, which can otherwise be very small, for example when
    most documents have the value 0.
    """

    name: str
    sql: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.25, two_sided=True),
    Signal("symbol_rate", "try_divide(n_symbols, n_words)", 0.025),
    Signal("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.075),
    Signal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.075),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two base rules and the adaptive thresholds.

    A threshold lies ``reach`` IQRs beyond a quartile. A group with fewer than ``min_documents``
    falls back to its language's thresholds, and a language with fewer to the corpus-wide ones.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    signals: Sequence[Signal] = SIGNALS
    reach: float = 4.0
    min_documents: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of ``docs`` against the thresholds for its ``lang`` and ``source``.

    Returns ``doc_id``, the :data:`COUNTS`, ``base_failed``, ``kept``, and ``failed_signals``, which
    lists the out-of-range signals of a text that passes the base rules. A null text has no words
    and fails the base rules. A null language or source forms its own group. Thresholds are
    inclusive. Evaluation is row by row, so null and duplicate ids are preserved. Texts are never
    truncated, and a text of n words takes O(n log n) time.

    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    counts = materialize(compute_quality_counts(docs, rules))
    thresholds = materialize(
        compute_adaptive_thresholds(sketch_signals(counts, rules), rules)
    )
    return apply_thresholds(counts, thresholds, rules)


def compute_quality_counts(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, group, :data:`COUNTS`, ``n_lines`` and ``base_failed``."""
    texts = project(
        docs,
        "doc_id",
        lang="string(lang)",
        source="string(source)",
        text="coalesce(string(text), '')",
    )
    tokenized = derive(
        texts,
        words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    repeated_positions = "flatten(transform(repeats, at -> array(at, at + 1, at + 2)))"
    counts = project(
        _with_repeated_trigrams(tokenized),
        "doc_id",
        *_GROUP_COLUMNS,
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=f"bigint(length(array_join(regexp_extract_all(text, {_SYMBOLS}, 0), '')))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"bigint(size(array_distinct({repeated_positions})))",
        n_lines="bigint(size(lines))",
    )
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_pct} * n_words"
    return derive(counts, base_failed=f"n_words < {rules.min_words} OR {is_repetitive}")


def _with_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``: the start positions of word trigrams that occur more than once.

    Sorting integers is far cheaper than sorting strings, so each trigram is first packed into one
    integer, with its hash in the high bits and its position in the low bits. Only trigrams that
    share a hash are compared as text.
    """
    trigram = "words[at], words[at + 1], words[at + 2]"
    packed = (
        f"transform(sequence(0, size(words) - 3), at -> xxhash64({trigram}) << 32 | at)"
    )
    hashed = derive(tokenized, packed=f"IF(size(words) < 3, array(), {packed})")
    sorted_keys = derive(
        hashed, keys="IF(size(packed) < 2, array(), sort_array(packed))"
    )

    same_hash = (
        "key >> 32 = get(keys, i - 1) >> 32 OR key >> 32 = get(keys, i + 1) >> 32"
    )
    positions = f"transform(filter(keys, (key, i) -> {same_hash}), key -> int(key & {2**32 - 1}))"
    trigram_struct = struct(text=f"concat_ws(' ', {trigram})", at="at")
    candidates = derive(
        sorted_keys,
        suspects=f"sort_array(transform({positions}, at -> {trigram_struct}))",
    )

    same_text = (
        "s.text = get(suspects, i - 1).text OR s.text = get(suspects, i + 1).text"
    )
    repeats = f"transform(filter(suspects, (s, i) -> {same_text}), s -> s.at)"
    return derive(candidates, repeats=repeats)


def sketch_signals(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per signal and group from the documents that pass the base rules.

    Sketches from multiple batches can be stored and merged without rereading any text.
    """
    signals = {signal.name: signal.sql for signal in rules.signals}
    values = project(counts.filter("NOT base_failed"), *_GROUP_COLUMNS, **signals)
    return quantile_sketch.build_quantile_sketch(
        melt(values, _GROUP_COLUMNS, list(signals)), [*_GROUP_COLUMNS, "feature"]
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each group's ``max_<signal>`` and, for two-sided signals, ``min_<signal>``."""
    scopes = "array(array(lang, source), array(lang), array())"
    scoped = sketches.selectExpr("*", f"posexplode({scopes}) AS (breadth, scope)")
    merged = quantile_sketch.merge(scoped, ["scope", "feature"])
    quartiles = quantile_sketch.quantiles(
        merged, ["scope", "feature"], low=0.25, high=0.75
    )

    threshold_exprs = {}
    for signal in rules.signals:
        signal_filter = f"FILTER (WHERE feature = {literal(signal.name)})"
        margin = f"{double(rules.reach)} * greatest(high - low, {double(signal.least_spread)})"
        threshold_exprs[f"max_{signal.name}"] = f"max(high + {margin}) {signal_filter}"
        if signal.two_sided:
            threshold_exprs[f"min_{signal.name}"] = (
                f"max(low - {margin}) {signal_filter}"
            )
    scope_thresholds = aggregate(quartiles, ["scope"], n="max(n)", **threshold_exprs)
    eligible = scope_thresholds.filter(f"n >= {rules.min_documents} OR size(scope) = 0")

    candidates = (
        scoped.select(*_GROUP_COLUMNS, "breadth", "scope")
        .distinct()
        .join(eligible, "scope")
    )
    return aggregate(
        candidates,
        _GROUP_COLUMNS,
        **{name: f"min_by({name}, breadth)" for name in threshold_exprs},
    )


def apply_thresholds(
    counts: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the thresholds to ``counts``, returning the columns of :func:`evaluate_quality`.

    A group without thresholds is checked against the base rules only. The join involves counts,
    never text. Spark broadcasts materialized thresholds if they are small, and otherwise splits
    the skewed partitions of a large group.
    """
    join_key = "array(lang, source)"
    keyed_thresholds = derive(thresholds, group=join_key).drop(*_GROUP_COLUMNS)
    joined = derive(counts, group=join_key).join(keyed_thresholds, "group", "left")
    violations = matching_names(
        {
            signal.name: f"{signal.sql} > max_{signal.name}"
            + (f" OR {signal.sql} < min_{signal.name}" if signal.two_sided else "")
            for signal in rules.signals
        }
    )
    return project(
        derive(joined, broken=violations),
        "doc_id",
        *COUNTS,
        "base_failed",
        kept="NOT base_failed AND size(broken) = 0",
        failed_signals="IF(base_failed, '', array_join(broken, ','))",
    )
