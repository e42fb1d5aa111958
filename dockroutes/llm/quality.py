"""Quality filters with adaptive thresholds per language and source, using only Spark built-ins.

Text metrics are computed once. Each signal gets a quantile sketch per language and source, and a
document is rejected if it falls far outside its group's quartiles. Unlike a fixed cutoff, this
tolerates symbol-heavy code sources; unlike a fixed percentile, it rejects nothing from a clean one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.llm import quantiles
from dockroutes.llm.corpus import expand_struct, let, or_empty
from dockroutes.storage.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Interquartile range (IQR) multiplier for Tukey's outer fences, which flag extreme outliers.
SPREADS = 3.0
MIN_GROUP_TEXTS = 100


class Signal(NamedTuple):
    """A ratio of two metrics. ``margin`` is the minimum distance from a quartile to its threshold."""

    name: str
    measure: str
    per: str
    margin: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 1.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.1),
    Signal("digits", "n_digits", "word_chars", 0.4),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.4),
    Signal("stutter", "n_stutters", "n_words", 0.25),
)


def _filter_duplicate_keys(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries of a sorted array that share their key with an adjacent entry."""

    def has_duplicate_key(entry: Column, i: Column) -> Column:
        return key(entry).isin(key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1)))

    return F.filter(ordered, has_duplicate_key)


def _window_hashes(words: Column) -> Column:
    """Compute a 32-bit hash of each word n-gram, doubling the hashed width at each step."""

    def combine_hashes(step: int, hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - step, F.lit(0))
        halves = F.slice(hashes, 1, count), F.slice(hashes, step + 1, count)
        return F.zip_with(
            *halves, lambda left, right: left.bitwiseXOR(F.shiftleft(right, step))
        )

    hashes, width = F.transform(words, lambda word: F.hash(word)), 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        hashes, width = let(hashes, partial(combine_hashes, step)), width + step
    return hashes


def _count_repeated_ngram_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Only n-grams that share a hash are built and compared as strings, so collisions are harmless.
    """

    def extract_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0x7FFFFFFF).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def get_span_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, get_span_length), F.lit(0), lambda acc, x: acc + x
        )

    # Pack each n-gram into one sort key: hash in the high 32 bits, start position in the low 32.
    packed_keys = F.transform(
        hashes, lambda value, start: F.shiftleft(value.cast("long"), 32) + start
    )
    candidates = let(
        F.sort_array(packed_keys),
        partial(_filter_duplicate_keys, key=lambda x: F.shiftright(x, 32)),
    )
    ngrams = F.sort_array(F.transform(candidates, extract_ngram))
    repeated = let(
        ngrams, partial(_filter_duplicate_keys, key=lambda entry: entry.window)
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(repeated.start), count_covered_words)
    )


def _build_measures(
    text: Column, words: Column, lines: Column, hashes: Column
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words, hashes),
        "n_lines": F.size(lines),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def measure(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``source``, counts and ``base_failed`` per row.

    Words are split on ASCII whitespace, and lines without words are ignored. A text fails the base
    rules if it has fewer than 20 words (including null and empty texts) or if more than 30% of its
    words are in repeated 8-grams. ``extra_cols`` are passed through to the output.
    """
    text, words = or_empty("text"), F.col("words")
    text_hash = F.xxhash64(text).alias("text_hash")
    tokenized = docs.select(
        F.struct("doc_id", text_hash, "lang", "source", *extra_cols).alias("identity"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = _build_measures(F.col("text"), words, F.col("lines"), F.col("hashes"))
    with_counts = tokenized.withColumn("hashes", _window_hashes(words)).withColumn(
        "counts", counts
    )
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    metrics = with_counts.select("identity.*", expand_struct(F.col("counts")))
    return metrics.withColumn("base_failed", base_failed)


def _ratio(signal: Signal) -> Column:
    return F.try_divide(signal.measure, signal.per)


def sketch_signals(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a ``sketch`` per ``lang``, ``source`` and ``signal`` from texts passing the base rules.

    Texts are deduplicated within each group so that copies cannot skew the distribution.
    """
    ratios = F.create_map(
        *(part for s in signals for part in (F.lit(s.name), _ratio(s)))
    )
    metric_cols = sorted(
        {name for signal in signals for name in (signal.measure, signal.per)}
    )
    passed = metrics.filter(~F.col("base_failed"))
    distinct_texts = passed.select(
        "text_hash", "lang", "source", *metric_cols
    ).distinct()
    values = distinct_texts.select(
        "lang", "source", F.explode(ratios).alias("signal", "ratio")
    )
    return quantiles.build_sketches(
        values.dropna(subset="ratio"), ["lang", "source", "signal"], "ratio"
    )


def group_quartiles(sketches: DataFrame, min_texts: int = MIN_GROUP_TEXTS) -> DataFrame:
    """Map each signal to its lower and upper ``quartiles``, per ``group`` of language and source.

    A group with fewer than ``min_texts`` texts falls back to the merged sketches of its language
    or, if those are still too small, of the whole corpus.
    """

    def add_quartiles(df: DataFrame, output_col: str, min_count: int) -> DataFrame:
        sketch = F.col("sketch")
        lower, upper = (quantiles.quantile(sketch, q) for q in (0.25, 0.75))
        quartiles = F.struct(lower.alias("lower"), upper.alias("upper"))
        return df.withColumn(
            output_col, F.when(quantiles.size(sketch) >= min_count, quartiles)
        ).drop("sketch")

    # Struct comparison is null-safe on fields, so a null language or source forms its own group.
    sketches = sketches.withColumn("language", F.struct("lang"))
    language_sketches = quantiles.merge(sketches, ["language", "signal"])
    corpus_sketches = quantiles.merge(sketches, ["signal"])
    signal_quartiles = F.struct(
        "signal", F.coalesce("of_group", "of_language", "of_corpus")
    )
    return (
        add_quartiles(sketches, "of_group", min_texts)
        .join(
            add_quartiles(language_sketches, "of_language", min_texts),
            ["language", "signal"],
        )
        .join(F.broadcast(add_quartiles(corpus_sketches, "of_corpus", 1)), "signal")
        .groupBy(F.struct("lang", "source").alias("group"))
        .agg(F.map_from_entries(F.collect_list(signal_quartiles)).alias("quartiles"))
    )


def _is_outlier(signal: Signal, iqr_factor: float) -> Column:
    quartiles = F.col("quartiles")[signal.name]
    ratio = _ratio(signal)
    margin = F.greatest(
        iqr_factor * (quartiles["upper"] - quartiles["lower"]), F.lit(signal.margin)
    )
    too_high = ratio > quartiles["upper"] + margin
    too_low = ratio < quartiles["lower"] - margin
    return too_high | too_low if signal.two_sided else too_high


def _apply_quality_rules(
    df: DataFrame, signals: Sequence[Signal], iqr_factor: float, min_texts: int
) -> DataFrame:
    metrics = materialize(df)
    sketches = materialize(sketch_signals(metrics, signals))
    quartiles = materialize(group_quartiles(sketches, min_texts))
    outlier_signals = F.array(
        *(F.when(_is_outlier(signal, iqr_factor), signal.name) for signal in signals)
    )
    return (
        metrics.join(quartiles, F.struct("lang", "source") == F.col("group"), "left")
        .select(*metrics.columns, F.array_compact(outlier_signals).alias("far_out"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("far_out") == 0))
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_factor: float = SPREADS,
    min_texts: int = MIN_GROUP_TEXTS,
) -> DataFrame:
    """Return the :func:`measure` output plus outlier signals (``far_out``) and a ``kept`` flag.

    Also reads ``lang`` and ``source``, treating null as a regular value. Each threshold is offset
    from its quartile by ``iqr_factor`` times the IQR or by the signal's margin, whichever is
    larger. A value exactly on a threshold passes.
    """
    return _apply_quality_rules(measure(docs), signals, iqr_factor, min_texts)


def drop_low_quality_docs(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_factor: float = SPREADS,
    min_texts: int = MIN_GROUP_TEXTS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`. Duplicate rows get the same result.

    Each row is materialized with its metrics and joined only to the quartiles, one row per group.
    As long as that table is small enough for Spark to broadcast, no text is shuffled.
    """
    evaluated = _apply_quality_rules(
        measure(docs, F.struct("*").alias("row")), signals, iqr_factor, min_texts
    )
    return evaluated.filter("kept").select("row.*")
