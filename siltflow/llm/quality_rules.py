"""Quality rules using only native Spark expressions: count heuristics and a likelihood ratio of hashed n-grams.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams and
bigrams are hashed into buckets. One multinomial over the buckets models trusted text, and another the raw corpus.
Each document is scored by the mean log ratio of its n-grams and compared to a fixed threshold, without resampling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
    zip_with,
)

from siltflow.llm.columns import (
    with_columns_evaluated_once,
    stash_input_columns,
    restore_input_columns,
    split_words,
)
from siltflow.operators.sizes import repartition_if_small

_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_log_ratio`` is in nats per n-gram. Text similar to the trusted corpus scores around 0 or slightly above.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, *, buckets: int = 1 << 16, prior: float = 10.0
) -> list[float]:
    """Estimate log(p_trusted / p_raw) for each bucket from the full ``text`` of every document.

    ``prior`` is a pseudo-count added to both a bucket's trusted count and the count expected from the raw corpus.
    Sparse buckets therefore stay near 0, as do all buckets if there is no trusted text. Counts are aggregated
    map-side, and one row per bucket is collected to the driver.
    """

    def explode_ngrams(docs: DataFrame, is_trusted: bool) -> DataFrame:
        hashed_df = _with_ngram_hashes(repartition_if_small(docs.select("text")))
        ngrams = explode(concat("unigrams", "bigrams"))
        return hashed_df.select(lit(is_trusted).alias("trusted"), ngrams.alias("gram"))

    counts = (
        explode_ngrams(raw, False)
        .union(explode_ngrams(trusted, True))
        .groupBy(_hash_bucket(col("gram"), buckets))
        .agg(
            count_if(~col("trusted")).alias("raw"), count_if("trusted").alias("trusted")
        )
        .collect()
    )
    trusted_per_raw = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    ratios = {
        bucket: (n_trusted + prior) / (n_raw * trusted_per_raw + prior)
        for bucket, n_raw, n_trusted in counts
    }
    return [math.log(ratios.get(bucket, 1.0)) for bucket in range(buckets)]


def apply_quality_rules(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags over the full ``text``. Null text is treated as empty.

    Adds the following columns, overwriting any with the same name:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once;
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``kept``: whether the base rules pass and ``log_ratio`` is at or above the threshold;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams, or 0 if it has none.

    Rows are evaluated independently, so duplicate rows get the same result and no shuffle by key is needed.
    """
    df = _with_ngram_hashes(
        stash_input_columns(repartition_if_small(docs), text=coalesce("text", lit("")))
    )
    df = with_columns_evaluated_once(df, windows=_extended("bigrams", _REPEAT_WINDOW))
    df = with_columns_evaluated_once(
        df, starts=F.slice(sequence(lit(0), size("windows")), 1, size("windows"))
    )
    df = with_columns_evaluated_once(
        df, by_hash=sort_array(arrays_zip("windows", "starts"))
    )
    df = with_columns_evaluated_once(
        df,
        lines=F.filter(
            split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": length("text") - length(regexp_replace("text", _SYMBOL, "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("by_hash")),
    }
    df = with_columns_evaluated_once(
        df,
        **{name: value.cast("long") for name, value in metrics.items()},
        log_ratio=_mean_log_ratio(concat("unigrams", "bigrams"), log_ratios),
    )
    too_short = col("n_words") < rules.min_words
    failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    flags = {
        "base_failed": failed,
        "kept": ~failed & (col("log_ratio") >= rules.min_log_ratio),
    }
    return restore_input_columns(df.withColumns(flags), *metrics, *flags, "log_ratio")


def _with_ngram_hashes(df: DataFrame) -> DataFrame:
    """Split ``text`` into ``words`` and add ``unigrams`` and ``bigrams`` as arrays of 64-bit hashes."""
    df = with_columns_evaluated_once(df, words=split_words(col("text")))
    df = with_columns_evaluated_once(
        df, unigrams=transform("words", lambda word: xxhash64(word))
    )
    return with_columns_evaluated_once(df, bigrams=_extended("unigrams", 2))


def _extended(prefix_col: str, n: int) -> Column:
    """Build n-gram hashes by combining each (n-1)-gram hash in ``prefix_col`` with the next word's hash."""
    count = greatest(size("unigrams") - (n - 1), lit(0))
    return zip_with(
        F.slice(prefix_col, 1, count),
        F.slice("unigrams", n, count),
        lambda a, b: xxhash64(a, b),
    )


def _hash_bucket(ngram: Column, buckets: int) -> Column:
    return pmod(ngram, lit(buckets)).cast("int")


def _mean_log_ratio(ngrams: Column, log_ratios: list[float]) -> Column:
    """Average the n-gram log ratios. The lookup table is one string of scaled integers that Catalyst constant-folds."""
    ratios_csv = ",".join(str(round(ratio * _STEPS_PER_NAT)) for ratio in log_ratios)
    lookup = split(lit(ratios_csv), ",").cast("array<long>")
    total = aggregate(
        ngrams,
        lit(0).cast("long"),
        lambda acc, ngram: acc + lookup[_hash_bucket(ngram, len(log_ratios))],
    )
    return total / _STEPS_PER_NAT / greatest(size(ngrams), lit(1))


def _count_repeated_words(sorted_windows: Column) -> Column:
    """Count the words covered by repeated windows. Windows are sorted by hash, so duplicates are adjacent."""

    def is_duplicate(window: Column, index: Column) -> Column:
        neighbours = (
            get(sorted_windows, index - 1)["windows"],
            get(sorted_windows, index + 1)["windows"],
        )
        return (window["windows"] == neighbours[0]) | (
            window["windows"] == neighbours[1]
        )

    starts = F.filter(sorted_windows, is_duplicate)["starts"]
    covered = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(_REPEAT_WINDOW))),
    )
    return size(array_distinct(flatten(covered)))
