"""Text quality counts and ratios, computed with built-in Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from airshed.operators.joins import ensure_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Numerator and denominator of each ratio. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(
    docs: DataFrame, keep_cols: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols`, the counts below and the `RATIOS` for each row of `docs`.

    Words are split on ASCII whitespace. Null text is treated as empty, so all its metrics are 0.

    - `n_words`, `n_distinct_words`: word counts; `word_chars`: code points in words;
    - `n_symbols`: characters matching `SYMBOL_PATTERN`; `n_capitals`: uppercase letters;
    - `n_lines`: non-blank lines; `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words in five-word windows that occur more than once in the text.
    """
    text = coalesce("text", lit(""))
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    # The generator stops the optimizer from inlining the tokenization into every expression below.
    parsed = ensure_parallelism(
        docs.select(struct(*keep_cols).alias("carried"), "text")
    ).select("carried", inline(array(parts)))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_distinct_words": size(array_distinct("words")),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
    }
    counts_struct = struct(
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    return parsed.select("carried.*", inline(array(counts_struct))).withColumns(
        {name: zeroifnull(try_divide(*terms)) for name, terms in RATIOS.items()}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    A cheap hash check rules out most texts, so windows are only sorted when hashes repeat.
    """
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_windows - 1)

    def window_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    hashes = transform(starts, lambda start: xxhash64(*window_at(start)))
    windows = transform(
        starts,
        lambda i: struct(concat_ws(" ", *window_at(i)).alias("text"), i.alias("start")),
    )
    # Bind both sorted arrays to lambda arguments so they are computed once, not once per element.
    duplicate_starts = transform(array(sort_array(windows)), _duplicate_window_starts)
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(transform(duplicate_starts, _count_covered_words)[0])
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            *[get(windows, index + step)["text"] for step in (-1, 1)]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, n: acc + n)
