"""Document quality rules and boilerplate removal based on per-host line frequency.

Uses only built-in Spark expressions, so no Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from signalbox.llm.documents import (
    doc_id,
    has_word,
    let,
    split_lines,
    document_struct,
    document_text,
    remove_lines,
)
from signalbox.llm.tasks import checkpoint_and_count
from signalbox.operators.relational import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3

# ASCII whitespace other than space and line feed.
_OTHER_WHITESPACE = "\t\v\f\r"

# Number of low bits in an n-gram key that store its start index. The high bits store its hash.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering lines and documents.

    Attributes:
        min_words: A document with fewer words fails the base rules.
        max_repeat_percent: A document also fails if more than this percentage of its words are in
            repeated trigrams.
        max_line_documents: A line is boilerplate if it appears in more than this many of a host's
            documents and also exceeds ``max_line_percent``.
        max_line_percent: A line must appear in more than this percentage of a host's documents to
            be boilerplate.
        max_removed_percent: A document is rejected if more than this percentage of its characters
            are boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    max_line_documents: int = 3
    max_line_percent: float = 1
    max_removed_percent: float = 50


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, remove boilerplate and flag whether each document is ``kept``.

    Lines are compared after lowercasing, normalizing whitespace and replacing each number with 0.
    Identical texts from the same host count once, so a frequently fetched page is not mistaken for
    boilerplate. Rows with a null host form one group. Null or empty text has no words and fails.

    Returns:
        One row per input row: ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``,
        ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``, all computed on the original text;
        ``kept``, true if it passes the base rules and the boilerplate limit; ``n_removed_lines``
        and ``removed_chars``; and ``document``, the input row without its boilerplate lines.
    """
    text = document_text()
    host_hash = xxhash64(col(host).cast("string")).alias("host")
    page_key = struct(host_hash, xxhash64(text).alias("digest")).alias("page")
    removals, _ = checkpoint_and_count(
        _find_boilerplate(docs.select(page_key, text), rules)
    )

    metrics = _compute_text_metrics(
        docs.select(doc_id(), page_key, document_struct(), text)
    )
    n_words = col("n_words")
    removed_chars = zeroifnull("removed_chars")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    has_excess_boilerplate = 100 * removed_chars > rules.max_removed_percent * col(
        "n_chars"
    )
    return remove_lines(
        lookup_join(metrics, removals, "page", "left"), col("line_numbers")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~has_excess_boilerplate).alias("kept"),
        zeroifnull(array_size("line_numbers")).cast("long").alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        "document",
    )


def _find_boilerplate(pages: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``line_numbers`` and ``removed_chars`` of each ``page`` with boilerplate.

    Lines are shuffled only as hashes and are partially aggregated within each task, so large hosts
    and very common lines do not cause partition skew.
    """
    hashed_pages, _ = checkpoint_and_count(
        pages.select("page.*", _hash_lines(col("text")).alias("lines"))
    )
    lines = hashed_pages.select("host", "digest", inline("lines"))
    doc_count = count_distinct("digest")
    host_counts = hashed_pages.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line_hash").agg(doc_count.alias("documents"))
    line_counts = line_counts.filter(col("documents") > rules.max_line_documents)
    frequent_lines = lookup_join(line_counts, host_counts, "host").filter(
        100 * col("documents") > rules.max_line_percent * col("host_documents")
    )
    boilerplate = (
        lookup_join(lines, frequent_lines, ["line_hash", "host"], "left_semi")
        .groupBy("host", "digest")
        .agg(collect_set(struct("line_no", "chars")).alias("lines"))
    )
    removed_chars = aggregate(
        "lines.chars", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return boilerplate.select(
        struct("host", "digest").alias("page"),
        col("lines.line_no").alias("line_numbers"),
        removed_chars.alias("removed_chars"),
    )


def _hash_lines(text: Column) -> Column:
    """Return the ``line_no``, normalized ``line_hash`` and ``chars`` of each non-blank line."""

    def build_line_struct(line: Column, line_no: Column) -> Column:
        collapsed = when(
            line.contains("  "), regexp_replace(line, "  +", " ")
        ).otherwise(line)
        normalized = regexp_replace(lower(trim(collapsed)), "[0-9][0-9]*", "0")
        line_hash = xxhash64(normalized).alias("line_hash")
        line_struct = struct(
            line_no.alias("line_no"), line_hash, length(line).alias("chars")
        )
        return when(trim(line) != "", line_struct)

    return array_compact(
        transform(split_lines(_normalize_whitespace(text)), build_line_struct)
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character except line feed with a space."""
    normalized = reduce(
        lambda acc, c: replace(acc, lit(c), lit(" ")), _OTHER_WHITESPACE, text
    )
    has_other_whitespace = reduce(
        lambda acc, c: acc | text.contains(c), _OTHER_WHITESPACE, lit(False)
    )
    return when(has_other_whitespace, normalized).otherwise(text)


def _compute_text_metrics(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with the metrics that depend only on the text itself.

    Each intermediate array gets its own column because Spark skips codegen inside lambdas.
    """
    other_columns = [name for name in rows.columns if name != "text"]
    text = col("text")
    normalized = col("spaced")
    words = col("words")
    rows = (
        rows.withColumns({"spaced": _normalize_whitespace(text), "chars": length(text)})
        .withColumn("lines", F.filter(split_lines(text), has_word))
        .withColumn("parts", split(array_join(split_lines(normalized), " "), " "))
        .withColumns({"words": array_remove("parts", ""), "spaces": size("parts") - 1})
        .withColumn("keys", _sorted_ngram_keys(words))
    )
    candidate_ngrams = _sorted_ngrams(words, _candidate_repeat_starts(col("keys")))
    metrics = {
        "n_chars": col("chars"),
        "n_words": size(words),
        "word_chars": col("chars") - col("spaces"),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(candidate_ngrams, _count_words_in_repeats),
    }
    metrics_struct = struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )
    # A generator stops the optimizer from re-evaluating the metrics at every reference.
    return rows.select(*other_columns, inline(array(metrics_struct)))


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [get(words, start + n if n else start) for n in range(REPEAT_WINDOW_WORDS)]


def _sorted_ngram_keys(words: Column) -> Column:
    """Return sorted keys packing each n-gram's hash and start. Longs sort far faster than text."""

    def build_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*_ngram_at(words, start)), _START_BITS).bitwiseOR(
            start
        )

    num_ngrams = greatest(size(words) - (REPEAT_WINDOW_WORDS - 1), lit(0))
    return sort_array(transform(F.slice(words, 1, num_ngrams), build_key))


def _candidate_repeat_starts(keys: Column) -> Column:
    """Return the start indices of all repeated n-grams, plus a few from hash collisions."""

    def pair_if_same_hash(key: Column, next_key: Column) -> Column:
        is_same_hash = shiftright(key.bitwiseXOR(next_key), _START_BITS) == 0
        return when(is_same_hash, array(key, next_key)).otherwise(array())

    pairs = zip_with(keys, F.slice(keys, 2, size(keys)), pair_if_same_hash)
    candidate_keys = array_distinct(flatten(pairs))
    return transform(
        candidate_keys, lambda key: key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
    )


def _sorted_ngrams(words: Column, starts: Column) -> Column:
    """Return the ``words`` and ``start`` of the given n-grams, sorted to group duplicates."""

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(" ", *_ngram_at(words, start))
        return struct(ngram_text.alias("words"), start.alias("start"))

    return sort_array(transform(starts, build_ngram))


def _count_words_in_repeats(windows: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        previous_words, next_words = (
            get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (ngram["words"] == previous_words) | (ngram["words"] == next_words)

    def get_word_indices(ngram: Column) -> Column:
        return array(*(ngram["start"] + n for n in range(REPEAT_WINDOW_WORDS)))

    return size(
        array_distinct(
            flatten(transform(F.filter(windows, is_repeated), get_word_indices))
        )
    )
