"""Heuristic quality rules, defined as thresholds and compiled to one projection of built-ins."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from dialstar.functions.columns import ColumnLike, any_of
from dialstar.llm.corpus import (
    SPACE,
    WORD,
    let,
    null_to_empty,
    read_table,
    with_struct_fields,
    split_words,
)

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with you
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_BULLET_LINE = f"^{SPACE}*+[-*•‣◦▪]"
_ELLIPSIS_LINE = rf"(\.\.\.|…){SPACE}*+\z"


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the metric ``measure``, or on its ratio to the metric ``per``.

    The rule passes if the denominator is zero or the text has fewer than ``from_words`` words.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a :func:`text_metrics` struct violates the rule. Never null."""
        value = metrics[self.measure]
        if self.per:
            value = try_divide(value, metrics[self.per])
        violations = [value < self.at_least] if self.at_least is not None else []
        violations += [value > self.at_most] if self.at_most is not None else []
        return (metrics["n_words"] >= self.from_words) & any_of(violations).eqNullSafe(
            True
        )


# Minimum requirements for any text, regardless of language, content type or use case.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", at_most=0.2),
)

# Prose heuristics, based on Rae et al., "Scaling Language Models" (2021), appendix A.
PROSE_RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", at_least=3, at_most=12, from_words=20
    ),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_letters", "n_letter_words", "n_words", at_least=0.7),
    QualityRule(
        "few_stop_words", "n_stop_words", "n_words", at_least=0.02, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, from_words=50
    ),
)


def with_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = BASE_RULES + PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: ColumnLike = "text",
) -> DataFrame:
    """Add the :func:`text_metrics` fields, ``failed_rules`` and ``kept`` (true if no rule failed).

    Each row is evaluated independently on its full text, without a shuffle. A null or empty text
    has 0 for every metric, so it fails ``too_short``. Existing columns are preserved unless a new
    column has the same name.
    """

    def apply_rules(metrics: Column) -> Column:
        names = array(*(when(rule.is_broken(metrics), rule.name) for rule in rules))
        failed = array_compact(names.cast("array<string>"))
        return metrics.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(docs, let(text_metrics(text, stop_words), apply_rules))


def text_metrics(text: ColumnLike, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the metrics available to rules. Lines without words are not counted.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated 5-gram, including its first occurrence.
    """
    text = null_to_empty(text)

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_letter_words": _count_matches(words, r"\p{L}"),
            "n_stop_words": size(
                F.filter(words, lambda w: lower(w).isin(*sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matches(lines, _BULLET_LINE),
            "n_ellipsis_lines": _count_matches(lines, _ELLIPSIS_LINE),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    parts = struct(split_words(text).alias("words"), nonblank_lines.alias("lines"))
    return let(parts, lambda parsed: compute_metrics(parsed["words"], parsed["lines"]))


def _count_matches(strings: Column, pattern: str) -> Column:
    return size(F.filter(strings, lambda string: string.rlike(pattern)))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated n-gram. Sorting keeps this O(n log n) for any length."""

    def build_ngram(start: Column) -> Column:
        # Within a lambda, ``slice`` would copy the whole array each time.
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def find_repeated_starts(ordered: Column) -> Column:
        def start_if_repeated(entry: Column, i: Column) -> Column:
            matches = (
                get(ordered, i + step)["window"] == entry["window"] for step in (-1, 1)
            )
            return when(any_of(matches), entry["start"])

        return sort_array(array_compact(transform(ordered, start_if_repeated)))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_repeats(grams: Column) -> Column:
        entries = transform(
            grams, lambda g, i: struct(g.alias("window"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(entries), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(grams)) < size(grams), n_repeated).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    return when(size(words) > REPEAT_WINDOW, let(ngrams, count_repeats)).otherwise(0)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failed rules and ``kept`` flag."""
    evaluated = with_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_rule_names = array(*(lit(rule.name) for rule in BASE_RULES))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )
