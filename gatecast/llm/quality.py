"""Threshold-based text quality rules, compiled into a single projection without UDFs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gatecast.llm.columns import (
    index_range,
    has_word,
    bind_once,
    null_to_empty,
    shingle,
    words,
)
from gatecast.llm.documents import with_struct_fields

# The most common function words in each language supported by the stop-word rule.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on that the this to was with",
    "fr": "au avec dans de des du en est et la le les ou par pas pour que qui sur un une",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
}

REPEAT_WINDOW = 3
_NON_LATIN_PATTERN = r"[^\x00-\u024F\u2000-\u206F]"


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on ``count``, or on the ratio ``count / per`` if ``per`` is set.

    ``count`` and ``per`` are field names from ``text_counts``. The rule passes if either value is
    null or the denominator is zero.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, counts: Column) -> Column:
        value = counts[self.count]
        if self.per is not None:
            value = try_divide(value, counts[self.per])
        too_low = value < lit(self.at_least).cast("double")
        too_high = value > lit(self.at_most).cast("double")
        return coalesce(too_low | too_high, lit(False))


QUALITY_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("few_letters", "n_letterless_words", per="n_words", at_most=0.3),
    QualityRule("shouting", "n_upper_words", per="n_words", at_most=0.5),
    QualityRule("repeated_lines", "dup_line_chars", per="n_text_chars", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def text_counts(
    text: Column | str,
    stop_words: Sequence[str] | None = None,
    language: Column | None = None,
) -> Column:
    """Return a struct of the whole-text counts used by the rules. Null text is treated as empty.

    Lines without a word are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    ``stop_words`` must be lowercase and defaults to all languages in ``STOP_WORDS``. With that
    default, ``n_stop_words`` is null if ``language`` is unsupported or the text is mostly in a
    non-Latin script, because the lists do not apply.
    """
    text, is_unsupported = null_to_empty(text), lit(False)
    if stop_words is None:
        is_unsupported = _is_unsupported_language(text, lit(language).cast("string"))
        stop_words = sorted(
            {word for word_list in STOP_WORDS.values() for word in word_list.split()}
        )

    def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def is_stop_word(word: Column) -> Column:
        is_short = length(word) <= max(map(len, stop_words), default=0)
        return is_short & lower(word).isin(list(stop_words))

    def regex_predicate(pattern: str) -> Callable[[Column], Column]:
        """Skip the regex for words starting with a-z (most words), which ``pattern`` must not match."""
        return lambda word: ((word < "a") | (word >= "{")) & word.rlike(pattern)

    def count_chars(items: Column) -> Column:
        return length(array_join(items, ""))

    def compute_counts(parsed: Column) -> Column:
        tokens, lines = parsed.words, parsed.lines
        n_stop_words = count_where(tokens, is_stop_word)
        counts = {
            "n_words": size(tokens),
            "word_chars": count_chars(tokens),
            "n_text_chars": length(text),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_stop_words": when(is_unsupported, None).otherwise(n_stop_words),
            "n_letterless_words": count_where(tokens, regex_predicate(r"^\P{L}*+\z")),
            "n_upper_words": count_where(tokens, regex_predicate(r"^\P{L}*+\p{Lu}{2}")),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]")
            ),
            "n_ellipsis_lines": count_where(lines, _ends_with_ellipsis),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: has_word(line))
    return bind_once(
        struct(words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def evaluate_quality(
    text: Column | str,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] | None = None,
    language: Column | None = None,
) -> Column:
    """Return a struct of ``counts``, ``broken_rules`` (failed rule names) and the ``kept`` flag."""

    def apply_rules(counts: Column) -> Column:
        rule_results = array(*(when(rule.broken(counts), rule.name) for rule in rules))
        failed_rules = array_compact(rule_results.cast("array<string>"))
        passed = size(failed_rules) == 0
        return struct(
            counts.alias("counts"),
            failed_rules.alias("broken_rules"),
            passed.alias("kept"),
        )

    return bind_once(text_counts(text, stop_words, language), apply_rules)


def with_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``evaluate_quality`` fields as columns. Null or empty text fails ``too_short``.

    The optional ``lang`` column supplies each text's language code, such as ``de``.
    """
    return with_struct_fields(
        docs, evaluate_quality("text", rules, stop_words, _get_language_column(docs))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Duplicate rows are evaluated independently."""
    return docs.filter(
        evaluate_quality("text", rules, stop_words, _get_language_column(docs)).kept
    )


def _get_language_column(docs: DataFrame) -> Column | None:
    return col("lang") if "lang" in docs.columns else None


def _is_unsupported_language(text: Column, language: Column) -> Column:
    n_letters, n_latin = (
        regexp_count(text, lit(pattern)) for pattern in (r"\p{L}", r"\p{IsLatin}")
    )
    is_mostly_non_latin = text.rlike(_NON_LATIN_PATTERN) & (2 * n_latin < n_letters)
    return (
        ~language.rlike(rf"(?i)^(({'|'.join(STOP_WORDS)})([-_].*)?)?$")
        | is_mostly_non_latin
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(r"(\.\.\.|…)\s*+\z")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Each n-gram is first packed into a long, with its hash in the high bits and its position in the
    low bits. Only the few with matching hashes are then expanded to text and compared exactly.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def filter_duplicates(sorted_items: Column) -> Column:
            def matches_neighbor(item: Column, i: Column) -> Column:
                return key(item).isin(
                    key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
                )

            return F.filter(sorted_items, matches_neighbor)

        return bind_once(sort_array(items), filter_duplicates)

    def pack_ngram(position: Column) -> Column:
        ngram_hash = xxhash64(
            *(get(tokens, position + offset) for offset in range(REPEAT_WINDOW))
        )
        return shiftleft(ngram_hash, 32) + position

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            shingle(tokens, position, REPEAT_WINDOW).alias("words"),
            position.alias("at"),
        )

    packed_ngrams = transform(
        index_range(size(tokens) - (REPEAT_WINDOW - 1)), pack_ngram
    )
    candidates = transform(
        find_duplicates(packed_ngrams, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    positions = transform(
        find_duplicates(candidates, lambda ngram: ngram.words),
        lambda ngram: sequence(ngram.at, ngram.at + (REPEAT_WINDOW - 1)),
    )
    return size(array_distinct(flatten(positions)))
