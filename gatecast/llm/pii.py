"""Detect and redact PII using regex matching, checksum validation and context-word scoring.

Detection is a single projection of built-in functions and runs in near-linear time in text length.
Offsets are zero-based code point positions, and end offsets are exclusive.
"""

import re
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from gatecast.llm.columns import index_range, bind_once, null_to_empty, prefix_scan

SCORE_THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits passes the Luhn (mod 10) checksum."""

    def luhn_value(digit: Column, position: Column) -> Column:
        value = digit.try_cast("int") * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN passes the mod-97 checksum.

    With the first four characters moved to the end and letters read as 10 to 35, the remainder
    must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).try_cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(extract_digits(match)).between(min_digits, max_digits)


def _card_number_validator(min_digits: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_digits, 19)(match) & passes_luhn(
        extract_digits(match)
    )


def _is_valid_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_ipv6(match: Column) -> Column:
    n_groups = regexp_count(match, lit("[0-9A-Fa-f]+"))
    n_double_colons = regexp_count(match, lit("::"))
    has_valid_groups = when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )
    return has_valid_groups & ~match.contains(":::")


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one format of one ``kind`` of PII.

    Leftmost matches of ``pattern`` that pass the ``confirm`` validator get the base ``score``.
    A nearby context word from ``hints`` raises the score, and one from ``doubts`` lowers it. Spans
    from a ``core`` recognizer are always reported, regardless of score or overlap. ``needs`` is a
    cheap prefilter pattern that every match contains, so most texts skip the full search.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    hints: str = ""
    doubts: str = ""
    core: bool = False
    needs: str = "[0-9]"


# Context words for each kind of PII, in English, French, German and Spanish.
_EMAIL_CONTEXT_WORDS = "mail email e-mail contact courriel kontakt correo"
_IP_CONTEXT_WORDS = "ip ipv4 ipv6 host server client address adresse dirección"
_CARD_CONTEXT_WORDS = (
    "card visa mastercard amex credit debit payment carte karte kreditkarte tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone tel telephone call mobile cell fax téléphone tél telefon handy teléfono móvil"
_BANK_CONTEXT_WORDS = "iban account bank transfer compte konto cuenta"
_BIRTH_CONTEXT_WORDS = "born birth birthday dob né née naissance geboren geburtsdatum nacido nacida nacimiento"
# Context words that suggest a non-personal identifier, such as an order number.
_ITEM_CONTEXT_WORDS = (
    "order invoice serial isbn sku part tracking version build release"
)

# Country codes by IBAN length, from the IBAN registry. Matching the exact length keeps a trailing
# word such as BIC or EUR out of the match.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_COUNTRY_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
_GENERIC_IBAN_PATTERN = (
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        hints=_EMAIL_CONTEXT_WORDS,
        core=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        _is_valid_ipv4,
        _IP_CONTEXT_WORDS,
        _ITEM_CONTEXT_WORDS,
        core=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _card_number_validator(14),
        _CARD_CONTEXT_WORDS,
        _ITEM_CONTEXT_WORDS,
        core=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _digit_count_validator(10, 15),
        _PHONE_CONTEXT_WORDS,
        core=True,
    ),
    Recognizer(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        0.6,
        hints=_EMAIL_CONTEXT_WORDS,
        needs=r"[\[(]at[\])]",
    ),
    Recognizer(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        0.6,
        _is_valid_ipv6,
        _IP_CONTEXT_WORDS,
    ),
    # Catches a card number adjacent to other digits, where the full digit run fails validation.
    Recognizer(
        "card",
        r"\b(?:[0-9]{13,19}|[3-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        0.55,
        _card_number_validator(13),
        _CARD_CONTEXT_WORDS,
        _ITEM_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        0.55,
        hints=_PHONE_CONTEXT_WORDS,
        doubts=_ITEM_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\b[0-9](?:[ ./-]?[0-9])++\b",
        0.2,
        _digit_count_validator(7, 12),
        _PHONE_CONTEXT_WORDS,
        _ITEM_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_COUNTRY_IBAN_PATTERN}|{_GENERIC_IBAN_PATTERN})\b",
        0.9,
        passes_mod_97,
        _BANK_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.55,
        hints="ssn social security",
        doubts=_ITEM_CONTEXT_WORDS,
    ),
    Recognizer(
        "birth_date",
        r"\b(?:(?:[0-9]{1,2}[./-]){2}(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}(?:-[0-9]{2}){2})\b",
        0.2,
        hints=_BIRTH_CONTEXT_WORDS,
    ),
)

_SPANS_DDL = (
    "array<struct<start:int,rank:int,end:int,kind:string,score:double,core:boolean>>"
)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
) -> Column:
    """Return an array of ``(kind, start, end, score, core)`` structs for the PII in ``text``.

    Spans are sorted by start offset, then by the order of kinds in ``recognizers``. Core spans are
    always included. Other spans must score at least ``threshold`` and not be nested in another
    span. Null or empty text yields an empty array.
    """
    text = null_to_empty(text)
    kinds = list(dict.fromkeys(recognizer.kind for recognizer in recognizers))
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def find_candidates(prefilter_hits: Column) -> Column:
        span_arrays = [
            when(
                prefilter_hits[prefilters.index(recognizer.needs)],
                _find_recognizer_spans(text, recognizer, kinds.index(recognizer.kind)),
            )
            for recognizer in recognizers
        ]
        return flatten(array_compact(array(*span_arrays).cast(f"array<{_SPANS_DDL}>")))

    candidates = bind_once(
        array(*(text.rlike(pattern) for pattern in prefilters)), find_candidates
    )
    accepted_spans = F.filter(
        candidates, lambda span: span.core | (span.score >= threshold)
    )
    return transform(
        sort_array(_drop_nested_spans(accepted_spans)),
        lambda s: struct(
            *(s[f].alias(f) for f in ("kind", "start", "end", "score", "core"))
        ),
    )


def with_pii_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Add a ``pii`` column with the result of ``find_pii_spans`` for each row's text."""
    return docs.withColumn("pii", find_pii_spans("text", recognizers, threshold))


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Null text becomes empty."""
    text = null_to_empty(text)

    def build_redacted_text(inputs: Column) -> Column:
        def text_before_span(i: Column, end: Column) -> Column:
            start = coalesce(get(inputs.reach, i - 1), lit(0))
            segment = substring(inputs.wide, 4 * start + 1, 4 * (end - start))
            # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            extends_coverage = coalesce(span.end > get(inputs.reach, i - 1), lit(True))
            placeholder = when(
                extends_coverage, format_string("[%s]", upper(span.kind))
            )
            return concat_ws("", text_before_span(i, span.start), placeholder)

        redacted_prefix = array_join(transform(inputs.spans, redact_span), "")
        return concat(
            redacted_prefix, text_before_span(size(inputs.spans), F.length(text))
        )

    def apply_redaction(bound_spans: Column) -> Column:
        # UTF-32 is fixed width, so a segment can be sliced by offset without scanning the text.
        utf32_text = encode(text, "UTF-32").alias("wide")
        running_max_end = prefix_scan(bound_spans.end, greatest).alias("reach")
        inputs = struct(bound_spans.alias("spans"), running_max_end, utf32_text)
        return when(size(bound_spans) == 0, text).otherwise(
            bind_once(inputs, build_redacted_text)
        )

    return bind_once(spans, apply_redaction)


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the spans of one recognizer's validated matches.

    Splitting the text on the pattern gives each match's context, and a cumulative sum of gap and
    match lengths gives its end offset.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(i: Column, end: Column) -> Column:
            return struct(
                (end - F.length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
                lit(recognizer.core).alias("core"),
            )

        is_valid = recognizer.confirm or (lambda match: lit(True))
        valid_indices = F.filter(
            index_range(size(matches)), lambda i: is_valid(matches[i])
        )
        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        end_offsets = prefix_scan(segment_lengths, add)
        return bind_once(
            end_offsets,
            lambda ends: transform(valid_indices, lambda i: build_span(i, ends[i])),
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0,
            bind_once(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    return bind_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_size = lit(CONTEXT_CHARS)
    context = concat_ws(
        " ", right(text_before, context_size), left(text_after, context_size)
    )
    score = lit(recognizer.score)
    for context_words, sign in ((recognizer.hints, 1), (recognizer.doubts, -1)):
        if context_words:
            word_pattern = "|".join(map(re.escape, context_words.split()))
            has_context_word = context.rlike(rf"(?iU)\b(?:{word_pattern})\b")
            score += when(has_context_word, sign * CONTEXT_WEIGHT).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 6)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-core spans that are fully contained in another span."""

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_spans(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span.core
                | (i == 0)
                | (span.end > get(running_max_end, i - 1)),
            )

        return bind_once(prefix_scan(sorted_spans.end, greatest), filter_spans)

    spans_with_sort_key = transform(
        spans, lambda s: struct(s.start, -s.end, ~s.core, -s.score, s.alias("span"))
    )
    return bind_once(sort_array(spans_with_sort_key).span, drop_nested)
