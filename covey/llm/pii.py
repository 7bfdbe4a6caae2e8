"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context keywords raise
or lower their score. Each row is processed independently, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from covey.llm.expressions import (
    byte_slice,
    index_range,
    let,
    offsets,
    prefix_scan,
    span_fields,
)
from covey.llm.rows import select_texts

THRESHOLD = 0.5

_CUE_WEIGHT, _DOUBT_WEIGHT = 0.35, 0.3
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_MAX_CHAR_BYTES = 4

# Context keywords suggesting that a nearby number is not PII.
_NEGATIVE_CUES = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping candidates in texts that match the cheap prefilter regex ``clue``.
    Candidates that fail ``confirm`` are dropped without a retry. The rest start at ``score``, which is raised by nearby
    ``cues`` and lowered by negative cues. Spans from a ``base`` detector are reported regardless of score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]
    base: bool = False
    clue: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _array_sum(transform(_base36_values(reverse(digits)), luhn_value)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064)."""
    rotated = concat(substr(account, lit(5)), left(account, lit(4)))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(_base36_values(rotated), lit(0), update_remainder) == 1


def passes_routing_check(digits: Column) -> Column:
    """Check whether a US routing number's digits, with repeating weights 3, 7, 1, sum to a multiple of ten."""
    weights = array(lit(3), lit(7), lit(1))
    return (
        _array_sum(
            transform(
                _base36_values(digits), lambda digit, index: digit * weights[index % 3]
            )
        )
        % 10
        == 0
    )


def _base36_values(characters: Column) -> Column:
    """Return the base-36 value of each character, where A is 10 and Z is 35."""
    return transform(
        split(characters, ""), lambda character: conv(character, 36, 10).cast("int")
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda total, number: total + number)


def _always_true(_: Column) -> Column:
    return lit(True)


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] = _always_true
) -> Callable[[Column], Column]:
    def validate(span: Column) -> Column:
        digits = regexp_replace(span, "[^0-9]", "")
        return length(digits).between(min_digits, max_digits) & check(digits)

    return validate


def _is_ipv4_address(span: Column) -> Column:
    return forall(split(span, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_iban(span: Column) -> Column:
    account = replace(span, lit(" "))
    return length(account).between(15, 34) & passes_mod_97(account)


def _is_valid_ssn(span: Column) -> Column:
    return ~span.rlike("^(000|666|9)|-00-|-0000$")


_CARD_CUES = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_CUES = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_CUES = ("iban", "account", "bank", "konto", "compte", "cuenta")

# The lookbehinds and possessive quantifiers in the first three patterns do not affect matches. They keep the search
# linear on long runs of letters or digits, which would otherwise be rescanned at every position or overflow the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_true,
        0.8,
        ("mail", "email", "contact", "courriel", "correo"),
        base=True,
        clue="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        0.6,
        ("ip", "address", "host", "client", "server"),
        base=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_digit_validator(14, 19, passes_luhn),
        0.65,
        _CARD_CUES,
        base=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(10, 15),
        0.65,
        _PHONE_CUES,
        base=True,
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.85,
        _BANK_CUES,
    ),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
    Detector(
        "routing", r"\b[0-9]{9}\b", passes_routing_check, 0.25, ("routing", "aba")
    ),
    Detector("short_card", r"\b4[0-9]{12}\b", passes_luhn, 0.3, _CARD_CUES),
    Detector(
        "local_phone",
        r"(?<![\w+(-])(?<![0-9)][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _always_true,
        0.35,
        _PHONE_CUES,
    ),
)


def find_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every document; see :func:`pii_spans`. Null or empty text has no spans."""
    return select_texts(docs).select(
        "doc_id", pii_spans(col("text"), detectors, threshold).alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts and all other columns are unchanged.
    """

    def mask_text(text: Column) -> Column:
        return let(
            pii_spans(text, detectors, threshold),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans)),
        )

    return docs.withColumn(
        "text", coalesce(let(make_valid_utf8("text"), mask_text), "text")
    )


def pii_spans(
    text: Column,
    detectors: Sequence[Detector] = DETECTORS,
    threshold: float = THRESHOLD,
) -> Column:
    """Return an array of ``(kind, start, end, byte_start, byte_end, score, base)``, sorted by start, then detector.

    ``start`` and ``end`` are zero-based code point offsets, end exclusive. Spans of different kinds may overlap.
    """
    by_prefilter: dict[str, list[Column]] = {}
    for rank, detector in enumerate(detectors):
        by_prefilter.setdefault(detector.clue, []).append(
            _ranked_spans(text, detector, rank)
        )
    span_arrays = (
        when(text.rlike(prefilter), concat(*spans)).otherwise(array())
        for prefilter, spans in by_prefilter.items()
    )
    spans = transform(sort_array(concat(*span_arrays)), lambda ranked: ranked["span"])
    return F.filter(spans, lambda span: span["base"] | (span["score"] >= threshold))


def _ranked_spans(text: Column, detector: Detector, rank: int) -> Column:
    """Return one detector's validated spans, each prefixed with its ``(start, rank)`` sort key.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the matches and gaps.
    """

    def build_span(text_bytes: Column, bounds: Column, index: Column) -> Column:
        start = bounds[2 * index + 1]
        end = bounds[2 * index + 2]
        span = struct(
            lit(detector.kind).alias("kind"),
            *span_fields(start, end),
            _score_context(
                detector, _extract_context(text_bytes, start["bytes"], end["bytes"])
            ).alias("score"),
            lit(detector.base).alias("base"),
        )
        return struct(
            start["chars"].alias("start"), lit(rank).alias("rank"), span.alias("span")
        )

    def locate_matches(matches: Column) -> Column:
        valid_indices = F.filter(
            index_range(size(matches)), lambda index: detector.confirm(matches[index])
        )
        gaps = split(text, detector.pattern)
        interleaved = flatten(
            zip_with(
                gaps, matches, lambda gap, match: array(gap, coalesce(match, lit("")))
            )
        )

        def build_spans(text_bytes: Column) -> Column:
            return let(
                offsets(interleaved),
                lambda bounds: transform(
                    valid_indices, lambda i: build_span(text_bytes, bounds, i)
                ),
            )

        return when(size(matches) > 0, let(text.cast("binary"), build_spans)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _extract_context(text_bytes: Column, start: Column, end: Column) -> Column:
    """Return the text surrounding the span between byte offsets ``start`` and ``end`` of ``text_bytes``.

    The byte slices are wide enough that a multibyte character split at the outer edge falls outside the context.
    """
    before = byte_slice(
        text_bytes, greatest(start - _MAX_CHAR_BYTES * _CHARS_BEFORE, lit(0)), start
    )
    after = byte_slice(text_bytes, end, end + _MAX_CHAR_BYTES * _CHARS_AFTER)
    return concat_ws(
        " ", right(before, lit(_CHARS_BEFORE)), left(after, lit(_CHARS_AFTER))
    )


def _score_context(detector: Detector, context: Column) -> Column:
    def score_cues(cues: Sequence[str], weight: float) -> Column:
        has_cue = (
            context.rlike(rf"(?iU)\b(?:{'|'.join(cues)})\b") if cues else lit(False)
        )
        return when(has_cue, weight).otherwise(0.0)

    score = (
        detector.score
        + score_cues(detector.cues, _CUE_WEIGHT)
        - score_cues(_NEGATIVE_CUES, _DOUBT_WEIGHT)
    )
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    def replace_spans(text_bytes: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            gap = byte_slice(text_bytes, max_ends[index], span["byte_start"])
            is_first = span["byte_start"] >= max_ends[index]
            return when(is_first, concat(gap, lit("["), upper(span["kind"]), lit("]")))

        tail = byte_slice(text_bytes, element_at(max_ends, -1), length(text_bytes))
        return concat_ws("", transform(spans, render_segment), tail)

    running_max_ends = prefix_scan(
        transform(spans, lambda span: span["byte_end"].cast("long")), greatest
    )
    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            running_max_ends, lambda max_ends: replace_spans(text_bytes, max_ends)
        ),
    )
