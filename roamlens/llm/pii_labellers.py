"""PII kind definitions: candidate patterns and the labellers that vote on their matches.

Patterns use possessive quantifiers and only start at the beginning of a run. They match the same
text as their plain equivalents, but in linear time and without recursion on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    split,
    transform,
    when,
)

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """alice ana anna antonio barbara carlos carmen claire daniel david elizabeth emma
    hans james jane jean jennifer john jose josé juan julia laura linda maria maría marie mary
    michael patricia paul peter pierre robert sarah sophie susan thomas william""".split()
SURNAMES = """anderson becker bernard brown davis doe dubois durand fernandez fischer garcia garcía
    gonzalez johnson jones lopez martin martinez meyer miller moreau müller rodriguez sanchez
    schmidt schneider smith taylor wagner weber williams wilson""".split()
# Street suffixes and common top-level domains.
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square st street".split()
)
TOP_LEVEL_DOMAINS = "au ca ch com de edu es eu fr gov info io it net nl org uk".split()


class Candidate(NamedTuple):
    """A pattern match with a few characters of context on each side."""

    value: Column
    before: Column
    after: Column


Test = Callable[[Candidate], Column]


class Labeller(NamedTuple):
    """A labelling function with prior true and false positive rates."""

    name: str
    test: Test
    on_personal: float
    on_other: float


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are matches of `pattern` in texts that contain one of the characters in `needs`.
    Candidates that pass `validator` are always reported; the classifier decides on the rest.
    `share` is the prior probability that a candidate is PII.
    """

    name: str
    pattern: str
    needs: str
    share: float
    labellers: Sequence[Labeller]
    validator: Test | None = None


def _extract_digits(candidate: Candidate) -> Column:
    return regexp_replace(candidate.value, "[^0-9]", "")


def _has_valid_octets(candidate: Candidate) -> Column:
    return forall(
        split(candidate.value, r"\."), lambda octet: octet.cast("double") <= 255
    )


def _passes_luhn(candidate: Candidate) -> Column:
    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(split(_extract_digits(candidate), "")), compute_luhn_term)
    has_valid_checksum = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return length(_extract_digits(candidate)).between(13, 19) & has_valid_checksum


def _has_phone_length(candidate: Candidate) -> Column:
    return length(_extract_digits(candidate)).between(9, 15)


def _matches_pattern(pattern: str) -> Test:
    return lambda candidate: candidate.value.rlike(pattern)


def _first_word_in(gazetteer: Sequence[str]) -> Test:
    return lambda candidate: regexp_extract(lower(candidate.value), r"^\p{L}+", 0).isin(
        gazetteer
    )


def _last_word_in(gazetteer: Sequence[str]) -> Test:
    pattern = r"(?<!\p{L})\p{L}++$"
    return lambda candidate: regexp_extract(lower(candidate.value), pattern, 0).isin(
        gazetteer
    )


def _preceded_by(keywords: str) -> Test:
    prefix_pattern = rf"(?iu)\b(?:{keywords})(?:\W{{1,3}}(?:number|no|is|me|us|at|on|to)){{0,2}}\W{{0,3}}$"
    return lambda candidate: candidate.before.rlike(prefix_pattern)


def _make_cue_labeller(keywords: str) -> Labeller:
    return Labeller("cue", _preceded_by(keywords), 0.5, 0.002)


def _is_part_of_token(candidate: Candidate) -> Column:
    return concat(right(candidate.before, lit(1)), candidate.after).rlike(
        r"[\p{L}\p{N}_]"
    )


_PARTIAL_TOKEN_LABELLER = Labeller(
    "part of a longer token", _is_part_of_token, 0.01, 0.2
)
_SERIAL_CUE_LABELLER = Labeller(
    "other cue",
    _preceded_by("build|invoice|isbn|order|release|serial|sku|v|version"),
    0.002,
    0.3,
)

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        share=0.9,
        labellers=(
            Labeller("known domain", _last_word_in(TOP_LEVEL_DOMAINS), 0.9, 0.1),
            _make_cue_labeller("contact|courriel|correo|e-?mail|mailto|write"),
            _PARTIAL_TOKEN_LABELLER,
        ),
        validator=lambda candidate: lit(True),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="0-9",
        share=0.6,
        labellers=(
            Labeller("valid octets", _has_valid_octets, 0.9999, 0.3),
            _make_cue_labeller("address|client|host|ip|server"),
            _SERIAL_CUE_LABELLER,
            _PARTIAL_TOKEN_LABELLER,
        ),
        validator=_has_valid_octets,
    ),
    PiiKind(
        "card",
        # Candidates need at least 12 digits. Longer runs are still matched from their start.
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        needs="0-9",
        share=0.3,
        labellers=(
            Labeller("check digit", _passes_luhn, 0.995, 0.05),
            Labeller(
                "known issuer",
                _matches_pattern("^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
                0.9,
                0.3,
            ),
            _make_cue_labeller("amex|card|carte|karte|mastercard|tarjeta|visa"),
            _SERIAL_CUE_LABELLER,
            _PARTIAL_TOKEN_LABELLER,
        ),
        validator=_passes_luhn,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        share=0.6,
        labellers=(
            Labeller("length", _has_phone_length, 0.995, 0.1),
            _make_cue_labeller("call|fax|mobile|phone|tel|telefon|teléfono|téléphone"),
            _SERIAL_CUE_LABELLER,
            _PARTIAL_TOKEN_LABELLER,
        ),
        validator=_has_phone_length,
    ),
    PiiKind(
        "local_phone",
        r"(?:\([0-9]{3}\)\x20?|[0-9](?<![0-9].)[0-9]{2}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        needs="0-9",
        share=0.4,
        labellers=(
            Labeller("area in brackets", _matches_pattern(r"^\("), 0.5, 0.02),
            Labeller(
                "valid area", _matches_pattern(r"^\(?[2-9][0-9]{2}\D+[2-9]"), 0.98, 0.5
            ),
            _make_cue_labeller("call|fax|mobile|phone|tel|telefon|teléfono|téléphone"),
            _SERIAL_CUE_LABELLER,
            _PARTIAL_TOKEN_LABELLER,
        ),
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="0-9",
        share=0.5,
        labellers=(
            Labeller(
                "issued range",
                _matches_pattern("^(?!000|666|9)...-(?!00)..-(?!0000)"),
                0.99,
                0.5,
            ),
            _make_cue_labeller("ssn|social security|taxpayer"),
            _SERIAL_CUE_LABELLER,
            _PARTIAL_TOKEN_LABELLER,
        ),
    ),
    PiiKind(
        "address",
        r"[0-9](?<![0-9.+-].)[0-9]{0,4}+(?:\x20\p{Lu}\p{Ll}++){2,4}+",
        needs="0-9",
        share=0.1,
        labellers=(
            Labeller("street word", _last_word_in(STREET_WORDS), 0.9, 0.01),
            _make_cue_labeller("address|adresse|dirección|lives|ship"),
            _SERIAL_CUE_LABELLER,
            _PARTIAL_TOKEN_LABELLER,
        ),
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++\x20?[(\[]at[)\]]\x20?[a-z0-9-]++"
        r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)++",
        needs=r")\]",
        share=0.5,
        labellers=(
            Labeller("known domain", _last_word_in(TOP_LEVEL_DOMAINS), 0.9, 0.05),
            _make_cue_labeller("contact|courriel|correo|e-?mail|mailto|write"),
            _PARTIAL_TOKEN_LABELLER,
        ),
    ),
    PiiKind(
        "name",
        # Match the last two words of a capitalised run, since the first may just start the sentence.
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++\x20\p{Lu}\p{Ll}++(?!\x20\p{Lu}\p{Ll})",
        needs="",
        share=0.005,
        labellers=(
            Labeller("given name", _first_word_in(GIVEN_NAMES), 0.6, 0.03),
            Labeller("surname", _last_word_in(SURNAMES), 0.6, 0.03),
            Labeller(
                "title",
                _preceded_by("dear|dr|frau|herr|mme|mr|mrs|ms|name|señora?"),
                0.5,
                0.02,
            ),
            Labeller(
                "one word twice", _matches_pattern(r"^(\p{L}++) \1$"), 0.001, 0.05
            ),
            _PARTIAL_TOKEN_LABELLER,
        ),
    ),
)

# Features used by the span classifier in addition to the labeller votes.
SHAPE_FEATURES: Sequence[Test] = (
    lambda candidate: length(candidate.value) > 15,
    _matches_pattern(r"[\x20-]"),
    lambda candidate: candidate.before.rlike(r"(?:^|[.!?\n])\s*$"),
    lambda candidate: candidate.before.rlike(r"[:=]\s*$"),
)
