"""Candidate PII span extraction, and the regex, gazetteer and context labelers that vote on each span.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). All patterns run in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

_CONTEXT_CHARS = 32


def _to_word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card_number(value: str) -> bool:
    """Return whether a value has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


@dataclass(frozen=True)
class PiiType:
    """A type of PII and the rules that the labelers use to detect it."""

    name: str
    # Regex for the standard format, and an optional validator for check digits or ranges.
    shape: str
    check: Callable[[str], bool] | None
    # Gazetteer: the regex that extracts tokens from a value, and the tokens that indicate PII or non-PII.
    part: str
    known: frozenset[str]
    harmless: frozenset[str]
    # Context words that typically precede a value of this type.
    cues: frozenset[str]
    # Whether non-PII text often has the same format, in which case format can only count as negative evidence.
    is_ambiguous: bool = False


EMAIL = PiiType(
    "email",
    shape=r"[\w.%+-]+(@| ?[\[(]at[\])] ?).+(\.|[\])] ?)[^\W\d]{2,}",
    check=None,
    part=r"[\w-]+",
    known=_to_word_set(
        "com org net edu gov de es fr uk gmail outlook hotmail yahoo icloud"
    ),
    harmless=_to_word_set("noreply no-reply postmaster png jpg gif svg"),
    cues=_to_word_set("email mail contact write reply from to courriel correo"),
)
IP = PiiType(
    "ip",
    shape=r"([0-9]{1,3}\.){3}[0-9]{1,3}|[23f][0-9a-f]{3}(:[0-9a-f]{0,4}){3,7}",
    check=lambda value: (
        (value.count(":") == 7 or value.count("::") == 1)
        if ":" in value
        else _is_ipv4_address(value)
    ),
    part=r"^[0-9a-f]+",
    known=_to_word_set("2001 2400 2600 2a00 fe80"),
    harmless=_to_word_set("0 127 255"),
    cues=_to_word_set("ip address host client login from adresse"),
)
CARD = PiiType(
    "card",
    shape=r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{5}",
    check=_is_card_number,
    part=r"^4|^[0-9]{2}",
    known=_to_word_set("4 22 23 24 25 26 27 34 35 36 37 51 52 53 54 55 60 62 64 65"),
    harmless=_to_word_set(""),
    cues=_to_word_set(
        "card visa mastercard amex credit debit paid karte carte tarjeta"
    ),
)
PHONE = PiiType(
    "phone",
    shape=r"(\+\d{1,3}[ .-]?)?(\(\d{2,4}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|(?=.{11})0\d{1,4}([ /]\d{2,8}){1,4}",
    check=lambda value: 10 <= len(_extract_digits(value)) <= 15,
    part=r"^\+[17]|^\+[0-9]{2}|^\(?8[0-9]{2}",
    known=_to_word_set("+1 +7 +31 +33 +34 +39 +41 +43 +44 +49 +52 +55 +61 +81 +86 +91"),
    harmless=_to_word_set("800 (800 888 (888"),
    cues=_to_word_set(
        "phone tel telephone call mobile cell fax telefon téléphone teléfono"
    ),
)
NATIONAL_ID = PiiType(
    "ssn",
    shape=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    check=lambda value: value[0] != "9" and value[4:6] != "00" and value[7:] != "0000",
    part=r"^[0-9]{3}",
    known=_to_word_set(""),
    harmless=_to_word_set("000 666"),
    cues=_to_word_set("ssn social security taxpayer"),
)
BANK_ACCOUNT = PiiType(
    "iban",
    shape=r"[a-z]{2}[0-9]{2} ?[a-z0-9]{4}[0-9 ]{8,}[a-z0-9 ]*",
    check=_is_iban,
    part=r"^[a-z]{2}",
    known=_to_word_set("at be ch de dk es fi fr gb ie it nl no pl pt se"),
    harmless=_to_word_set("xx"),
    cues=_to_word_set("iban account bank transfer konto compte cuenta"),
)
SECRET = PiiType(
    "secret",
    shape=r"akia[0-9a-z]{16}|(gh[opsu]|sk|xox[abp])[_-][\w-]{16,}|[0-9a-z]{32,64}",
    check=None,
    part=r"^akia|^[a-z]+(?=[_-])",
    known=_to_word_set("akia gho ghp ghs ghu sk xoxa xoxb xoxp"),
    harmless=_to_word_set("example dummy your"),
    cues=_to_word_set("token key secret password passwd bearer credential"),
    is_ambiguous=True,
)
PERSON = PiiType(
    "name",
    shape=r"[^\W\d]{2,} [^\W\d]{2,}",
    check=None,
    part=r"\w+",
    known=_to_word_set(
        """alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma hans
        james javier jean jennifer john josé juan julia klaus laura linda lucas maria marie mary michael patricia paul
        peter pierre richard robert sarah sophie stefan susan thomas ursula william
        bernard brown davis dubois fernández fischer garcía garcia gonzález johnson jones lópez martin martínez meyer
        miller moreau müller rodríguez schmidt schneider smith taylor weber williams wilson"""
    ),
    harmless=_to_word_set(
        "avenue city company general inc license ltd new public road states street the united university"
    ),
    cues=_to_word_set(
        "mr mrs ms dr prof name dear signed herr frau monsieur madame señor señora"
    ),
    is_ambiguous=True,
)
PII_TYPES = (EMAIL, IP, CARD, PHONE, NATIONAL_ID, BANK_ACCOUNT, SECRET, PERSON)

# Context words that typically precede a non-personal identifier.
_NEGATIVE_CUES = _to_word_set(
    "build checksum commit hash invoice isbn md5 order release serial sha sha1 sku tracking version"
)

_HAS_AT = re.compile("@")
_HAS_COLON = re.compile(":")
_HAS_DIGIT = re.compile("[0-9]")
_HAS_SPELLED_AT = re.compile(r"[\[(]at[\])]")
_HAS_TWO_CAPITALS = re.compile(r"[A-Z][^\W\d_A-Z]+ [A-Z]")
_HAS_KEY = re.compile("[0-9]|AKIA")

# Each entry is (PII type, prefilter, pattern); the cheap prefilter skips the pattern for most texts. A base pattern match
# that passes validation is PII regardless of the votes. The look-behinds skip start positions that cannot match.
_BASE_PATTERNS = (
    (
        EMAIL,
        _HAS_AT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    (IP, _HAS_DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    (CARD, _HAS_DIGIT, r"[0-9](?:[ -]?[0-9]++)++"),
    (PHONE, _HAS_DIGIT, r"\+[0-9][ ().0-9-]+[0-9]"),
)
_EXTENDED_PATTERNS = (
    (EMAIL, _HAS_AT, r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++"),
    (
        EMAIL,
        _HAS_SPELLED_AT,
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    (
        IP,
        _HAS_COLON,
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,6}:[0-9A-Fa-f]{1,4}",
    ),
    (
        PHONE,
        _HAS_DIGIT,
        r"(?:\([0-9]{2,4}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    ),
    (PHONE, _HAS_DIGIT, r"0(?<![0-9][ /.]?0)[0-9]{1,4}(?:[ /][0-9]{2,8}){1,4}"),
    (NATIONAL_ID, _HAS_DIGIT, r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    (
        BANK_ACCOUNT,
        _HAS_DIGIT,
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    ),
    (
        SECRET,
        _HAS_KEY,
        r"AKIA[0-9A-Z]{16}|(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{24,}+",
    ),
    (
        PERSON,
        _HAS_TWO_CAPITALS,
        r"(?!(?:Mr|Mrs|Ms|Dr|Prof|Dear|Herr|Frau) )[A-Z]\p{Ll}++ [A-Z]\p{Ll}++",
    ),
)
_COMPILED_PATTERNS = [
    (pii_type, prefilter, regex.compile(pattern), pattern_group is _BASE_PATTERNS)
    for pattern_group in (_BASE_PATTERNS, _EXTENDED_PATTERNS)
    for pii_type, prefilter, pattern in pattern_group
]
_PREFILTERS = {prefilter for _, prefilter, _, _ in _COMPILED_PATTERNS}
_MIN_SPAN_LENGTH = 6
_REPETITION_PATTERN = regex.compile(r"(\w{1,32}?)(?:\W?\1)++")


class CandidateSpan(NamedTuple):
    """A candidate PII match with its code point offsets, matched text and surrounding context."""

    kind: PiiType
    start: int
    end: int
    is_base: bool
    before: str
    value: str
    after: str


def candidates(text: str) -> Iterator[CandidateSpan]:
    """Yield the candidate spans from all patterns, deduplicated by PII type and offsets."""
    matched_prefilters = {
        prefilter for prefilter in _PREFILTERS if prefilter.search(text)
    }
    seen = set()
    for pii_type, prefilter, pattern, is_base_pattern in _COMPILED_PATTERNS:
        for match in pattern.finditer(text) if prefilter in matched_prefilters else ():
            (start, end), value = match.span(), match[0]
            is_base = is_base_pattern and (
                pii_type.check is None or pii_type.check(value)
            )
            if (is_base or len(value) >= _MIN_SPAN_LENGTH) and (
                pii_type.name,
                start,
                end,
            ) not in seen:
                seen.add((pii_type.name, start, end))
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                yield CandidateSpan(
                    pii_type, start, end, is_base, before, value, text[end : end + 2]
                )


def by_shape(span: CandidateSpan) -> int:
    """Regex labeler: vote on whether the span matches the standard format of its PII type."""
    if not re.fullmatch(span.kind.shape, span.value.lower()):
        return -1
    return int(not span.kind.is_ambiguous)


def by_check(span: CandidateSpan) -> int:
    """Regex labeler: validate check digits and ranges, abstaining if the PII type has no validator."""
    return 0 if span.kind.check is None else 1 if span.kind.check(span.value) else -1


def by_monotony(span: CandidateSpan) -> int:
    """Regex labeler: vote against placeholder values that consist of one short repeated substring."""
    return -bool(_REPETITION_PATTERN.fullmatch(span.value))


def by_gazetteer(span: CandidateSpan) -> int:
    """Gazetteer labeler: look up domains, issuers, country codes and names. Vote against names with no known token."""
    tokens = set(re.findall(span.kind.part, span.value.lower()))
    if tokens & span.kind.harmless:
        return -1
    return 1 if tokens & span.kind.known else -(span.kind is PERSON)


def by_cue(span: CandidateSpan) -> int:
    """Context labeler: vote according to the nearest positive or negative cue word before the span."""
    for word in reversed(re.findall(r"[^\W_]+", span.before.lower())):
        if word in span.kind.cues or word in _NEGATIVE_CUES:
            return 1 if word in span.kind.cues else -1
    return 0


def by_edges(span: CandidateSpan) -> int:
    """Context labeler: check token boundaries, voting against spans embedded in a longer word or number."""
    if re.search(r"(?:\w|[0-9][.-])\Z", span.before[-2:]) or re.match(
        r"\w|[.-][0-9]", span.after
    ):
        return -1
    return int(not span.kind.is_ambiguous)


LABELERS = (by_shape, by_check, by_monotony, by_gazetteer, by_cue, by_edges)
