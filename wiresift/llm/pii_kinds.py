"""PII types, with their candidate span patterns and labeling rules.

Patterns are Java regexes. Quantifiers are possessive or bounded, and matches start only at the
beginning of a run of their first character, so very long texts match in linear time without deep
recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiresift.functions.columns import let

# Gazetteers for English, German, French and Spanish text.
GIVEN_NAMES = (
    "Alice Andreas Anna Antoine Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David "
    "Elena Elizabeth Emily Emma François Hans Isabel Jacques James Jane Javier Jean Jennifer John "
    "José Juan Julia Jürgen Klaus Laura Linda Louis Lucía Lukas Manuel Maria María Marie Mary "
    "Michael Monika Nathalie Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan "
    "Susan Thomas Ursula William Wolfgang"
)
NOT_NAMES = (
    "The A An And For In Of On This That To Der Die Das Und Le La Les De Des Du Et El Los Del Que "
    "New North South East West San Saint University Street Avenue Road Bank Company General Public "
    "License Inc Ltd"
)
TOP_LEVEL_DOMAINS = "com org net edu gov info io uk de at ch fr be es mx"
CALLING_CODES = "1 32 33 34 41 43 44 49 52"
IBAN_COUNTRIES = "AT BE CH DE ES FR GB IE IT LU NL PL PT"
STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court Place"
KEY_PREFIXES = "AKIA ASIA ghp_ gho_ glpat- sk_live_ xoxb- xoxp-"
# Context words indicating that the following number is a non-personal identifier.
NON_PII_CUES = (
    "version release build order invoice isbn serial part section commit checksum"
)


def regex_alternation(words: str) -> str:
    """Build a regex that matches any of the space-separated ``words``."""
    return f"(?:{'|'.join(words.split())})"


@dataclass(frozen=True)
class SpanProposer:
    """A pattern for candidate spans of one PII ``kind``, with the rules used to label them.

    ``check`` is the format validator. ``known`` and ``excluded`` are the positive and negative
    gazetteer patterns, and ``cues`` are context words that may precede a true match. For a ``base``
    proposer, validation alone decides the result. ``hint`` is a cheap prefilter regex: texts that
    do not match it are skipped.
    """

    kind: str
    pattern: str
    cues: str
    check: Callable[[Column], Column] | None = None
    known: str | None = None
    excluded: str | None = None
    hint: str = "[0-9]"
    base: bool = False


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: octet.rlike(r"\A0*(?:25[0-5]|2[0-4]\d|1?\d?\d)\z")
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (index % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_digits(value), is_valid_number)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_mod97
        )
        == 1
    )


def _looks_random(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) >= 2


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_MAIL_CUES = "mail email e-mail courriel correo contact kontakt write"
_PHONE_CUES = "phone tel telephone telefon téléphone teléfono mobile cell fax call"
_HOST_CUES = "ip address adresse dirección host client login"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"

PROPOSERS = (
    SpanProposer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        check=lambda value: F.lit(True),
        known=rf"(?i)\.{regex_alternation(TOP_LEVEL_DOMAINS)}\z",
        hint="@",
        base=True,
    ),
    SpanProposer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _HOST_CUES,
        check=_is_ipv4,
        base=True,
    ),
    SpanProposer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "card visa mastercard amex karte kreditkarte carte tarjeta",
        check=_is_card,
        known=r"\A(?:4|5[1-5]|3[47]|6011)[0-9 -]{12}",
        base=True,
    ),
    SpanProposer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        check=_is_phone,
        known=rf"\A\+{regex_alternation(CALLING_CODES)}",
        base=True,
    ),
    SpanProposer(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _MAIL_CUES,
        check=lambda value: value.rlike(r"[A-Za-z]{2}\z"),
        known=rf"(?i)\b{regex_alternation(TOP_LEVEL_DOMAINS)}\z",
        hint=r"[\[(]at[\])]",
    ),
    SpanProposer(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        _HOST_CUES,
        check=lambda value: value.contains("::")
        | (F.regexp_count(value, F.lit(":")) == 7),
        known=r"\A[23]\p{XDigit}{3}:",
        hint=":",
    ),
    SpanProposer(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        _PHONE_CUES,
        check=lambda value: _digits(value).rlike(r"\A(?:0|[2-9][0-9]{2}[2-9])"),
        excluded=r"\A\(?8(?:00|33|44|55|66|77|88)",
    ),
    SpanProposer(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        "ssn social security taxpayer",
        check=lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|0000\z"),
    ),
    SpanProposer(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        "iban account konto compte cuenta",
        check=_is_iban,
        known=rf"\A{regex_alternation(IBAN_COUNTRIES)}",
    ),
    SpanProposer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        "token secret key api_key apikey password passwort bearer credential",
        check=_looks_random,
        known=rf"\A{regex_alternation(KEY_PREFIXES)}",
    ),
    SpanProposer(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}+(?: {_CAPITALISED}){{2,4}}+",
        "address lives live living resides residing",
        known=rf" {regex_alternation(STREET_TYPES)}\z",
    ),
    SpanProposer(
        "name",
        rf"{_CAPITALISED}(?<!\b(?:Dear|Mr|Mrs|Ms|Dr|Herr|Frau)) {_CAPITALISED}",
        "mr mrs ms dr prof dear name named herr frau mme monsieur madame sr sra señor señora",
        known=rf"\A{regex_alternation(GIVEN_NAMES)} ",
        excluded=rf"(?U)\b{regex_alternation(NOT_NAMES)}\b|\A(\S+) \1\z",
        hint=" ",
    ),
)
KINDS = tuple(dict.fromkeys(proposer.kind for proposer in PROPOSERS))
