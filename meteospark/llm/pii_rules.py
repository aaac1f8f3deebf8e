"""PII candidate patterns and the weak supervision labelers that vote on their matches.

All patterns use possessive or bounded quantifiers and match only at the start of a run of their characters, so
they run in linear time without growing the stack, even on a megabyte of digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    regexp_replace,
    reverse,
    sequence,
    when,
)

from meteospark.llm.expressions import let

# Gazetteers: common given and family names in English, German, French and Spanish, major email providers,
# and words that indicate a place, an organisation or a shared mailbox rather than a person.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    Francisco François Hans Isabelle James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen
    Karen Klaus Laura Linda Lucía Luis Manuel Maria María Marie Mary Michael Michel Monika Nathalie Nicolas
    Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González Johnson Jones Leroy López
    Martin Martínez Meyer Miller Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Smith Taylor Wagner
    Weber Williams Wilson
"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo"
PUBLIC_WORDS = """
    Airport Avenue Bank Bridge City College Commons Company Foundation Hospital Hotel Inc Institute License Ltd
    Museum Park Public River Road School Square States Station Street University
"""
SHARED_MAILBOXES = "admin contact info noreply postmaster sales support webmaster"

# Context words indicating that the following number or name does not refer to a person.
IMPERSONAL_CUES = "build chapter invoice isbn item order part release section serial sku timestamp tracking version"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SECRET_NAMES = "password passwd pwd secret token api_key apikey"
_NAME_CUES = "mr mrs ms dr prof herr frau mme monsieur madame sr sra dear contact signed author name"
_STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost matches of ``pattern`` that pass ``check``; texts that do not match ``trigger`` are
    skipped. If ``certain`` is set, candidates are always reported; otherwise the classifier must accept them.
    ``layout`` is a regex for the typical format of a real value, and ``cues`` are words that often precede one.
    """

    name: str
    trigger: str
    pattern: str
    layout: str | None
    cues: str
    check: Callable[[Column], Column] | None = None
    certain: bool = False


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 14 to 19 digits and a valid Luhn checksum."""

    def is_valid(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = reversed_digits.substr(position, lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(
            sequence(lit(1), length(reversed_digits)), lit(0), add_digit
        )
        return when(
            length(reversed_digits).between(14, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(reverse(_extract_digits(value)), is_valid)


PII_KINDS = (
    PiiKind(
        "email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        layout=r"[^@]{1,64}@.{1,250}\.[A-Za-z]{2,12}",
        cues="email mail mailto courriel correo contact",
        certain=True,
    ),
    PiiKind(
        "ip",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        layout=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
        cues="ip address host client login",
        check=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        certain=True,
    ),
    PiiKind(
        "card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        layout=r"[2-6][0-9]{3}(?:[\x20-]?[0-9]{4}){3}|3[47][0-9]{13}",
        cues="card visa mastercard amex karte carte tarjeta",
        check=_is_card_number,
        certain=True,
    ),
    PiiKind(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        layout=r"\+[1-9][0-9]{0,2}\x20?(?:\([0-9]{1,4}\))?(?:[\x20.-]?[0-9]){6,14}",
        cues="phone tel call mobile fax telefon téléphone teléfono",
        check=lambda value: length(_extract_digits(value)).between(10, 15),
        certain=True,
    ),
    PiiKind(
        "account",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9.+][0-9])[0-9]{11,18}+(?![0-9])",
        layout="[0-9]{16}",
        cues="account card konto compte cuenta",
        check=lambda value: ~_is_card_number(value),
    ),
    PiiKind(
        "local_phone",
        trigger="[0-9]",
        pattern=(
            r"[(0-9](?<![0-9+(].|[0-9)][\x20.-].)[0-9]{2,4}\)?"
            r"[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{4}(?![\x20-]?[0-9])"
        ),
        layout=r"\([2-9][0-9]{2}\) [0-9]{3}-[0-9]{4}",
        cues="phone tel call mobile fax telefon téléphone teléfono",
    ),
    PiiKind(
        "national_id",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        layout="(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        cues="ssn security taxpayer",
    ),
    PiiKind(
        "birth_date",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9./-].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./][12][0-9]{3})(?![0-9])",
        layout=None,
        cues="born birth birthday dob geboren né née nacido nacida",
    ),
    PiiKind(
        "address",
        trigger="[0-9]",
        pattern=rf"[0-9](?<![0-9].)[0-9]{{0,4}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_regex_alternation(_STREET_TYPES)}\b",
        layout=r"[1-9][0-9]* .+",
        cues="address lives resides deliver ship",
    ),
    PiiKind(
        "secret",
        trigger="[=:]",
        pattern=r"""[\w!#$%&*+/@-](?<=[=:].|[=:][\x20"'].|[=:]\x20["'].)[\w!#$%&*+/@-]{7,}+""",
        layout=None,
        cues=_SECRET_NAMES,
        check=lambda value: value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.startswith("//"),
    ),
    PiiKind(
        "name",
        trigger=r"\p{Lu}",
        pattern=(
            rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})(?!(?i:{_regex_alternation(_NAME_CUES)}) )"
            r"(\p{Lu}\p{Ll}++)(?: (?!\1\b)\p{Lu}\p{Ll}++){1,2}"
        ),
        layout=None,
        cues=_NAME_CUES,
    ),
)


def dispatch_by_kind(
    span: Column, rule: Callable[[PiiKind], Column | None], default: bool
) -> Column:
    """Evaluate ``rule`` for the span's kind, falling back to ``default`` if it has no condition for that kind."""
    conditions = ((kind_idx, rule(kind)) for kind_idx, kind in enumerate(PII_KINDS))
    cases = (
        when(span.kind == kind_idx, condition)
        for kind_idx, condition in conditions
        if condition is not None
    )
    return coalesce(*cases, lit(default))


def _follows_cue(span: Column, cues: str) -> Column:
    """Check whether a cue precedes the span with at most two short words in between."""
    return span.before.rlike(
        rf"(?iU)(?<!\p{{L}}){_regex_alternation(cues)}(?:\W+\w{{1,6}}){{0,2}}\W*\z"
    )


def _matches_format(span: Column) -> Column:
    return dispatch_by_kind(
        span,
        lambda kind: span.value.rlike(f"^(?:{kind.layout})$") if kind.layout else None,
        False,
    )


def _value_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.value.rlike(pattern)


# Labeler name -> (vote, predicate). A labeler votes when its predicate is true for the span.
# Predicates use the span's ``kind``, ``value``, and the context in ``before`` and ``after``.
LABELERS: dict[str, tuple[int, Callable[[Column], Column]]] = {
    "regex_checked": (
        1,
        lambda span: dispatch_by_kind(span, lambda kind: lit(kind.certain), False),
    ),
    "regex_layout": (1, _matches_format),
    "regex_random": (
        1,
        _value_matches("^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_]{16,}+$"),
    ),
    "regex_placeholder": (-1, _value_matches(r"([0-9xX*])\1{6}|12345678")),
    "gazetteer_given_name": (
        1,
        _value_matches(rf"(?iU)\b{_regex_alternation(GIVEN_NAMES)}[ ._]"),
    ),
    "gazetteer_family_name": (
        1,
        _value_matches(rf"(?iU)[ ._]{_regex_alternation(FAMILY_NAMES)}\b"),
    ),
    "gazetteer_mail_provider": (
        1,
        _value_matches(rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\."),
    ),
    "gazetteer_public": (
        -1,
        _value_matches(
            rf"^\p{{Lu}}.*\b{_regex_alternation(PUBLIC_WORDS)}\b|^{_regex_alternation(SHARED_MAILBOXES)}@"
        ),
    ),
    "context_cue": (
        1,
        lambda span: dispatch_by_kind(
            span, lambda kind: _follows_cue(span, kind.cues), False
        ),
    ),
    "context_impersonal": (-1, lambda span: _follows_cue(span, IMPERSONAL_CUES)),
    "context_glued": (
        -1,
        lambda span: span.before.rlike(r"[\p{L}/_]\z")
        | span.after.rlike(r"^[\p{L}/_]"),
    ),
}
