"""PII kinds, their candidate span finders, and the three weak labelers that vote on each span.

A vote is 1 for PII, -1 for non-PII, and 0 to abstain. The *regex* labeler validates the format of a value,
the *gazetteer* checks part of it against a lookup list, and the *context* labeler checks the preceding words.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

# Gazetteers: common given names, capitalised words that are not personal names, and known identifier components.
GIVEN_NAMES = frozenset(
    """Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Claire Daniel David Elena Elizabeth Emma Fatima Hans
    James Jane Jean Jennifer John José Juan Julia Karl Laura Linda Luis Maria María Marie Mary Michael Mohammed Olga
    Patricia Paul Peter Pierre Priya Richard Robert Sarah Sofia Sophie Susan Thomas Ursula Wei William""".split()
)
TITLES = (
    "Dear",
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Señor",
    "Señora",
)
NON_NAME_WORDS = frozenset(
    "Avenue Church College Hospital Inc License Ltd Road School Street University".split()
)
STREET_WORDS = frozenset("Avenue Boulevard Drive Lane Road Street".split())
MAIL_DOMAINS = frozenset("com de edu es eu fr gov info io net org uk".split())
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
DIALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+44",
    "+49",
    "+52",
    "+55",
    "+81",
    "+86",
    "+91",
)
IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FI",
    "FR",
    "GB",
    "IE",
    "IT",
    "NL",
    "NO",
    "PL",
    "PT",
    "SE",
)
KEY_PREFIXES = ("AKIA", "ghp_", "sk_live_", "xoxb-")
NON_ROUTABLE_IP_PREFIXES = ("0.", "10.", "127.", "192.168.", "255.")
# Context words indicating that the following number or code is not PII.
NON_PII_CUES = frozenset(
    "build checksum commit invoice isbn model order serial sha sku tracking version".split()
)

_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3
_WORD = re.compile(r"[^\W\d_]+")
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"

Span = tuple[int, int]


def _abstain(_: str) -> int:
    return 0


@dataclass(frozen=True)
class PiiKind:
    """A PII category. For ``base`` kinds, values accepted by the regex labeler are always reported."""

    name: str
    find: Callable[[str], Iterable[Span]]
    cues: str
    regex: Callable[[str], int] = _abstain
    gazetteer: Callable[[str], int] = _abstain
    base: bool = False
    needs_digit: bool = True

    def votes(self, text: str, start: int, end: int) -> tuple[int, int, int]:
        value = text[start:end]
        return (
            self.regex(value),
            self.gazetteer(value),
            self._context(text[max(start - _CONTEXT_CHARS, 0) : start]),
        )

    def _context(self, left_context: str) -> int:
        """Vote according to the nearest cue word in the context window, or abstain if there is none."""
        for word in reversed(_WORD.findall(left_context.lower())[-_CONTEXT_WORDS:]):
            if word in NON_PII_CUES:
                return -1
            if word in self.cues.split():
                return 1
        return 0


def _make_span_finder(pattern: str) -> Callable[[str], Iterator[Span]]:
    """Return a function that yields the spans of the leftmost non-overlapping matches of ``pattern``."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[Span]:
    """Match each host, then scan left for the local part. A single regex would take quadratic time on long words."""
    scan_start = 0
    for host in _MAIL_HOST.finditer(text):
        start = scan_start + len(text[scan_start : host.start()].rstrip(_MAILBOX_CHARS))
        if start < host.start():
            yield start, host.end()
        scan_start = host.end() if start < host.start() else host.start()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _to_vote(is_valid: bool) -> int:
    return 1 if is_valid else -1


def _is_ip(value: str) -> bool:
    return all(
        len(part) < 3 or len(part) == 3 and part <= "255"
        for part in (p.lstrip("0") for p in value.split("."))
    )


def _is_card(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _vote_on_randomness(value: str) -> int:
    return int(
        all(
            re.search(pattern, value)
            for pattern in ("[a-z][0-9]", "[0-9][A-Z]", "[a-z][A-Z]")
        )
    )


def _vote_on_domain(value: str) -> int:
    return int(re.split(r"\W", value.lower())[-1] in MAIL_DOMAINS)


def _vote_on_name(value: str) -> int:
    words = value.split()
    return (
        -1
        if NON_NAME_WORDS.intersection(words)
        else int(not GIVEN_NAMES.isdisjoint(words[:-1]))
    )


_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_MAIL_CUES = "contact correo courriel email mail mailto write"

PII_KINDS = (
    PiiKind(
        "email",
        _find_emails,
        _MAIL_CUES,
        regex=lambda _: 1,
        gazetteer=_vote_on_domain,
        base=True,
        needs_digit=False,
    ),
    PiiKind(
        "ip",
        _make_span_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        "address client host ip login server",
        regex=lambda value: _to_vote(_is_ip(value)),
        gazetteer=lambda value: -value.startswith(NON_ROUTABLE_IP_PREFIXES),
        base=True,
    ),
    PiiKind(
        "card",
        _make_span_finder(r"[0-9](?:[ -]?[0-9])++"),
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        regex=lambda value: _to_vote(_is_card(value)),
        gazetteer=lambda value: int(
            value.startswith(CARD_PREFIXES) and len(_extract_digits(value)) in (15, 16)
        ),
        base=True,
    ),
    PiiKind(
        "phone",
        _make_span_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _PHONE_CUES,
        regex=lambda value: _to_vote(10 <= len(_extract_digits(value)) <= 15),
        gazetteer=lambda value: int(
            value.startswith(DIALLING_CODES) and 8 <= len(_extract_digits(value)) <= 15
        ),
        base=True,
    ),
    PiiKind(
        "local_phone",
        _make_span_finder(
            r"[(0-9](?<![\w+.-].)[0-9]{2,4}(?:\) ?|[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}\b"
        ),
        _PHONE_CUES,
        regex=lambda value: int(
            bool(re.fullmatch(r"(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}", value))
        ),
    ),
    PiiKind(
        "ssn",
        _make_span_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        "security social ssn",
        regex=lambda value: _to_vote(_is_social_security_number(value)),
    ),
    PiiKind(
        "iban",
        _make_span_finder(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        "account bank compte cuenta iban konto",
        regex=lambda value: _to_vote(_is_iban(value)),
        gazetteer=lambda value: int(value.startswith(IBAN_COUNTRIES)),
    ),
    PiiKind(
        "birth_date",
        _make_span_finder(
            r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
        "birth birthday born dob geboren nacida nacido née né",
    ),
    PiiKind(
        "street",
        _make_span_finder(rf"[0-9](?<!\w.)[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}"),
        "address lives resides",
        gazetteer=lambda value: int(not STREET_WORDS.isdisjoint(value.split())),
    ),
    PiiKind(
        "secret",
        _make_span_finder(
            r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"
        ),
        "apikey bearer key passwd password secret token",
        regex=_vote_on_randomness,
        gazetteer=lambda value: int(value.startswith(KEY_PREFIXES)),
    ),
    PiiKind(
        "name",
        _make_span_finder(
            rf"{_CAPITALISED}{''.join(f'(?<!{title})' for title in TITLES)}(?: {_CAPITALISED}){{1,2}}\b"
        ),
        " ".join([*TITLES, "name", "signed"]).lower(),
        gazetteer=_vote_on_name,
        needs_digit=False,
    ),
)
