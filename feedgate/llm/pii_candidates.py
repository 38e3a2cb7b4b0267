"""Extract potential PII spans from text and define the labeling functions that vote on them.

*Base* spans match strict rules and are always treated as PII. *Candidates* match looser rules. Pattern, gazetteer and
context labelers each vote positive (1), vote negative (-1) or abstain (0). All patterns run in linear time.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "credential", "name")

# Context keywords that typically precede each kind of PII.
CUES = {
    "email": "address contact email mail reach write",
    "ip": "address client connected host ip login",
    "card": "amex card credit debit mastercard paid visa",
    "phone": "call cell contact fax mobile phone reach tel telephone",
    "national_id": "insurance passport security social ssn taxpayer",
    "iban": "account bank iban pay transfer",
    "credential": "api apikey key passwd password pwd secret token",
    "name": "contact dear dr miss mr mrs ms name named patient prof regards signed sincerely",
}
# Keywords that precede or appear in non-personal names and identifiers.
IMPERSONAL_WORDS = frozenset(
    "airport avenue build chapter commit company foundation hospital inc invoice isbn item license ltd model museum "
    "order page part price release section serial sku street ticket total tracking university version".split()
)
GIVEN_NAMES = frozenset(
    "ahmed aisha alex ali alice ana anna antonio carlos carmen chen daniel david elena elizabeth emily emma fatima "
    "francois hans hiroshi ivan james jane jean jennifer john jose juan julia laura linda lucas maria marie mary "
    "michael mohammed olga olivia omar patricia paul peter pierre priya raj robert sarah sofia susan thomas wei "
    "william yuki".split()
)
MAIL_DOMAIN_WORDS = frozenset(
    "com de edu es fr gmail gov hotmail net org outlook uk yahoo".split()
)
PLACEHOLDERS = frozenset(
    "changeme dummy false none null password placeholder redacted required true xxxxxxxx".split()
)
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-")

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RUN = re.compile(r"[0-9+(][0-9+ ().-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_STANDALONE_TEMPLATE = r"(?<![\w.+-])(?<![0-9] )(?:{})(?!\w|[ .-][0-9])"
_NUMERIC_CANDIDATE_PATTERNS = {
    "national_id": re.compile(
        _STANDALONE_TEMPLATE.format(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
    ),
    "card": re.compile(_STANDALONE_TEMPLATE.format(r"[0-9]{4}(?:[ .-][0-9]{4}){3}")),
    "phone": re.compile(
        _STANDALONE_TEMPLATE.format(
            r"(?:\([0-9]{2,4}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}"
        )
    ),
}
_OBFUSCATED_AT_DOMAIN = re.compile(
    r"[\[(]at[\])] ?[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,4}"
)
_OBFUSCATED_LOCAL_PART = re.compile(r"[\w.+-]+ ?\Z")
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?(?!//)([\w/+!@#$%^&*-]{8,}+)""")
_KEY = re.compile(rf"(?:{'|'.join(KEY_PREFIXES)})[\w-]{{12,}}+")
_CAPITALISED = re.compile(
    r"[A-Z](?<!\w.)(?:(?P<iban>[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"
    r"|(?P<name>[a-zß-ÿ]++(?: [A-Z][a-zß-ÿ]++)++))(?!\w)"
)
_LETTERS = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4


class Span(NamedTuple):
    """A PII kind and its ``[start, end)`` range, in code points."""

    kind: str
    start: int
    end: int


class Mention(NamedTuple):
    """Labeler input: a span's ``kind``, ``text`` and ``words``, plus the context words ``before`` it, in text order."""

    kind: str
    text: str
    words: list[str]
    before: list[str]

    @classmethod
    def at(cls, text: str, span: Span) -> Mention:
        """Build a mention from a span and its document text."""
        context_words = _LETTERS.findall(
            text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start].lower()
        )
        span_text = text[span.start : span.end]
        return cls(
            span.kind,
            span_text,
            _LETTERS.findall(span_text.lower()),
            context_words[-_CONTEXT_WORDS:],
        )


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the base spans in ``text`` and the candidate spans that do not overlap them.

    Base spans are the leftmost, non-overlapping matches of each kind: email addresses, IPv4 addresses with octets up to
    255, card numbers of 13 to 19 digits that pass the Luhn check, and phone numbers of 9 to 15 digits after a ``+``.
    """
    base = list(_find_emails(text))
    candidates = list(_find_word_candidates(text))
    for numeric_run in _NUMERIC_RUN.finditer(text):
        start, end = numeric_run.span()
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            base += (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
                if is_valid(match[0])
            )
        for kind, pattern in _NUMERIC_CANDIDATE_PATTERNS.items():
            candidates += (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end + 1)
            )
    return base, outside(candidates, base)


def outside(spans: list[Span], excluded_spans: list[Span]) -> list[Span]:
    """Return the spans that do not overlap any of ``excluded_spans``."""
    starts, max_ends = [], [0]
    for start, end in sorted(span[1:] for span in excluded_spans):
        starts.append(start)
        max_ends.append(max(max_ends[-1], end))
    return [
        span for span in spans if max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching ``@domain`` first to avoid testing every word as a local part."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _find_word_candidates(text: str) -> Iterator[Span]:
    for match in (
        _OBFUSCATED_AT_DOMAIN.finditer(text) if "[" in text or "(" in text else ()
    ):
        if local_part := _OBFUSCATED_LOCAL_PART.search(
            text, max(0, match.start() - 64), match.start()
        ):
            yield Span("email", local_part.start(), match.end())
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _IPV6.finditer(text))
    ranges = (
        {match.span(1) for match in _ASSIGNED_VALUE.finditer(text)}
        if ":" in text or "=" in text
        else set()
    )
    if any(prefix in text for prefix in KEY_PREFIXES):
        ranges |= {match.span() for match in _KEY.finditer(text)}
    yield from (Span("credential", *bounds) for bounds in sorted(ranges))
    for match in _CAPITALISED.finditer(text):
        first_word, *other_words = match[0].split(" ")
        starts_with_cue = (
            match.lastgroup == "name" and first_word.lower() in CUES["name"].split()
        )
        yield Span(
            match.lastgroup,
            match.start() + starts_with_cue * (len(first_word) + 1),
            match.end(),
        )


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_valid_if_ipv6(text: str) -> bool:
    try:
        return ":" not in text or not ipaddress.IPv6Address(text).is_unspecified
    except ValueError:
        return False


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _vote_checksum(mention: Mention) -> int:
    validator = {"ip": _is_valid_if_ipv6, "card": _is_card, "iban": _is_iban}.get(
        mention.kind
    )
    return 0 if validator is None else 1 if validator(mention.text) else -1


_TYPICAL_FORMATS = {
    "email": r".+[^a-z][a-z]{2,12}",
    "ip": r"[1-9][0-9]{1,2}(\.[0-9]{1,3}){3}|[23][0-9a-f]{3}:.*",
    "card": r"[0-9]{4}([ -]?[0-9]{4}){3}",
    "phone": r"\+.*|0[1-9].*|\([2-9][0-9]{2}\).*|[2-9][0-9]{2}([.-])[2-9][0-9]{2}\1[0-9]{4}",
    "national_id": r"(?!000|666|9)...-(?!00)..-(?!0000)....",
    "iban": r"(\S ?){15,31}",
    "credential": r"(?=\D*+\d)(?=[^A-Za-z]*+[A-Za-z]).{10,}|[A-Z]{20}",
    "name": r"\w{2,14}( \w{2,14}){0,2}",
}


def _vote_typical_format(mention: Mention) -> int:
    if not re.fullmatch(_TYPICAL_FORMATS[mention.kind], mention.text):
        return -1
    # Abstain on names, since titles and headings match the same pattern.
    return int(mention.kind != "name")


def _vote_gazetteer(mention: Mention) -> int:
    kind, text, words, _ = mention
    if kind == "name":
        return 1 if words[0] in GIVEN_NAMES else -int(len(words) > 1)
    if kind == "email":
        return int(not MAIL_DOMAIN_WORDS.isdisjoint(words[-2:]))
    return int(
        text.startswith(
            {"card": CARD_PREFIXES, "credential": KEY_PREFIXES}.get(kind, ())
        )
    )


def _vote_placeholder(mention: Mention) -> int:
    kind, text, words, _ = mention
    if kind == "name":
        return -int(
            len(set(words)) < len(words) or not IMPERSONAL_WORDS.isdisjoint(words)
        )
    return -int(
        text.lower() in PLACEHOLDERS
        or not words
        and len(set(_extract_digits(text))) == 1
    )


def _vote_context_cue(mention: Mention) -> int:
    return int(any(cue in mention.before for cue in CUES[mention.kind].split()))


def _vote_impersonal_context(mention: Mention) -> int:
    return -int(not IMPERSONAL_WORDS.isdisjoint(mention.before[-2:]))


LABELERS: dict[str, Callable[[Mention], int]] = {
    "pattern: checksum": _vote_checksum,
    "pattern: usual form": _vote_typical_format,
    "gazetteer: listed": _vote_gazetteer,
    "gazetteer: placeholder": _vote_placeholder,
    "context: announced": _vote_context_cue,
    "context: impersonal": _vote_impersonal_context,
}
