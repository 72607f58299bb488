"""Detect PII spans and candidates, and extract the features used to classify them."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator

from reelmart.sources.task_io import pickle_module_by_value

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate", "secret", "street", "name")

# Prefixes that can precede a person's name: honorifics, greetings, introductions and sign-offs.
HONORIFICS = "Mr|Mrs|Ms|Mx|Miss|Dr|Prof|Herrn?|Frau|Mme|Mlle|Sra?"
NAME_PREFIX_PATTERN = rf"(?:(?:{HONORIFICS})\.?|Dear|[Nn]ame(?::| is)|[Ss]igned by|[Pp]atient|[Rr]egards,|[Ss]incerely,)[ \n]"

# Any text containing a base span or candidate matches this pattern, so other texts can be skipped early.
PREFILTER_PATTERN = (
    r"[0-9@=:]|[ (\[]dot[ )\]]|[(\[]at[)\]]| at [^\s.]+\.\S|[A-Z]{20}|"
    + NAME_PREFIX_PATTERN
)

EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_AT_WORD_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL.pattern}")
IPV4 = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT = r"(?: ?[(\[]at[)\]] ?| at | ?@ ?)"
DOT = r"(?: ?[(\[]dot[)\]] ?| dot |\.)"
MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
PROPER_NOUN = r"[A-ZÀ-ÖØ-Þ](?:['-]?[A-Za-zÀ-ÖØ-öø-ž]){1,30}+"
NAME_PARTICLES = r"(?: (?:de|del|des|du|la|le|van|von|der)){0,2}"

# High-recall patterns. The first capture group of each match is a candidate span.
CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        (
            "email",
            rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{AT}[\w-]{{1,63}}+(?:{DOT}[\w-]{{1,63}}+){{1,5}})",
        ),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4})"),
        ("ip", r"([0-9]{1,3}(?:\[\.\][0-9]{1,3}){3})"),
        ("iban", r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        (
            "birthdate",
            rf"([0-9]{{1,4}}(?:[-/.][0-9]{{1,2}}[-/.]| {MONTH} )[0-9]{{2,4}})",
        ),
        ("birthdate", rf"({MONTH} [0-9]{{1,2}}, [0-9]{{4}})"),
        ("secret", r"""[=:] ?["']?([^\s"',;&]{5,}[^\s"',;&.])"""),
        (
            "secret",
            r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Z]{20}|[A-Za-z_+/-]*+[0-9])([\w+/-]++={0,2})",
        ),
        *[
            (
                "street",
                rf"([0-9]{{1,5}}+[A-Z]? (?:{PROPER_NOUN}|[0-9]++[a-z]{{2}})(?: {PROPER_NOUN}){{{n}}})",
            )
            for n in (1, 2, 3)
        ],
        (
            "street",
            rf"([0-9]{{1,5}}+,? [a-zé]{{3,9}}{NAME_PARTICLES}(?: {PROPER_NOUN}){{1,3}})",
        ),
        *[
            (
                "street",
                rf"(?=[A-ZÀ-Þ])\b({PROPER_NOUN}(?:{NAME_PARTICLES} {PROPER_NOUN}){{{n}}},? [0-9]{{1,4}}[a-z]?)\b",
            )
            for n in (0, 1)
        ],
        (
            "name",
            rf"{NAME_PREFIX_PATTERN}(?!(?:{HONORIFICS})\b)({PROPER_NOUN}(?:(?: [A-Z]\.|{NAME_PARTICLES}) {PROPER_NOUN}){{0,2}})",
        ),
    ]
]

# Within a run of numbers, each window of consecutive digit groups is a candidate for every kind with that digit count.
NUMBER_RUN = re.compile(r"[(0-9][0-9]*+(?:(?:\) ?|[ ./-]\(?)[0-9]++)*+")
NUMBER_GROUP = re.compile(r"\(?([0-9]+)")
MAX_NUMBER_GROUPS = 5
DIGIT_COUNTS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}

# Context keywords that indicate each PII kind, followed by those that indicate non-PII.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|send|courriel|correo",
    "ip": "ip|ipv6|address|host|client|server|login|connect",
    "card": "card|visa|master|amex|credit|debit|pay|karte|carte|tarjeta",
    "phone": "phone|tel|tél|call|mobile|cell|fax|dial|text|reach|handy|móvil",
    "ssn": "ssn|social|security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birthdate": "born|birth|dob|geb|naissance|née?\\b|nacid|nacimiento",
    "secret": "pass|pwd|secret|token|key|apikey|auth|bearer|credential|contraseña",
    "street": "address|live|ship|deliver|resid|adresse|wohn|habite|dirección|vive",
    "name": f"(?:{HONORIFICS.lower()})\\b|dear|(?:my|full|first|last) name|signed|patient|regards|sincerely",
}
NON_PII_CUES = (
    "order|invoice|isbn|sku|serial|version|build|commit|sha|md5|checksum|hash|id\\b|uuid|total|price|population"
    "|ticket|tracking|part|ref|publish|release|update|due|time|mac|page|file|name|type|http|size|count"
)
CUE_PATTERNS = {
    kind: re.compile(f"(?<![a-z])(?:{words})")
    for kind, words in [*CUES.items(), (None, NON_PII_CUES)]
}
CONTEXT_CHARS = 40

# API key and token prefixes of widely used services.
SECRET_KEY_PREFIX = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|xox[abprs]-|[sr]k[-_]|AIza|eyJ|glpat-"
)
PHONE_FORMAT = re.compile(
    r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[-. ])\d{3}[-. ]\d{4}|\(?0\d{1,4}\)?(?:[ ./-]\d{2,8}){1,4}"
)
SSN_FORMAT = re.compile(r"(?!000|666|9)\d{3}([- ]?)(?!00)\d\d\1(?!0000)\d{4}")
# Street types and suffixes in English, French, Spanish, Italian and German.
STREET = re.compile(
    r"\d.* (?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Ct|Way|Place|Square|Terrace|Parkway)"
    r"|\d+,? (?i:rue|avenue|boulevard|place|chemin|allée|impasse|quai) .*"
    r"|(?:Calle|Avenida|Paseo|Plaza|Via|Piazza) \D+\d.*"
    r"|(?:\S+(?:straße|strasse|weg|platz|gasse|allee)|\S+ (?:Straße|Strasse|Weg|Platz|Gasse|Allee)) \d.*"
)
# Salutations that address a role rather than a named person.
GENERIC_ADDRESSEE = re.compile(
    r"\b(?:Sir|Madam|All|Team|Customer|Reader|User|Friend|Colleague|Member|Manager|Editor|President)s?\b"
)
NUMBER_CONTINUATION = re.compile(r"[ ./,-]?[0-9]")


def find_base_spans(text: str) -> list[Span]:
    """Return PII spans identifiable by format alone, ordered by kind, then start. All patterns run in linear time."""
    spans, offset = [], 0
    while "@" in text and (
        match := EMAIL.match(text, offset) or EMAIL_AT_WORD_START.search(text, offset)
    ):
        spans.append(("email", *match.span()))
        offset = match.end()
    spans += [
        ("ip", *match.span())
        for match in IPV4.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    ]
    for match in CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    return spans + [
        ("phone", *match.span())
        for match in PHONE.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and most are false positives."""
    for kind, pattern in CANDIDATE_PATTERNS:
        yield from ((kind, *match.span(1)) for match in pattern.finditer(text))
    for run in NUMBER_RUN.finditer(text):
        groups = [
            (*group.span(), len(group[1]))
            for group in NUMBER_GROUP.finditer(text, *run.span())
        ]
        for index, (start, _, _) in enumerate(groups):
            digit_count = 0
            for _, end, group_length in groups[index : index + MAX_NUMBER_GROUPS]:
                digit_count += group_length
                yield from (
                    (kind, start, end)
                    for kind, counts in DIGIT_COUNTS_BY_KIND.items()
                    if digit_count in counts
                )


def features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    left_context = text[max(start - CONTEXT_CHARS, 0) : start].lower()
    right_context = text[end : end + 2]
    group_lengths = [len(group) for group in NUMBER_GROUP.findall(value)] or [0]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        *[kind == known_kind for known_kind in KINDS],
        len(value),
        sum(group_lengths),
        len(group_lengths),
        min(group_lengths),
        max(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        sum(not character.isalnum() for character in set(value)),
        *map(value.count, " -./_("),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        _is_well_formed(kind, value),
        left_context[-1:].isalnum(),
        right_context[:1].isalnum(),
        left_context[-1:] in ("'", '"'),
        bool(NUMBER_CONTINUATION.match(left_context[:-3:-1])),
        bool(NUMBER_CONTINUATION.match(right_context)),
        _cue_distance(kind, left_context),
        _cue_distance(None, left_context),
    ]


def passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_well_formed(kind: str, value: str) -> bool:
    """Return whether a value passes the checksum or strict format check for its kind."""
    match kind:
        case "email":
            return "@" in value or "dot" in value or " at " not in value
        case "ip":
            return _is_ip_address(value.replace("[.]", "."))
        case "card":
            return value[0] in "23456" and passes_luhn(_extract_digits(value))
        case "phone":
            return bool(PHONE_FORMAT.fullmatch(value))
        case "ssn":
            return bool(SSN_FORMAT.fullmatch(value))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "birthdate":
            return any(
                len(group) == 4 and "1900" <= group < "2100"
                for group in NUMBER_GROUP.findall(value)
            )
        case "street":
            return bool(STREET.fullmatch(value))
        case "name":
            return not value.isupper() and not GENERIC_ADDRESSEE.search(value)
    return bool(SECRET_KEY_PREFIX.match(value))


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value))
    except ValueError:
        return False


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _extract_digits(value: str) -> str:
    return "".join(NUMBER_GROUP.findall(value))


def _cue_distance(kind: str | None, left_context: str) -> int:
    return min(
        (
            len(left_context) - cue.end()
            for cue in CUE_PATTERNS[kind].finditer(left_context)
        ),
        default=CONTEXT_CHARS,
    )


pickle_module_by_value(__name__)
