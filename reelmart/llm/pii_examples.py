"""Synthetic labelled sentences for training without annotated data. All values are randomly generated."""

import string
from collections.abc import Iterator
from random import Random

from reelmart.llm.pii_candidates import Span, iban_remainder, passes_luhn

# Each template placeholder expands to a random character from its set. In addition, `~` expands to
# a random pseudo-word and `?` to a capitalised one.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "2345678",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "&": "0123456789abcdef",
}

DATE_TEMPLATES = (
    "19##-0%-1#|0%/1#/19##|1#.0%.200#|% March 19##|October 1#, 19##|2# Jan 20##"
)
NAME_TEMPLATES = "?|? ?|? ?|? ? ?|? M. ?|? ?-?|? van der ?|? O'?"
STREET_PREFIXES = "|||at |address: |lives at |ship to |Adresse: "

# (kind, value templates, prefixes). A kind of None marks a hard negative; an empty prefix means no context cue.
EXAMPLE_TEMPLATES = [
    (
        "email",
        "~ [at] ~ [dot] com|~(at)~(dot)org|~.~[at]~.net|~ at ~ dot com|~é@~ü.de",
        "||email |contact: |write to ",
    ),
    ("email", "~ @ ~.com|~.~ at ~.org", "email |e-mail: |contact: "),
    (
        None,
        "~ at ~.com|~ at ~.~.org|~ at #.##|~ @ #.##|~ at ##.##",
        "||published |see ",
    ),
    (
        "ip",
        "2001:db8:&&&&::&&&|fe80::&&&&:&&&:&&&&:&&&&|2&&&:&&&&:&&:0:&&&&:&&&:&&&&:&&&&",
        "||IP |client |from ",
    ),
    ("ip", "%#[.]1##[.]#[.]%#", "||host |IP "),
    (
        None,
        "1#:%#:%#|0#:%#:%#|&&:&&:&&:&&:&&:&&|%:%:%|Face::add",
        "||time |MAC address |at ",
    ),
    (
        "card",
        "37## ###### #####|34#############|4############|36##-######-####",
        "|card |Amex |paid with ",
    ),
    (
        "card",
        "4###.####.####.####|5### #### #### ####|4###############",
        "||card number: |Visa ",
    ),
    (
        None,
        "978##########|1###############|9### #### #### ####|16###########",
        "||ISBN |order |tracking |serial ",
    ),
    (
        "phone",
        "(%##) %##-####|%##-%##-####|%##.%##.####|(%##)%##-####",
        "||call |phone: |Tel. |fax ",
    ),
    (
        "phone",
        "0%# #### ####|0% ## ## ## ##|0%## #######|0%#/######|%## ### ###",
        "call |phone: |Tel. |mobile |Tél : ",
    ),
    (
        "phone",
        "%#########|%##-####|%## %## ####|00%# %## ######",
        "call me on |phone: |phone number is |cell ",
    ),
    (
        None,
        "%#########|%######|%########|%## ### ###|% ### ###|%#.######",
        "|||order |total |population |ID |ref ",
    ),
    (
        None,
        "19##-20##|%##-####|978-#-###-#####-#|%## %## %## %## %##|%# %# %# %# %# %#",
        "|||pages |part |ISBN ",
    ),
    (
        None,
        "%.%#.####.###|%### %### %### %###|%####-####|%.#### %.####|9##.9##.%##.%#",
        "|||version |build ",
    ),
    (
        None,
        "%##-%##-####|%##-%#-####|%###-###-###",
        "part |order no. |SKU |serial |invoice ",
    ),
    ("ssn", "%0#-%#-%###", "||SSN |social security number "),
    ("ssn", "%0# %# %###|%0#%#%###", "SSN |SSN: |social security number "),
    (
        "iban",
        "DE00##################|FR00#######################|GB00BANK##############",
        "||IBAN |account ",
    ),
    (None, "XK##^^^^^^^^^^^^|AB## #### ####|RN##########", "||serial |tracking "),
    (
        "birthdate",
        DATE_TEMPLATES,
        "born |born on |DOB: |date of birth: |birthday |geboren am |née le ",
    ),
    (None, DATE_TEMPLATES, "||||on |since |published |updated |due |date: "),
    (
        "secret",
        "&" * 18 + "|" + "*" * 10 + "|~##!|~~####|" + "&" * 12,
        'password=|password: |pwd=|passwd = "|secret=',
    ),
    (
        "secret",
        "|".join(["&" * 40, "&" * 32, "*" * 40, "*" * 24]),
        'token = "|api_key=|secret: |Bearer |"apiKey": "',
    ),
    (
        "secret",
        "|".join(
            [
                "AKIA" + "^" * 16,
                "AKIA##" + "^" * 14,
                "ghp_" + "*" * 36,
                "sk-" + "*" * 32,
            ]
        ),
        "|||key ",
    ),
    (
        None,
        "|".join(["&" * 40, "&" * 32, "&" * 64, "*" * 24, "^" * 22]),
        "|||commit |sha256: |checksum=|id=|md5 ",
    ),
    (
        None,
        "&&&&&&&&-&&&&-4&&&-a&&&-&&&&&&&&&&&&|~/~/20##/~-~|~_~_~_v#|https://~.org/~/###",
        "||id: |see |file=",
    ),
    (
        None,
        "~~|~_~|~.~|~-~|%#####",
        'name=|type: |class="|note: |size=|colour: |~: |~=',
    ),
    (
        None,
        "required|<password>|${TOKEN}|xxxxxxxx|~.get(|string",
        "password: |token = |password=|key: ",
    ),
    (
        None,
        "~.~().~()|~_~(~.~())|self.~.get(~|~(~_~.~_~(~))|?._~_~|~_~.~_~",
        "key = |key=|keys = |tokens = |auth = ",
    ),
    (
        None,
        "_^^^^_^^^^^^_^^^^^^^^|^^^_^^^^^^^_^^^^^_^^^^|_~_~_~._~~",
        "|||key = |keys ",
    ),
    (
        "secret",
        "~_####!|?(##)***|sk_live_" + "*" * 24,
        'password=|password: |secret = "|api_key=',
    ),
    (
        "street",
        "%## ? Street|%# ? ? Road|% ? Ave|%### ? ? ? Blvd|%#B ? Lane|%## %th Avenue|%# ? St",
        STREET_PREFIXES,
    ),
    (
        "street",
        "%# rue de la ?|%, avenue ? ?|?straße %#|?weg %a|?er Platz %|Calle de ? %#|Via ?, %",
        STREET_PREFIXES,
    ),
    (
        None,
        "%# ? ?|20## ? ? ?|% ~o ?|%# ~a de ? ?|? %#|? ? %|? de ? 19##|?, %###|Version %",
        f"|see {STREET_PREFIXES}",
    ),
    (
        "name",
        NAME_TEMPLATES,
        "Mr. |Mrs |Ms. |Mx |Dr. |Dear Prof. |Frau |Herr |Mme |Sra. ",
    ),
    (
        "name",
        NAME_TEMPLATES,
        "Dear |My name is |Full name: |last name: |signed by |patient |Kind regards,\n|Sincerely, ",
    ),
    (
        None,
        "Sir|Customer|Hiring Manager|? Team|Readers|President|All|Valued Member",
        "Dear |Dear |Mr. |Regards,\n",
    ),
    (
        None,
        "?|? ?|? ? ?",
        "file name: |Product name: |the brand name is |Its name is |host name: ",
    ),
]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (sentence, spans) pairs with one generated value each. The span list is empty for non-PII values."""
    rng = Random(seed)
    for _ in range(count):
        kind, templates, prefixes = rng.choice(EXAMPLE_TEMPLATES)
        prefix = _fill_placeholders(
            rng.choice(["", "~ ", "~ ~ ~, ", "~ ~ ~ ~ ~.\n"])
            + rng.choice(prefixes.split("|")),
            rng,
        )
        value = _generate_value(kind, rng.choice(templates.split("|")), rng)
        suffix = '"' * prefix.endswith('"') + _fill_placeholders(
            rng.choice(["", ".", " ~ ~", ", ~", ". ~", "\n~", " ~"]), rng
        )
        # Include card numbers adjacent to other numbers, since the base pattern misses those.
        if kind == "card" and rng.random() < 0.3:
            suffix = _fill_placeholders(
                rng.choice([" 0%/%#", " %#.1#.#.9##", " 9#####"]), rng
            )
        if kind == "card" and rng.random() < 0.3:
            prefix += _fill_placeholders(rng.choice(["9##### ", "9# "]), rng)
        yield prefix + value + suffix, (
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )


def _generate_value(kind: str | None, template: str, rng: Random) -> str:
    value = _fill_placeholders(template, rng)
    while kind == "card" and not passes_luhn("".join(filter(str.isdigit, value))):
        value = value[:-1] + rng.choice(string.digits)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        value = rng.choice(["", " "]).join(
            value[offset : offset + 4] for offset in range(0, len(value), 4)
        )
    return value


def _fill_placeholders(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choice("bcdfghlmnrstw") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )

    def expand_placeholder(character: str) -> str:
        if character in "~?":
            return generate_word() if character == "~" else generate_word().capitalize()
        return rng.choice(PLACEHOLDERS.get(character, character))

    return "".join(map(expand_placeholder, template))
