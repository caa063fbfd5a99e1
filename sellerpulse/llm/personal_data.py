"""Personal data in texts: patterns propose spans, checks confirm them, words nearby adjust the score.

E-mail and IP addresses, card numbers and phone numbers with a country code are
kept whenever their check passes. Bank accounts, national ids and local phone
numbers look like other things, so they also need a high enough score: a bank
account has it from its check digits alone, the others only near a word such as
``phone`` or ``ssn``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sellerpulse import session

SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"
LEAST_SCORE, CONTEXT_SCORE, CONTEXT_CHARS = 0.5, 0.4, 40

# Length of an international bank account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28,
    "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18,
    "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21,
    "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "XK": 20,
}

EMAIL_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
WORD = re.compile(r"[^\W\d_]+")


def digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def passes_luhn(number: str) -> bool:
    """Whether the digits' weighted sum is a multiple of ten, every second one from the right doubled."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether a bank account number has its country's length and leaves 1 when divided by 97, letters counting from 10."""
    moved = account[4:] + account[:4]
    return len(account) == IBAN_LENGTHS.get(account[:2]) and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def is_national_id(text: str) -> bool:
    """Whether none of the number's three parts has a value that is never given out."""
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    """One kind of personal data: how it is found and checked, its score, and the words that raise it."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    passes: Callable[[str], bool]
    score: float
    context: frozenset[str]
    always: bool


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from their ``@`` so that long unbroken texts are read once."""
    free = 0
    for m in EMAIL_DOMAIN.finditer(text):
        before = text[free : m.start()]
        local = len(before) - len(before.rstrip(EMAIL_LOCAL))
        free = m.start() + 1
        if local:
            yield m.start() - local, m.end()
            free = m.end()


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans as long as the country's account numbers, which may be written in groups."""
    for m in ACCOUNT_START.finditer(text):
        if whole := ACCOUNTS.get(m[0][:2], NOTHING).match(text, m.start()):
            yield whole.span()


ACCOUNT_START = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}")
ACCOUNTS = {country: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for country, length in IBAN_LENGTHS.items()}
NOTHING = re.compile(r"(?!)")

PHONE_WORDS = frozenset(["phone", "telephone", "tel", "call", "mobile", "fax", "telefon", "handy", "téléphone", "teléfono", "móvil"])
# Patterns begin with the characters of their first place, which are quick to search for, and look back from there.
KINDS = [
    Kind("email", emails, lambda text: True, 0.9, frozenset(["email", "mail", "contact", "write"]), True),
    Kind("ip", _matches(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), is_address, 0.6, frozenset(["ip", "address", "server", "host"]), True),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++"), lambda text: 16 <= len(digits(text)) <= 19 and passes_luhn(digits(text)), 0.8, frozenset(["card", "credit", "visa", "karte", "carte", "tarjeta"]), True),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 8 <= len(digits(text)) <= 15, 0.6, PHONE_WORDS, True),
    Kind("iban", accounts, lambda text: passes_mod_97(text.replace(" ", "")), 0.9, frozenset(["iban", "account", "bank", "konto", "compte", "cuenta"]), False),
    Kind("national_id", _matches(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_national_id, 0.2, frozenset(["ssn", "security", "tax"]), False),
    Kind("local_phone", _matches(r"[(0-9](?<![0-9+().-].)(?<![0-9+] .)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"), lambda text: True, 0.2, PHONE_WORDS, False),
]


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all personal data in a text, by kind as in ``KINDS``, then start."""
    found = []
    for kind in KINDS:
        for start, end in kind.find(text):
            if kind.passes(text[start:end]):
                near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
                known = not kind.context.isdisjoint(WORD.findall(near.lower()))
                score = min(1.0, kind.score + CONTEXT_SCORE * known)
                if kind.always or score >= LEAST_SCORE:
                    found.append((kind.name, start, end, score))
    return found


def personal_data(text: Column | str) -> Column:
    """Spans of personal data in a text: ``kind``, ``start``, ``end`` (exclusive, in code points) and ``score``.

    Spans of one kind don't overlap; those of different kinds may. Null and
    empty texts have none, and texts of any length are read whole.
    """
    session.ship_package(SparkSession.getActiveSession())

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for texts in batches:
            found = [find_spans(text.as_py() or "") for text in texts]
            yield pa.array([[dict(zip(span.names, one, strict=True)) for one in own] for own in found], pa.list_(span))

    return F.arrow_udf(find, SPANS)(text)
