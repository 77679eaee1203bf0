"""Format-preserving pseudonyms for personal data.

Numbers, dates and addresses that pass their validity check are permuted by a
keyed Feistel network within their own format: a card number becomes another
valid card number, a date another date. Equal values get equal pseudonyms in
every document, and whoever holds the key can reverse them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.rows import keyed_texts

ROUNDS = 10


class Permutation:
    """A keyed permutation of the numbers below any ``size``, separate for each ``kind`` of value."""

    def __init__(self, key: bytes, kind: str):
        self.key = hashlib.blake2b(kind.encode(), key=key[:64], digest_size=32).digest()

    def _mix(self, turn: int, size: int, value: int) -> int:
        message = b"%d:%d:%d" % (turn, size, value)
        return int.from_bytes(hashlib.blake2b(message, key=self.key, digest_size=16).digest(), "little")

    def _pass(self, value: int, size: int, wide: int, back: bool) -> int:
        """One Feistel network over the square of side ``wide``."""
        left, right = divmod(value, wide)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = (right - self._mix(turn, size, left)) % wide, left
            else:
                left, right = right, (left + self._mix(turn, size, right)) % wide
        return left * wide + right

    def move(self, value: int, size: int, back: bool = False) -> int:
        """The number that ``value`` becomes; with ``back``, the number that became ``value``."""
        if size < 2:
            return value
        wide = math.isqrt(size - 1) + 1
        value = self._pass(value, size, wide, back)
        while value >= size:  # walk on until the value lies in range again
            value = self._pass(value, size, wide, back)
        return value


def luhn_digit(digits: str) -> int:
    """The check digit that follows these digits in a card number."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        n = int(c) * (2 if k % 2 == 0 else 1)
        total += n - 9 if n > 9 else n
    return -total % 10


def refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in shape)


def move_digits(text: str, p: Permutation, back: bool) -> str:
    return str(p.move(int(text), 10 ** len(text), back)).zfill(len(text)) if text else text


def card(found: str, p: Permutation, back: bool) -> str | None:
    """13 to 19 digits with a right check digit; issuer digit and length stay."""
    digits = re.sub(r"\D", "", found)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != int(digits[-1]):
        return None
    body = digits[0] + move_digits(digits[1:-1], p, back)
    return refill(found, body + str(luhn_digit(body)))


#: Country codes of one and two digits; all others have three.
COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")


def phone(found: str, p: Permutation, back: bool) -> str | None:
    """Country code and punctuation stay; the other digits, at most the last ten, are permuted."""
    digits = re.sub(r"\D", "", found)
    if not 10 <= len(digits) <= 15:
        return None
    code = COUNTRY_CODE.match(digits) if found.startswith("+") else None
    kept = max(len(digits) - 10, code.end() if code else 0)
    return refill(found, digits[:kept] + move_digits(digits[kept:], p, back))


def address_v4(found: str, p: Permutation, back: bool) -> str | None:
    """Four numbers up to 255."""
    parts = found.split(".")
    if any(int(x) > 255 or (len(x) > 1 and x[0] == "0") for x in parts):
        return None
    value = p.move(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def social_number(found: str, p: Permutation, back: bool) -> str | None:
    """ddd-dd-dddd with an area from 001 to 899 but 666, and no group of zeros."""

    def valid(number: int) -> bool:
        area, group, serial = number // 1_000_000, number // 10_000 % 100, number % 10_000
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(found.replace("-", ""))
    if not valid(number):
        return None
    number = p.move(number, 10**9, back)
    while not valid(number):
        number = p.move(number, 10**9, back)
    return refill(found, str(number).zfill(9))


def account(found: str, p: Permutation, back: bool) -> str | None:
    """International account number with right check digits; country, bank letters and spacing stay."""
    plain = found.replace(" ", "")

    def remainder(rearranged: str) -> int:
        return int("".join(str(int(c, 36)) for c in rearranged)) % 97

    if not 15 <= len(plain) <= 34 or remainder(plain[4:] + plain[:4]) != 1:
        return None
    body = refill(plain[4:], move_digits(re.sub(r"\D", "", plain[4:]), p, back))
    check = 98 - remainder(body + plain[:2] + "00")
    left = iter(plain[:2] + str(check).zfill(2) + body)
    return "".join(c if c == " " else next(left) for c in found)


FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # 1900-01-01 to 2099-12-31


def date(found: str, p: Permutation, back: bool) -> str | None:
    """yyyy-mm-dd, dd/mm/yyyy or mm/dd/yyyy with -, / or . between; a real day from 1900 to 2099.

    What can be read as dd/mm is. So a date that can only be mm/dd becomes one that can't be read as dd/mm either.
    """
    a, mark, b, _, c = re.split(r"([-/.])", found)
    month_first = len(a) == 2 and int(b) > 12
    year, month, day = (a, b, c) if len(a) == 4 else (c, a, b) if month_first else (c, b, a)
    try:
        place = dt.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= place < DAYS:
        return None
    place = p.move(place, DAYS, back)
    while month_first and dt.date.fromordinal(FIRST_DAY + place).day <= 12:
        place = p.move(place, DAYS, back)
    form = ("%Y", "%m", "%d") if len(a) == 4 else ("%m", "%d", "%Y") if month_first else ("%d", "%m", "%Y")
    return dt.date.fromordinal(FIRST_DAY + place).strftime(mark.join(form))


LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: So many letters and digits are permuted as one number.
NAME_PART = 48


def mailbox(found: str, p: Permutation, back: bool) -> str:
    """The name before the @ keeps its length and which places hold letters, digits and marks; the domain stays."""
    name, _, domain = found.partition("@")
    places = [(LETTERS if c.isalpha() else "0123456789", c) for c in name if c.isalnum()]
    moved: list[str] = []
    for start in range(0, len(places), NAME_PART):
        part = places[start : start + NAME_PART]
        size, value = 1, 0
        for alphabet, c in part:
            value = value * len(alphabet) + alphabet.index(c.lower())
            size *= len(alphabet)
        value, new = p.move(value, size, back), []
        for alphabet, c in reversed(part):
            value, k = divmod(value, len(alphabet))
            new.append(alphabet[k].upper() if c.isupper() else alphabet[k])
        moved += reversed(new)
    left = iter(moved)
    return "".join(next(left) if c.isalnum() else c for c in name) + "@" + domain


@dataclass(frozen=True)
class Kind:
    """A pattern and the function that checks a find and gives its pseudonym, or None when it is not valid."""

    name: str
    pattern: str
    change: Callable[[str, Permutation, bool], str | None]


KINDS = (
    Kind("email", r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+", mailbox),
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", account),
    Kind("address_v4", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", address_v4),
    Kind("date", r"(?<![\d\-/.])(?:\d{4}([\-/.])\d{2}\1\d{2}|\d{2}([\-/.])\d{2}\2\d{4})(?![\-/.]?\d)", date),
    Kind("social_number", r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?!-?\d)", social_number),
    Kind("phone", r"(?<![\w+])\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)[ .\-]?)?\d{2,4}(?:[ .\-]?\d{2,4}){1,4}(?!\d)"
                  r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .\-]\d{4}(?!\d)|(?<![\w.\-])\d{3}[.\-]\d{3}[.\-]\d{4}(?![\d\-])", phone),
    Kind("card", r"(?<![\w.\-])\d(?:[ \-]?\d){12,18}(?![\w\-])", card),
)


class Pseudonyms:
    """Replaces the personal data of texts under one key."""

    def __init__(self, key: bytes, kinds: tuple[Kind, ...] = KINDS):
        if not key:
            raise ValueError("pseudonyms need a key")
        self.kinds = [(re.compile(k.pattern), k, Permutation(key, k.name)) for k in kinds]

    def change(self, text: str, back: bool = False) -> tuple[str, list[tuple[int, int, str]]]:
        """The new text, and start, end and kind of each replaced value in the old one, in order."""
        spans: list[tuple[int, int, str, str]] = []
        taken: set[int] = set()
        for pattern, kind, permutation in self.kinds:
            for m in pattern.finditer(text):
                if m.start() in taken or m.end() - 1 in taken:
                    continue
                new = kind.change(m[0], permutation, back)
                if new is not None:
                    spans.append((m.start(), m.end(), kind.name, new))
                    taken.update(range(m.start(), m.end()))
        spans.sort()
        parts, last = [], 0
        for start, end, _, new in spans:
            parts += text[last:start], new
            last = end
        return "".join(parts) + text[last:], [s[:3] for s in spans]


MAY_HOLD = re.compile(rb"@|[0-9][0-9 ().\-/]{5}")


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the text with personal data replaced, and the replaced ``values``
    (``start``, ``end`` and ``kind`` in the old text).

    A NULL text stays NULL, an empty one empty; repeated rows are treated alike; an empty table gives no rows.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    id_type = docs.schema[id_col].dataType.simpleString()

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key)
        for batch in batches:
            texts, found = [], []
            for value in batch.column(1):
                raw = value.as_py()
                if raw is None or not MAY_HOLD.search(raw):
                    texts.append(raw)
                    found.append([])
                    continue
                text, places = pseudonyms.change(raw.decode())
                texts.append(text.encode())
                found.append([dict(zip(("start", "end", "kind"), p)) for p in places])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(found, spans)],
                names=[id_col, text_col, "values"],
            )

    return keyed_texts(docs, id_col, text_col).mapInArrow(
        changed, f"`{id_col}` {id_type}, `{text_col}` string, values array<struct<start: long, end: long, kind: string>>"
    )
