"""Personal data replaced by format-preserving pseudonyms.

Card and bank account numbers with valid check digits, telephone and social security numbers,
network and mail addresses, dates and access tokens are mapped, within their own format, by a
Feistel network under a secret key. The mapping is one to one, so equal values stay linked
across all documents, different ones stay different, and who has the key can reverse it.
Numbers that fail their check stay as they are.
"""

from __future__ import annotations

import datetime
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
_DIGITS, _LETTERS, _HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"

_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
           "October", "November", "December")
_MONTH = "(?i:" + "|".join(f"{m[:3]}(?:{m[3:]})?" if m != "September" else "Sept?(?:ember)?" for m in _MONTHS) + ")"

_FOUND = re.compile(r"""
    (?P<mail>(?<![\w.%+-])[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<token>(?<=["'])[0-9A-Fa-f]{32,}(?=["'])|(?<!\w)[0-9A-Fa-f]{32,}(?!\w))
  | (?P<bank>(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
  | (?P<address>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
  | (?P<date>(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?:(?![\w-])|(?=[Tt]\d\d:?\d\d))
      | (?<![\w./-])(?:(?:19|20)\d\d(?P<a>[./])\d\d?(?P=a)\d\d?|\d\d?(?P<b>[./-])\d\d?(?P=b)(?:19|20)\d\d
                      |\d\d/\d\d/\d\d)(?![\w/-]|\.\d)
      | (?<![\w.-])\d\d?(?:st|nd|rd|th)?[ -](?:of[ ])?MONTH\.?,?[ -](?:19|20)\d\d(?!\w)
      | (?<!\w)MONTH\.?[ ]\d\d?(?:st|nd|rd|th)?,?[ ](?:19|20)\d\d(?!\w))
  | (?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w+])\+(?!\d+\.\d+(?!\.?\d))[1-9](?:[ ./()-]{0,2}\d){7,14}(?!\w)
      | (?<![\w])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]))
  | (?P<card>(?<![\w-])[3-6]\d{3}(?:[ -]?\d){9,15}(?![\w-]))
""".replace("MONTH", _MONTH), re.VERBOSE)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below `size`, one to one for each key and kind."""
    left_size = math.isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def number(turn: int, half: int) -> int:
        said = f"{kind} {size} {turn} {half}".encode()
        return int.from_bytes(blake2b(said, key=key, digest_size=32).digest(), "little")

    while True:
        left, right = divmod(value, right_size)
        for turn in range(0, ROUNDS, 2):
            left = (left + number(turn, right)) % left_size
            right = (right + number(turn + 1, left)) % right_size
        value = left * right_size + right
        if value < size:  # else outside the format: go on from there, which keeps it one to one
            return value


def _permuted(letters: str, alphabet: str, key: bytes, kind: str) -> str:
    value = 0
    for letter in letters:
        value = value * len(alphabet) + alphabet.index(letter)
    value = permute(value, len(alphabet) ** len(letters), key, kind) if letters else 0
    out = []
    for _ in letters:
        value, digit = divmod(value, len(alphabet))
        out.append(alphabet[digit])
    return "".join(reversed(out))


def _within(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = (_DIGITS,)) -> str:
    """The text with the letters of each alphabet permuted; case and all else stay."""
    lower = text.lower()
    for alphabet in alphabets:
        new = iter(_permuted("".join(c for c in lower if c in alphabet), alphabet, key, kind))
        lower = "".join(next(new) if c in alphabet else c for c in lower)
    return "".join(n.upper() if c.isupper() else n for c, n in zip(text, lower))


def luhn_digit(digits: str) -> str:
    """The check digit that belongs behind a card's other digits."""
    total = sum(sum(divmod(2 * int(d), 10)) if n % 2 == 0 else int(d)
                for n, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _is_card(text: str) -> bool:
    digits = "".join(c for c in text if c.isdigit())
    return 13 <= len(digits) <= 19 and luhn_digit(digits[:-1]) == digits[-1]


def _card(text: str, key: bytes) -> str:
    digits = "".join(c for c in text if c.isdigit())
    # The first digit says what kind of card it is, and stays.
    own = digits[0] + _permuted(digits[1:-1], _DIGITS, key, "card")
    new = iter(own + luhn_digit(own))
    return "".join(next(new) if c.isdigit() else c for c in text)


def _bank_rest(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _is_bank(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and _bank_rest(account) == 1


def _bank(text: str, key: bytes) -> str:
    account = text.replace(" ", "")
    own = _within(account[4:], key, "bank")
    check = f"{98 - _bank_rest(account[:2] + '00' + own):02d}"
    new = iter(account[:2] + check + own)
    return "".join(c if c == " " else next(new) for c in text)


def _days(first: int, last: int, after: int = 0) -> list[datetime.date]:
    """All days of the years from first to last that come after the given one of their month."""
    start, end = datetime.date(first, 1, 1).toordinal(), datetime.date(last, 12, 31).toordinal()
    return [day for n in range(start, end + 1) if (day := datetime.date.fromordinal(n)).day > after]


#: Days that dates are permuted among, by whether the year has four digits, and whether the date can
#: only be read against the usual order of its separator (as 31/12/1999), which its pseudonym keeps.
_DAYS = {(True, False): _days(1900, 2099), (True, True): _days(1900, 2099, 12),
         (False, False): _days(1950, 2049), (False, True): _days(1950, 2049, 12)}


def _date(text: str, key: bytes) -> str:
    """Another day, written in the same way."""
    parts = re.findall(r"\d+|[^\W\d_]+|[\W_]+", text)
    numbers = [n for n, part in enumerate(parts) if part.isdigit()]
    month = next((n for n, part in enumerate(parts) if re.fullmatch(_MONTH, part)), None)
    turned = False
    if month is not None:
        day, year = numbers
        number = next(n for n, name in enumerate(_MONTHS, 1) if name[:3] == parts[month][:3].title())
    else:
        if len(parts[0]) == 4:
            year, month, day = numbers
        else:
            first, second, year = numbers
            day, month = (second, first) if parts[1] == "/" else (first, second)
            if turned := int(parts[month]) > 12:
                day, month = month, day
        number = int(parts[month])
    long = len(parts[year]) == 4
    try:
        old = datetime.date(int(parts[year]) if long else 1950 + (int(parts[year]) - 50) % 100,
                            number, int(parts[day]))
    except ValueError:
        return text
    days = _DAYS[long, turned]
    kind = "date" + (" turned" if turned else "")
    new = days[permute(bisect_left(days, old), len(days), key, kind)]

    padded = all(len(parts[n]) == 2 for n in {day, month} if parts[n].isdigit())
    if parts[month].isdigit():
        parts[month] = f"{new.month:02d}" if padded else str(new.month)
    else:
        name, said = _MONTHS[new.month - 1], parts[month]
        name = name if len(said) > 4 or said.title() in _MONTHS else name[:3]
        parts[month] = name.upper() if said.isupper() else name.lower() if said.islower() else name
    if day + 1 < len(parts) and parts[day + 1].lower() in ("st", "nd", "rd", "th"):
        parts[day + 1] = "th" if 10 < new.day < 14 else {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10, "th")
        padded = False
    parts[day] = f"{new.day:02d}" if padded else str(new.day)
    parts[year] = str(new.year) if long else f"{new.year % 100:02d}"
    return "".join(parts)


def _address(text: str, key: bytes) -> str:
    value = int.from_bytes(bytes(map(int, text.split("."))), "big")
    return ".".join(map(str, permute(value, 1 << 32, key, "address").to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str:
    """The country's code stays, and writing the number otherwise changes nothing else."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])[ .-]?", text)
    at = code.end() if code else 0
    return text[:at] + _within(text[at:], key, "phone")


def _mail(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    return f"{_within(name, key, 'mail ' + domain.lower(), (_LETTERS, _DIGITS))}@{domain}"


_REPLACE: dict[str, Callable[[str, bytes], str]] = {
    "mail": _mail, "bank": _bank, "address": _address, "date": _date, "phone": _phone, "card": _card,
    "social": lambda text, key: _within(text, key, "social"),
    "token": lambda text, key: _within(text, key, "token", (_HEX,))}


_VALID: dict[str, Callable[[str], bool]] = {"card": _is_card, "bank": _is_bank}


def _valid_start(kind: str, value: str) -> str:
    """The longest beginning, up to a separator or the end, whose check digits are right, or "".

    What follows a number, such as a card's expiry date, can look like more of it.
    """
    ends = [len(value), *(n for n in range(len(value) - 1, 0, -1) if value[n] in " -")]
    return next((value[:end] for end in ends if _VALID[kind](value[:end])), "")


@lru_cache(maxsize=100_000)
def _pseudonym(kind: str, value: str, key: bytes) -> str:
    return _REPLACE[kind](value, key)


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with its personal data replaced, and the kind of each replaced value."""
    kinds: list[str] = []
    out: list[str] = []
    done = at = 0
    while match := _FOUND.search(text, at):
        kind, value, start = match.lastgroup, match[0], match.start()
        if kind in _VALID:
            found = _valid_start(kind, value)
            if not found:  # another value can begin after the first separator
                at = start + len(re.split("[ -]", value, maxsplit=1)[0])
                continue
            value = found
        new = _pseudonym(kind, value, key)
        if new != value:
            kinds.append(kind)
        out += [text[done:start], new]
        done = at = start + len(value)
    return "".join([*out, text[done:]]), kinds


_HINT = re.compile(r"[0-9]")


def pseudonymise_texts(docs: DataFrame, key: bytes) -> DataFrame:
    """For `docs` (doc_id, text): doc_id, text with pseudonyms, and kinds, one for each value
    replaced, in the text's order. A null text stays null. Nothing is shuffled."""
    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(t, []) if t is None or not ("@" in t or _HINT.search(t)) else pseudonymise(t, key)
                   for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([t for t, _ in out], pa.string()),
                 pa.array([k for _, k in out], pa.list_(pa.string()))], names=["doc_id", "text", "kinds"])

    return docs.select("doc_id", "text").mapInArrow(replaced, "doc_id long, text string, kinds array<string>")
