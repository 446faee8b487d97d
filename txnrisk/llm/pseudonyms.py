"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, social security numbers, phone numbers, IP addresses, e-mail
addresses, access tokens and dates are checked, read as a number from the set of all valid values of their format, and
permuted within that set by a keyed Feistel network. The result is again valid and looks the
same, equal values get equal pseudonyms in every document, and who has the key can reverse it.
"""

from __future__ import annotations

import bisect
import datetime as dt
import hashlib
import logging
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.workspace import read_table

ROUNDS = 8
KEY_SETTING = "spark.txnrisk.pseudonymKey"
TRIAL_KEY = "public key for trial runs"
# The days of 1900 to 2099: up to the 12th of a month, which could also be read as a month, and later ones.
_ALL_DAYS = range(dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal())
DAYS = tuple([d for d in _ALL_DAYS if (dt.date.fromordinal(d).day > 12) == later] for later in (False, True))
# Country calling codes of two digits. Those of one digit are 1 and 7, all others have three.
TWO_DIGIT_COUNTRIES = frozenset(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
    "81 82 84 86 90 91 92 93 94 95 98".split()
)


class Feistel:
    """Keyed permutations of range(size), one for each kind of value."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _round(self, kind: str, i: int, half: int, bits: int) -> int:
        data = f"{kind}|{bits}|{i}|{half}".encode()
        digest = hashlib.shake_256(self.key + data).digest(bits // 8 + 1)
        return int.from_bytes(digest, "little") & ((1 << bits) - 1)

    def _walk(self, kind: str, value: int, size: int, back: bool) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        low = (1 << half) - 1
        while True:  # the network permutes a power of four; walk on until back inside the set
            left, right = value >> half, value & low
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = right ^ self._round(kind, i, left, half), left
                else:
                    left, right = right, left ^ self._round(kind, i, right, half)
            value = left << half | right
            if value < size:
                return value

    def permute(self, kind: str, value: int, size: int, back: bool = False) -> int:
        """Another member of range(size). With `back`, the member that `value` stands for.

        Steps along one keyed cycle through all members, so no value stands for itself.
        """
        if size < 2:
            return value
        place = self._walk(kind, value, size, back=False)
        return self._walk(kind, (place + (-1 if back else 1)) % size, size, back=True)


def _luhn(digits: str) -> int:
    """The sum that is divisible by ten for valid card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])


_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class Pseudonyms:
    """Replaces the personal data in a text; with `back`, restores it."""

    def __init__(self, key: str, back: bool = False):
        self.feistel, self.back = Feistel(key), back

    def characters(self, kind: str, text: str, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
        """Permutes the characters of `alphabets` together, each within its own; others stay."""
        of = {c: a for a in alphabets for c in a}
        value, size = 0, 1
        for c in text:
            if c in of:
                value, size = value * len(of[c]) + of[c].index(c), size * len(of[c])
        value = self.feistel.permute(f"{kind}{len(text)}", value, size, self.back)
        out = []
        for c in reversed(text):
            if c in of:
                value, at = divmod(value, len(of[c]))
                c = of[c][at]
            out.append(c)
        return "".join(reversed(out))

    def digits(self, kind: str, text: str, keep: int = 0) -> str:
        """Permutes all digits but the first `keep` as one number, whatever stands between them."""
        own = re.sub(r"\D", "", text)
        new = iter(own[:keep] + self.characters(kind, own[keep:]))
        return re.sub(r"\d", lambda _: next(new), text)

    def account(self, text: str) -> str:
        """Card numbers stay valid card numbers, other long numbers stay without a valid check digit."""
        own = re.sub(r"\D", "", text)
        off = _luhn(own) % 10  # kept as it is
        body = self.characters("account", own[:-1])
        last = next(str(d) for d in range(10) if _luhn(f"{body}{d}") % 10 == off)
        new = iter(body + last)
        return re.sub(r"\d", lambda _: next(new), text)

    def phone(self, text: str) -> str:
        """Country codes stay, and the leading zero of numbers that are told by it."""
        if text[0] != "+":
            return self.digits("phone", text, keep=bool(re.fullmatch(_TRUNK, text)))
        start = re.sub(r"\D", "", text)[:2]
        return self.digits("phone", text, keep=1 if start[0] in "17" else 2 if start in TWO_DIGIT_COUNTRIES else 3)

    def social(self, text: str) -> str | None:
        """Social security numbers, and taxpayer numbers (from 900 on) among themselves."""
        area, group, serial = map(int, text.split("-"))
        areas = [a for a in range(1, 1000) if a != 666 and (a >= 900) == (area >= 900)]
        if area not in areas or not group or not serial:
            return None
        value = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
        value = self.feistel.permute("social", value, len(areas) * 99 * 9999, self.back)
        value, serial = divmod(value, 9999)
        area, group = divmod(value, 99)
        return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"

    def address(self, text: str) -> str | None:
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return None
        value = self.feistel.permute("ip", int.from_bytes(bytes(octets), "big"), 1 << 32, self.back)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def email(self, text: str) -> str:
        name, _, host = text.rpartition("@")
        return f"{self.characters('email@' + host.lower(), name)}@{host}"

    def token(self, text: str) -> str:
        return self.characters("token", text, ("0123456789abcdef",) if text == text.lower() else ("0123456789ABCDEF",))

    def date(self, text: str) -> str | None:
        """ISO dates, day-first dates and those that can only be month-first; a day has one pseudonym in all forms.

        Days after the 12th are permuted among themselves, so that the result is read in the same form.
        """
        parts = re.split(r"(\D)", text)
        iso = len(parts[0]) == 4
        day, month, year = (parts[4], parts[2], parts[0]) if iso else (parts[0], parts[2], parts[4])
        month_first = not iso and int(month) > 12
        if month_first:
            day, month = month, day
        try:
            value = dt.date(int(year), int(month), int(day)).toordinal()
        except ValueError:
            return None
        if value not in _ALL_DAYS:
            return None
        later = int(day) > 12
        place = self.feistel.permute(f"date{later}", bisect.bisect_left(DAYS[later], value), len(DAYS[later]), self.back)
        shown = dt.date.fromordinal(DAYS[later][place])
        day, month, year = f"{shown.day:02}", f"{shown.month:02}", f"{shown.year:04}"
        return parts[1].join((year, month, day) if iso else (month, day, year) if month_first else (day, month, year))

    def replace(self, text: str) -> tuple[str, list[str]]:
        """The text with pseudonyms, and the kinds of the values replaced, in order."""
        kinds: list[str] = []

        def swap(match: re.Match) -> str:
            kind = match.lastgroup
            new = _KINDS[kind][1](self, match[0])
            if new is None:
                return match[0]
            kinds.append(kind)
            return new

        if "@" in text:
            text = _EMAIL.sub(swap, text)
        if _DIGIT.search(text):
            text = _NUMBERS.sub(swap, text)
        return text, kinds


_TRUNK = r"0\d{1,4}[ -]\d{5,8}"
_PHONE = "|".join((
    # With a country code, at least eight digits in groups.
    r"\+(?=(?:[ .()-]{0,3}\d){8})\d{1,3}(?:[ .-]?\(\d{1,5}\)[ .-]?|[ .-]\d{1,5}[ .-])\d{2,8}(?:[ .-]\d{2,8}){0,4}",
    r"(?:\+\d{1,3}[ -]?)?(?:\(\d{2,4}\)|\d{2,4})[ -]\d{3,4}[ -]\d{3,8}",
    r"(?:\(\d{2,4}\) ?|\d{2,4}\.)\d{3,4}[.-]\d{4,8}",  # 12.345.678 is an amount
    r"\(\d{2,5}\)[ -]?\d{5,8}",
    _TRUNK,
))

# Each kind's pattern and pseudonym. Where several begin at one place, the first here counts.
_KINDS: dict[str, tuple[str, Callable[[Pseudonyms, str], str | None]]] = {
    "email": (r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,63})@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", Pseudonyms.email),
    "token": (r"(?<![0-9A-Za-z])(?=[0-9a-f]*[a-f]|[0-9A-F]*[A-F])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])", Pseudonyms.token),
    "ip": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", Pseudonyms.address),
    "date": (r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d([./-])\d\d\1\d{4})(?![\d/-]|\.\d)", Pseudonyms.date),
    "account": (r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d]|[.-]\d)", Pseudonyms.account),
    "social": (r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w]|[.-]\d)", Pseudonyms.social),
    "phone": (rf"(?<![\w.])(?:{_PHONE})(?![\w]|[.-]\d)|\+\d{{9,15}}(?!\d)", Pseudonyms.phone),
}
_DIGIT = re.compile(r"\d", re.ASCII)
_EMAIL = re.compile(f"(?P<email>{_KINDS['email'][0]})")
_NUMBERS = re.compile(
    "|".join(
        f"(?P<{kind}>{pattern})".replace(r"([./-])", r"(?P<mark>[./-])").replace(r"\1", "(?P=mark)")
        for kind, (pattern, _) in _KINDS.items() if kind != "email"
    ),
    re.ASCII,
)


def pseudonymise(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """doc_id, text with pseudonyms, and the kinds replaced (an empty array if none), one row per row.

    With `back` and the same key, restores the original texts. A null text stays null. Repeated
    rows give repeated results; other columns are not returned.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonyms(key, back)
        for batch in batches:
            done = [(None, []) if text is None else own.replace(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d[0] for d in done], pa.string()),
                 pa.array([d[1] for d in done], pa.list_(pa.string()))],
                ["doc_id", "text", "replaced"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        replace, "doc_id long, text string, replaced array<string>"
    )


def pseudonymous_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their personal data replaced.

    The key comes from the session setting `spark.txnrisk.pseudonymKey`; without it a public
    trial key is used, which hides nothing from a reader of this file.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning("%s is not set: the public trial key hides nothing", KEY_SETTING)
        key = TRIAL_KEY
    return pseudonymise(read_table(spark, tables, "documents"), key)
