"""Personal numbers, addresses and dates replaced by pseudonyms of the same format.

Each value is ranked among all values of its format, the rank is permuted by a keyed
Feistel network, and the result is written in the same format. The permutation
has no collisions and needs no table, so equal values keep equal pseudonyms
across all documents and tasks, and different values stay different.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from unicodedata import category

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import read_table

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73049
DIGITS = "0123456789"
ALPHABETS = (DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
ALPHABET_OF = {c: alphabet for alphabet in ALPHABETS for c in alphabet}
#: Characters of names beyond letters and digits: accents and vowel signs of their own.
MARKS = "\u0300-\u036f\u0591-\u05c7\u064b-\u065f\u0900-\u0e4e"

PERSONAL = re.compile(rf"""
    (?<![\w.%+{MARKS}-])(?P<email>[\w.%+{MARKS}-]{{1,64}})(?=@[\w{MARKS}-]+(?:\.[\w{MARKS}-]+)+)
""" r"""
  | (?<![\w.])(?P<address>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])
  | (?<![\w-])(?P<iso_date>[0-9]{4}-[0-9][0-9]-[0-9][0-9])(?![\w-])
  | (?<![\w./])(?P<date>[0-9][0-9](?P<mark>[./])[0-9][0-9](?P=mark)[0-9]{4})(?!\w|[./][0-9])
  | (?<!\w)(?P<number>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w-])
  | (?<!\w)(?P<phone>(?:\+[0-9]{1,3}[ ./-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ ./-][0-9]{3,4}[ ./-]?[0-9]{3,4})(?![\w-])
""", re.VERBOSE)


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def __call__(self, value: int, size: int, kind: str) -> int:
        """Runs the network on the next even number of bits until the result is below ``size`` again."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask, length = (1 << half) - 1, half // 8 + 1
        while size > 1:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                text = f"{kind}:{size}:{turn}:{right}".encode()
                left, right = right, left ^ int.from_bytes(blake2b(text, key=self.key, digest_size=length).digest()) & mask
            value = left << half | right
            if value < size:
                break
        return value


@lru_cache(100_000)
def alphabet_of(c: str) -> str:
    """The characters that may stand for ``c``: of the same kind, case and script; none for punctuation.

    Beyond Latin-1 these are the ones of the same category in its run of 256 characters (digits: 16).
    """
    kind = category(c)
    if c in ALPHABET_OF or c.isascii() or kind[0] not in "LMN":
        return ALPHABET_OF.get(c, "")
    size = 16 if kind == "Nd" else 256
    start = ord(c) - ord(c) % size
    return "".join(x for x in map(chr, range(max(start, 128), start + size)) if category(x) == kind and x not in ALPHABET_OF)


def permuted_characters(text: str, permute: Permutation, kind: str) -> str:
    """Permutes letters and digits among texts with the same classes at the same places."""
    alphabets = [alphabet_of(c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, kind), []
    for c, alphabet in zip(reversed(text), reversed(alphabets)):
        if alphabet:
            value, place = divmod(value, len(alphabet))
            c = alphabet[place]
        out.append(c)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The last digit that makes a number valid under the Luhn formula."""
    total = sum(sum(divmod(int(c) * (2 - k % 2), 10)) for k, c in enumerate(reversed(digits)))
    return str(-total % 10)


def pseudonymous_number(text: str, permute: Permutation) -> str:
    """Keeps length, grouping and whether the check digit is right."""
    digits = "".join(filter(DIGITS.__contains__, text))
    valid = check_digit(digits[:-1]) == digits[-1]
    if valid:
        body = permuted_characters(digits[:-1], permute, "card")
        digits = body + check_digit(body)
    else:
        digits = permuted_characters(digits, permute, "number")
        while check_digit(digits[:-1]) == digits[-1]:
            digits = permuted_characters(digits, permute, "number")
    rest = iter(digits)
    return "".join(next(rest) if c in DIGITS else c for c in text)


def pseudonymous_date(text: str, permute: Permutation) -> str | None:
    iso = text[4] == "-"
    year, month, day = map(int, (text[:4], text[5:7], text[8:]) if iso else (text[6:], text[3:5], text[:2]))
    try:
        place = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= place < DAYS:
        return None
    new = FIRST_DAY + timedelta(permute(place, DAYS, "date"))
    return new.isoformat() if iso else f"{new.day:02d}{text[2]}{new.month:02d}{text[2]}{new.year}"


def pseudonymous_address(text: str, permute: Permutation) -> str | None:
    parts = list(map(int, text.split(".")))
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))


def pseudonymous_phone(text: str, permute: Permutation) -> str:
    """Keeps the country code."""
    code = re.match(r"(?:\+[0-9]{1,3}(?=[^0-9]))?", text)[0]
    digits = permuted_characters("".join(filter(DIGITS.__contains__, text[len(code):])), permute, "phone")
    rest = iter(digits)
    return code + "".join(next(rest) if c in DIGITS else c for c in text[len(code):])


REPLACEMENTS: dict[str, Callable[[str, Permutation], str | None]] = {
    "email": lambda text, permute: permuted_characters(text, permute, "email"),
    "address": pseudonymous_address,
    "iso_date": pseudonymous_date,
    "date": pseudonymous_date,
    "number": pseudonymous_number,
    "phone": pseudonymous_phone,
}


def replace_personal(text: str, permute: Permutation) -> tuple[str, int]:
    """The text with pseudonyms, and the number of changed values. Impossible dates and addresses stay as they are."""
    count = 0

    def replaced(match: re.Match) -> str:
        nonlocal count
        kind = next(k for k in REPLACEMENTS if match[k] is not None)
        new = REPLACEMENTS[kind](match[0], permute)
        count += new not in (None, match[0])
        return match[0] if new is None else new

    return PERSONAL.sub(replaced, text), count


def pseudonymous(docs: DataFrame, key: bytes) -> DataFrame:
    """Every row's doc_id, its text with pseudonyms, and how many values were changed.

    Replaced are the names of e-mail addresses, IPv4 addresses, phone numbers, card and
    account numbers of 13 to 19 digits, and dates from 1900 to 2099. ``key`` (at most 64
    bytes) decides the pseudonyms: the same key links values between runs. NULL stays
    NULL. Repeated rows are changed alike, and other columns are ignored.
    """
    @F.pandas_udf("text string, n_replaced long")
    def changed(texts: pd.Series) -> pd.DataFrame:
        permute = Permutation(key)
        return pd.DataFrame([(None, 0) if text is None else replace_personal(text, permute) for text in texts],
                            columns=["text", "n_replaced"])

    return docs.select("doc_id", changed("text").alias("new")).select("doc_id", "new.*")


def pseudonymous_documents(spark: SparkSession, sf_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with pseudonyms; without a key, under a new random one."""
    return pseudonymous(read_table(spark, sf_dir, "documents"), key or secrets.token_bytes(32))
