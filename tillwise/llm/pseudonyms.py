"""Replace personal numbers, dates, addresses and secrets by pseudonyms of the same format.

A value is read as a number within the range of its format, permuted by a keyed Feistel
network and written back, so it stays valid (a card number keeps a correct check digit, a
date stays a date) and equal values get equal pseudonyms in every document. Whoever holds
the key can reverse it.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROUNDS = 8
DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"

#: Country calling codes; after the first two groups, a national number has 10 or 9 digits, after others 7 to 12.
TEN_DIGITS, NINE_DIGITS = "1|7|30|52|57|90|91", "27|31|33|34|41|48|56|61|351"
CODES = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-689]\d|3[578]\d|42\d|5[09]\d|6[789]\d|8[0578]\d|9[679]\d"
MARKS = r"\ ./\-\xa0\u202f"
#: A digit after any usual marks, and one that may begin a new group if that has two digits or more.
DIGIT, GROUPED = rf"(?:[{MARKS}()]{{0,3}}\d)", rf"(?:\d|(?:\)[{MARKS}]?|[{MARKS}])(?=\d\d)\d)"
#: International numbers by country code; national ones with a trunk 0, of North America (10 digits) and of Spain (9).
NUMBER = rf"""
    (?:\+|00)\ ?(?:(?:{TEN_DIGITS}){DIGIT}{{10}}|(?:{NINE_DIGITS})(?:\ ?\(0\))?{DIGIT}{{9}}|(?:{CODES})(?:\ ?\(0\))?{DIGIT}{{7,12}})(?!\d)
  | \(?0[1-9]{GROUPED}{{7,10}}(?!\d)
  | (?:1[{MARKS}]?)?\(?[2-9]\d\d\)?[{MARKS}]?[2-9]\d\d[{MARKS}]?\d{{4}}(?!\d)
  | [6-9]{GROUPED}{{8}}(?!\d)
"""
NUMBER_ALONE = re.compile(NUMBER, re.VERBOSE)
#: What stays in front of a pseudonym: the country code or the trunk 0.
PREFIX = re.compile(rf"(?:\+|00)\ ?(?:{CODES})(?:\ ?\(0\))?|\+\d{{1,3}}|\(?0|1(?=\D?\(?[2-9]\d\d\)?\D?[2-9]\d\d\D?\d{{4}}$)|", re.VERBOSE)

#: How the keys of widely used services begin; the rest of a key is random.
KEY_STARTS = r"AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|[rs]k_test_|sk-|hf_|npm_"

PERSONAL = re.compile(
    rf"""
    (?<![\w.-])(?P<key>(?:{KEY_STARTS})[\w-]{{16,255}}|eyJ[\w-]{{10,}}\.eyJ[\w-]{{10,}}\.[\w-]{{10,}})(?![\w-])|
    (?<![\w.+-])(?P<email>[\w.+-]*\w)(?=@[\w-]+(?:\.[\w-]+)+)
  | (?<![\w.])(?P<secret>[0-9a-f]{{16,128}}|[0-9A-F]{{16,128}})(?!\w)
  | (?<![\w.])(?P<ip>\d{{1,3}}(?:\.\d{{1,3}}){{3}})(?![\w]|\.\d)
  | (?<![\w.-])(?P<day>\d{{4}}-\d\d?-\d\d?|\d\d?[/.]\d\d?[/.]\d{{4}})(?![\w-])
  | (?<![\w.-])(?P<ssn>\d{{3}}-\d\d-\d{{4}})(?![\w-])
  | (?<!\w)(?P<iban>[A-Z]{{2}}\d\d(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?)(?!\w)
  | (?<!\w)(?<!\d[.,-])(?!\d{{4}}(?:[ -]\d{{4}}){{2}}[ -]\d)(?P<phone>{NUMBER}|(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ ]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{3,4}})(?!\w|-\d)
  | (?<![\w.])(?P<card>\d(?:[ -]?\d){{11,18}})(?!\w)
    """,
    re.VERBOSE,
)
#: Every format holds one of these; texts without them need no closer look.
HINT = re.compile(r"[\d@]")
#: A digit of another script, such as Arabic or Devanagari.
OTHER_DIGIT = re.compile(r"(?![0-9])\d")
#: Nine digits in a row may count anything; they are a phone number after one of these words.
PHONE_WORDS = re.compile(r"(?:phone|mobile|call|text|fax|tel|tel[ée]fono|m[óo]vil|ll[aá]m\w*|whatsapp|handy|t[ée]l[ée]phone|portable)\W{1,4}$", re.IGNORECASE)


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size``."""
    if size < 2:
        return value
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            data = turn.to_bytes(1, "big") + size.to_bytes(size.bit_length() // 8 + 1, "big") + right.to_bytes(half // 8 + 1, "big")
            mixed = int.from_bytes(hashlib.blake2b(data, key=key, digest_size=min(64, half // 8 + 9)).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, *alphabets: str) -> str:
    """Permute all characters of the alphabets as one number; others stay where they are."""
    of = [next((alphabet for alphabet in alphabets if char in alphabet), "") for char in text]
    value, size = 0, 1
    for char, alphabet in zip(text, of, strict=True):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(char), size * len(alphabet)
    value, out = permute(value, size, key), []
    for char, alphabet in zip(reversed(text), reversed(of), strict=True):
        if alphabet:
            value, at = divmod(value, len(alphabet))
            char = alphabet[at]
        out.append(char)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(digit) * (2 - at % 2), 10)) for at, digit in enumerate(reversed(digits)))
    return str(-total % 10)


def is_book_number(digits: str) -> bool:
    """Whether these are the 13 digits of an ISBN with its check digit."""
    return len(digits) == 13 and digits[:3] in ("978", "979") and sum(int(digit) * (1 + 2 * (at % 2)) for at, digit in enumerate(digits)) % 10 == 0


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1] or is_book_number(digits):
        return text
    body = permute_text(text[:-1], key, DIGITS)
    return body + check_digit(re.sub(r"\D", "", body))


def _ip(text: str, key: bytes) -> str:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))


FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def _day(text: str, key: bytes) -> str:
    parts = [int(part) for part in re.split(r"\D", text)]
    year_first, mark = text[4:5] == "-", re.search(r"\D", text)[0]
    width = 1 if re.search(r"(?<!\d)[1-9](?!\d)", text) else 2
    orders = [parts] if year_first else [[parts[2], parts[1], parts[0]], [parts[2], parts[0], parts[1]]]
    for month_first, (year, month, day) in enumerate(orders):
        try:
            number = date(year, month, day).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= number <= LAST_DAY:
            new = date.fromordinal(FIRST_DAY + permute(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key))
            first, second = (new.month, new.day) if year_first or month_first else (new.day, new.month)
            short = f"{first:0{width}d}{mark}{second:0{width}d}"
            return f"{new.year}{mark}{short}" if year_first else f"{short}{mark}{new.year}"
    return text


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    remainder = lambda body, check: int("".join(str(int(char, 36)) for char in body + plain[:2] + check)) % 97
    if remainder(plain[4:], plain[2:4]) != 1:
        return text
    body = permute_text(text[4:], key, DIGITS, UPPER)
    return f"{text[:2]}{98 - remainder(body.replace(' ', ''), '00'):02d}{body}"


def _phone(text: str, key: bytes) -> str:
    """Permute until the number is again one of its kind; so the permutation stays one, in any grouping."""
    kind = lambda of: (PREFIX.match(of)[0], NUMBER_ALONE.fullmatch(re.sub(r"[^\d+]", "", of)) is None)
    prefix, new = PREFIX.match(text)[0], text
    while True:
        new = prefix + permute_text(new[len(prefix) :], key, DIGITS)
        if kind(new) == kind(text):
            return new


def _secret(text: str, key: bytes) -> str:
    if text.isdigit():
        return _card(text, key)
    return permute_text(text.lower(), key, HEX).upper() if text.isupper() else permute_text(text, key, HEX)


def _key(text: str, key: bytes) -> str:
    """Keep what names the service, and permute the rest in parts of bounded size."""
    start = re.match(f"{KEY_STARTS}|eyJ", text)[0]
    parts = (text[at : at + 64] for at in range(len(start), len(text), 64))
    return start + "".join(permute_text(part, key, DIGITS, LOWER, UPPER) for part in parts)


FORMATS = {
    "key": _key,
    "email": lambda text, key: permute_text(text, key, DIGITS, LOWER, UPPER),
    "secret": _secret,
    "ip": _ip,
    "day": _day,
    "ssn": lambda text, key: permute_text(text, key, DIGITS),
    "iban": _iban,
    "phone": _phone,
    "card": _card,
}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced.

    Digits of any script count as such: a value and its pseudonym are the same in each.
    """
    if not HINT.search(text):
        return text, 0
    replaced = 0
    latin = text if text.isascii() else OTHER_DIGIT.sub(lambda digit: str(int(digit[0])), text)

    def new(match: re.Match) -> str:
        nonlocal replaced
        kind, old, start = match.lastgroup, match[0], match.start()
        written = text[start : match.end()]
        if kind == "phone" and len(old) == 9 and old.isdigit() and old[0] != "0" and not PHONE_WORDS.search(latin, max(0, start - 20), start):
            return written
        value = FORMATS[kind](old, hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest())
        if value == old:
            return written
        replaced += 1
        if other := OTHER_DIGIT.search(written):
            zero = ord(other[0]) - int(other[0])
            value = re.sub("[0-9]", lambda digit: chr(zero + int(digit[0])), value)
        return value

    found, end = [], 0
    for match in PERSONAL.finditer(latin):
        found += [text[end : match.start()], new(match)]
        end = match.end()
    return "".join([*found, text[end:]]), replaced


def protect(documents: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Every row with its text pseudonymised and ``n_replaced`` added (or replaced).

    ``key`` holds 1 to 64 bytes and must be kept secret. Null and empty texts stay as they
    are. All other columns are kept, even where they hold personal data.
    """
    rows = documents.drop(count_col)
    schema = StructType([*rows.schema.fields]).add(count_col, "long")
    place = rows.columns.index(text_col)

    def protected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, 0) if text is None else pseudonymise(text, key) for text in batch[text_col].to_pylist()]
            columns = [*batch.columns, pa.array([n for _, n in found], pa.int64())]
            columns[place] = pa.array([text for text, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(protected, schema)


def document_pseudonyms(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with its text made safe. Without a key, a new one is made: values are then linked within this run only."""
    return protect(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), key or secrets.token_bytes(32))


def protect_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with safe texts, by a new key; ``n_chars`` is counted anew, as some formats vary in length."""
    rows = protect(docs, secrets.token_bytes(32), count_col="_replaced")
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
