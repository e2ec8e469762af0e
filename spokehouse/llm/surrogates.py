"""Personal data replaced by made-up values of the same kind and form.

E-mail addresses, IP addresses, card and bank account numbers, US social
security numbers, phone numbers and titled names each get a surrogate that depends on a secret key.  Letters become letters of
the same script and sound class, digits become digits, and separators, country
codes and top-level domains stay.  A name keeps its title and its last letter,
which carry gender in many languages, and is replaced wherever the document
repeats it.

The replacement is a keyed permutation of all values of one form.  So the same
person gets the same surrogate in every document (coreference), two persons
never share one (distinctness), and nobody keeps their own value.  No table of
replacements is needed, however large the corpus is.  A check over all distinct
values confirms that no two share a surrogate before any text is returned.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that stand for each other, by script and sound.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_ALPHABET_OF = {c: a for a in ALPHABETS for c in a}
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Sir", "Madam", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora",
          "Sr", "Sra", "Dr", "Dra", "Prof", "господин", "госпожа", "г-н", "г-жа", "κύριος", "κυρία")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What may stand between the digits of a phone number.
_GAP = r"(?: / |[ \u00a0\u202f./\u2011-])?"
_BRACKET = rf"\)?{_GAP}\(?"
_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
_DATE = r"0\d(?P<d>[./ -])(?:0\d|1[0-2])(?P=d)(?:(?:19|20)\d\d|\d\d(?!(?P=d)\d))(?!\d)"
#: International numbers, then national ones.  Those of known length come first, so that no number after them is taken in.
PHONES = "|".join((
    rf"(?:\+|00){_GAP}(?:(?:[17]|44(?:{_GAP}\(?0\)?)?)(?:{_BRACKET}\d){{10}}|3[34](?:{_GAP}\(?0\)?)?(?:{_BRACKET}\d){{9}})(?!\w)",
    rf"(?:\+|00){_GAP}(?!1){_CODE}(?:(?:{_GAP}\(\d{{1,5}}\)){{1,2}}(?:{_GAP}\d){{4,12}}|(?:{_GAP}\d){{6,12}})(?!\w)",
    r"(?<!\d[.,])0[1-9](?P<s>[ \u00a0\u202f./-])\d\d(?:(?P=s)\d\d){3}(?!\w)",
    rf"(?<!\d[.,])(?!{_DATE})0[1-9](?:\d{{0,3}}\)(?:{_GAP}\d){{4,9}}|(?:{_GAP}\d){{7,10}})(?!\w)",
    r"(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    rf"(?<!\d[.,])[6-9]\d(?:\d{_GAP}\d{{3}}{_GAP}\d{{3}}|\d?{_GAP}\d{{2,3}}{_GAP}\d\d{_GAP}\d\d)(?<!\d{{10}})(?!\w)"))
VALUES = re.compile("|".join((
    r"(?P<email>(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+)",
    rf"(?P<ip>(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d))",
    r"(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))",
    r"(?P<card>(?<![\d+])(?!00[1-9]\d{0,2}[ -](?!(?:\d{4}[ -]){2}\d{4}(?!\d)))\d(?:[ -]?\d){12,18}(?!\d))",
    rf"(?P<phone>(?=[\d+(])(?<![\w+])(?:{PHONES}))")))
#: A country, two check digits and the account, in one piece or in groups of four.
IBANS = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)")
IPV6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]|\.\d)")
#: Public, private and link-local addresses.  Words of code such as ``a::b`` would be in other networks.
NETWORKS = tuple(map(ipaddress.IPv6Network, ("2000::/3", "fc00::/7", "fe80::/10")))
PARTICLES = ("von", "vom", "van", "de", "del", "den", "der", "des", "do", "dos", "da", "di", "du", "la", "las", "le", "los",
             "ten", "ter", "und", "y", "e", "zu", "zum", "zur")
_UPPER = f"[{''.join(c for c in map(chr, range(0x2000)) if c.isupper())}]"
_TITLE = rf"\b(?:{'|'.join(TITLES)})\b\.?"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) +)*(?:[dl]['’])?"
#: An initial or a capitalised word.
_WORD = rf"(?!{_TITLE})(?:{_UPPER}\.|(?:{_UPPER}['’])?{_UPPER}[^\W\d_]*)"
#: A title, up to five academic degrees or one other word, and all capitalised words that follow.
NAMES = re.compile(rf"{_TITLE} +(?:(?:Prof|Dra?)\b\.? +){{0,5}}(?:[^\W\d_]+ +)??"
                   rf"({_PARTICLES}{_WORD}(?:(?: +{_PARTICLES}|-|(?<=\.)){_WORD})*)")
#: Every one of ``VALUES`` has an @ or four digits close together; most texts have neither.
HINT = re.compile(r"@|\d\D{0,5}\d\D{0,5}\d\D{0,5}\d")
KINDS = ("email", "ip", "ipv6", "iban", "ssn", "card", "phone", "name")


def _mix(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, or its inverse (Feistel rounds, repeated until in range)."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, width = (1 << half) - 1, -(-half // 8)

    def scramble(part: int, turn: int) -> int:
        digest = hashlib.blake2b(bytes([turn]) + size.to_bytes(-(-size.bit_length() // 8), "big")
                                 + part.to_bytes(width, "big"), key=key).digest()
        while len(digest) < width:
            digest += hashlib.blake2b(digest, key=key).digest()
        return int.from_bytes(digest[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in range(7, -1, -1) if back else range(8):
            left, right = (right ^ scramble(left, turn), left) if back else (right, left ^ scramble(right, turn))
        value = left << half | right
        if value < size:
            return value


def _next(digits: list[int], bases: list[int], key: bytes) -> list[int]:
    """The value's successor on one keyed cycle through all values of these bases: none is its own."""
    size, value = 1, 0
    for digit, base in zip(digits, bases):
        size, value = size * base, value * base + digit
    if size < 2:
        return digits
    value = _mix((_mix(value, size, key) + 1) % size, size, key, back=True)
    out = []
    for base in reversed(bases):
        value, digit = divmod(value, base)
        out.append(digit)
    return out[::-1]


def _replace(text: str, key: bytes, first: int = 0, end: int | None = None) -> str:
    """Letters and digits of ``text[first:end]`` replaced within their alphabets; upper case stays upper case."""
    end = len(text) if end is None else end
    at = [i for i in range(first, end) if text[i].lower() in _ALPHABET_OF]
    alphabets = [_ALPHABET_OF[text[i].lower()] for i in at]
    new = _next([a.index(text[i].lower()) for i, a in zip(at, alphabets)], [len(a) for a in alphabets], key)
    out = list(text)
    for i, a, n in zip(at, alphabets, new):
        out[i] = a[n].upper() if text[i].isupper() else a[n]
    return "".join(out)


def _luhn(digits: str) -> int:
    """The checksum of a card number; 0 in real ones."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_remainder(iban: str) -> int:
    """What is left of an account number divided by 97; 1 in real ones."""
    iban = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _ipv6(value: str) -> int | None:
    """The address as a number, or None if it is in none of ``NETWORKS``."""
    try:
        address = ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return int(address) if any(address in network for network in NETWORKS) else None


def _subscriber(phone: str) -> str:
    """The digits that name the person, in national and international writing: without country code and leading zeros."""
    digits = re.sub(r"\D", "", phone)
    if phone.startswith("+") or digits.startswith("00") and len(digits) > 10:
        digits = re.sub(rf"^(?:00)?{_CODE}", "", digits)
    return digits.lstrip("0")


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of a value of one of ``KINDS``."""
    if kind == "email":
        return _replace(value, key, end=value.rindex("."))
    if kind == "ip":
        return ".".join(map(str, _next([int(x) for x in value.split(".")], [256] * 4, key)))
    if kind == "ipv6":  # the first 16 bits tell the kind of network
        address = _ipv6(value)
        low, = _next([address % (1 << 112)], [1 << 112], key)
        return str(ipaddress.IPv6Address(address >> 112 << 112 | low))
    if kind == "iban":
        new = _replace(value, key, first=4)
        return f"{new[:2]}{98 - _iban_remainder(f'{new[:2]}00{new[4:]}'):02}{new[4:]}"
    if kind == "ssn":  # areas run from 001 to 899 without 666
        area, group, serial = map(int, value.split("-"))
        area, group, serial = _next([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], key)
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"
    if kind == "name":
        return _replace(value, key, end=max(1, len(value) - 1))
    places = [i for i, c in enumerate(value) if c.isdigit()]
    digits = "".join(value[i] for i in places)
    if kind == "card":  # the last digit makes the checksum right again
        new = _replace(digits[:-1], key)
        new += next(d for d in "0123456789" if _luhn(new + d) == _luhn(digits))
    else:
        own = _subscriber(value)
        # The first digit stays above 0, so that it can't be taken for a prefix.
        new = _next([int(d) - (i == 0) for i, d in enumerate(own)], [9, *[10] * (len(own) - 1)], key) if own else []
        new = digits[:len(digits) - len(own)] + "".join(str(d + (i == 0)) for i, d in enumerate(new))
    out = list(value)
    for i, d in zip(places, new):
        out[i] = d
    return "".join(out)


def _checked(text: str) -> Iterator[tuple[int, int, str]]:
    """Account numbers with a right checksum, and IPv6 addresses."""
    for m in IBANS.finditer(text):
        end = m.end()
        while end > m.start():  # words in capitals may follow
            if _iban_remainder(text[m.start():end]) == 1:
                yield m.start(), end, "iban"
                break
            end = text.rfind(" ", m.start() + 12, end)
    if "::" in text or text.count(":") > 6:
        yield from ((*m.span(), "ipv6") for m in IPV6.finditer(text) if _ipv6(m[0]) is not None)


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of personal data, by start and without overlaps.

    A long number is a card's only if its checksum is right.
    """
    found = list(_checked(text))
    if HINT.search(text):
        checked = tuple(found)
        found += [(*m.span(), m.lastgroup) for m in VALUES.finditer(text)
                  if not (m.lastgroup == "card" and _luhn(re.sub(r"\D", "", m[0])))
                  and not any(m.start() < end and start < m.end() for start, end, _ in checked)]
        found.sort()
    words, places = set(), set()
    for name in NAMES.finditer(text):
        for m in re.finditer(r"[^\W\d_]+", name[1]):
            if m[0][0].isupper():
                places.add((name.start(1) + m.start(), name.start(1) + m.end()))
                # Initials and particles are ordinary words elsewhere.
                if len(m[0]) > 1 and m[0].lower() not in PARTICLES:
                    words.add(m[0])
    if words:
        again = "|".join(map(re.escape, sorted(words)))
        initial = rf"{_UPPER}(?=\.[ -]?(?:{_UPPER}\.[ -]?)*(?:{again})(?!\w))"
        places.update(m.span() for m in re.finditer(rf"(?<!\w)(?:(?:{again})(?!\w)|{initial})", text))
    if places:
        taken = found
        found = sorted(taken + [(start, end, "name") for start, end in places
                                if not any(a < end and start < b for a, b, _ in taken)])
    return found


class Replacer:
    """Replaces values with one key and remembers a bounded number of them."""

    def __init__(self, key: bytes, most: int = 100_000):
        self.key, self.most, self.known = key, most, {}

    def __call__(self, kind: str, value: str) -> str:
        new = self.known.get((kind, value))
        if new is None:
            if len(self.known) >= self.most:
                self.known.clear()
            new = self.known[kind, value] = surrogate(kind, value, self.key)
        return new


def _identity(kind: str, value: str) -> str:
    """What stays the same when one value is written in several ways."""
    if kind in ("email", "name"):
        return value.lower()
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(value))
    if kind == "iban":
        return value.replace(" ", "")
    if kind == "phone":
        return _subscriber(value)
    return value if kind in ("ip", "ssn") else re.sub(r"\D", "", value)


def shared_surrogates(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """(kind, surrogate) that two different values would share; empty if the replacement is sound."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = Replacer(key)
        for batch in batches:
            rows = set()
            for text in batch.column(0):
                text = text.as_py() or ""
                for start, end, kind in find(text):
                    value = text[start:end]
                    rows.add((kind, _identity(kind, replace(kind, value)), _identity(kind, value)))
            yield pa.RecordBatch.from_pylist([dict(zip(("kind", "surrogate", "value"), r)) for r in rows], pa.schema(
                [("kind", pa.string()), ("surrogate", pa.string()), ("value", pa.string())]))

    values = docs.select(text_col).mapInArrow(run, "kind string, surrogate string, value string")
    return values.groupBy("kind", "surrogate").agg(F.min("value").alias("a"), F.max("value").alias("b")).filter(
        F.col("a") != F.col("b")).select("kind", "surrogate")


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, text_col, n_replaced) for every row, with surrogates in the whole text.

    A null text stays null.  Null and repeated ids are kept as they are, and
    other columns are left out.  ``key`` has 16 to 64 bytes; who has it can
    undo the replacement.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")
    if shared_surrogates(docs, key, text_col).limit(1).count():
        raise RuntimeError("two values share a surrogate")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = Replacer(key)
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(1):
                text = text.as_py()
                found = find(text) if text else []
                parts, at = [], 0
                for start, end, kind in found:
                    parts += [text[at:start], replace(kind, text[start:end])]
                    at = end
                texts.append("".join([*parts, text[at:]]) if found else text)
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             ["id", "text", "n_replaced"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"id {kind}, text string, n_replaced long").toDF(id_col, text_col, "n_replaced")
