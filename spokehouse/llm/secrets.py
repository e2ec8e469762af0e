"""Secrets in text: known forms, and strings that a randomness test battery can't tell from keys.

Known forms are assignments to names such as ``token``, access key ids and long
hexadecimal runs.  Beyond them, every long unbroken string whose characters fit
an encoding (hexadecimal, base32 or base64) is tested for three properties that
encoded keys have: all symbols of the alphabet are equally frequent
(chi-squared), high and low symbols alternate by chance (runs), and neighbours
don't depend on each other (serial correlation).

A string is dismissed as ordinary text only if the tests reject randomness.
Over a whole corpus some real keys fail a test by chance, so rejection is held
to a false-discovery rate by the Benjamini-Hochberg rule.  It is set for each
band of lengths, because short strings give weak evidence and would otherwise
share the limit of long ones.

All of it is column expressions: no shuffle but for one small histogram.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order used where two spans start together.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: URLs write the symbols + and / as %2B and %2F.  The possessive ``+`` lets long strings match without recursion.
ENCODED = r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]|%2[BbFf]){24,}+"
MIN_ASSIGNED = 6

HEX_SYMBOLS = "0123456789abcdef"
BASE32_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Lower ends of the bands of lengths.
BANDS = (24, 32, 48, 64, 128)
FALSE_DISCOVERY_RATE = 0.01
#: P-values are counted in steps of a tenth of a power of ten, down to 10^-30.
STEPS, DEEPEST = 10, 300
MARK = "[SECRET]"


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of each match, in code points, end exclusive."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
                     .alias("found"))

    def add(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        one = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(one)).alias("found"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    return F.when(F.size(values) > 0, F.aggregate(pairs, start, add, lambda acc: acc["found"])).otherwise(none)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                 m["end"].alias("end")))


def _known(text: Column) -> Column:
    """Sorted spans (start, kind, end) of the known forms."""
    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(
        F.regexp_extract(m["value"], ASSIGN, 2)) >= MIN_ASSIGNED)
    return F.array_sort(F.concat(_spans(assigned, "assign"), _spans(_matches(text, ACCESS), "access"),
                                 _spans(_matches(text, HEX), "hex")))


def _alphabet(value: Column) -> Column:
    """The symbols of the encoding that the string fits, in order of value; null if it fits none."""
    digit = value.rlike("[0-9]")
    return (F.when(digit & value.rlike("[a-fA-F]") & value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_SYMBOLS)
            .when(value.rlike("[2-7]") & value.rlike("[A-Z]") & value.rlike("^[A-Z2-7]+$"), BASE32_SYMBOLS)
            .when(digit & value.rlike("[a-z]") & value.rlike("[A-Z]"), BASE64_SYMBOLS))


def _two_sided(z: Column) -> Column:
    """Chance that a standard normal value lies at least this far from 0 (Abramowitz and Stegun, 26.2.17)."""
    x = F.abs(z)
    t = 1 / (1 + 0.2316419 * x)
    tail = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.least(F.lit(1.0), 2 * F.exp(-x * x / 2) / math.sqrt(2 * math.pi) * tail)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def randomness(value: Column, alphabet: Column) -> Column:
    """P-value of the battery against "each symbol is drawn evenly and on its own".

    The smallest of the three tests' p-values, times three.
    """
    plain = F.when(alphabet == HEX_SYMBOLS, F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    codes = F.transform(F.split(plain, ""), lambda s: F.instr(alphabet, s).cast("double") - 1)
    n, k = F.length(value).cast("double"), F.length(alphabet).cast("double")

    squares = _sum(F.transform(F.array_distinct(codes), lambda c: F.pow(
        F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0))))
    free = k - 1
    # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
    z = (F.cbrt((squares * k / n - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    uneven = F.when(z > 0, _two_sided(z) / 2).otherwise(1.0)

    pairs = lambda f: _sum(F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), f))
    switches = pairs(lambda x, y: ((x < k / 2) != (y < k / 2)).cast("double"))
    runs = _two_sided((switches - (n - 1) / 2) / (F.sqrt(n - 1) / 2))

    middle = (k - 1) / 2
    products = pairs(lambda x, y: (x - middle) * (y - middle))
    serial = _two_sided(products / ((k * k - 1) / 12 * F.sqrt(n - 1)))
    return F.least(F.lit(1.0), 3 * F.least(uneven, runs, serial))


def _tested(text: Column) -> Column:
    """(start, end, band, step) of each string that fits an encoding; a higher step is a smaller p-value."""
    plain = lambda value: F.regexp_replace(F.regexp_replace(value, "%2[Bb]", "+"), "%2[Ff]", "/")
    found = F.transform(_matches(text, ENCODED), lambda m: m.withField("value", plain(m["value"])))
    fits = F.filter(found, lambda m: _alphabet(m["value"]).isNotNull())

    def test(m: Column) -> Column:
        length = F.length(m["value"])
        band = sum(((length >= low).cast("int") for low in BANDS[1:]), F.lit(0))
        p = F.greatest(randomness(m["value"], _alphabet(m["value"])), F.lit(10.0 ** (-DEEPEST / STEPS)))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), band.alias("band"),
                        F.floor(-F.log10(p) * STEPS).cast("int").alias("step"))

    return F.transform(fits, test)


def dismissal_steps(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> list[int]:
    """For each band of lengths, the step from which on strings are dismissed as ordinary text.

    The p-values of all documents are counted by band and step, and only these
    counts, at most 301 for each band, reach the driver.
    """
    counts = docs.select(F.explode(_tested(_text(text_col))).alias("t")).groupBy("t.band", "t.step").count().collect()
    limits = []
    for band in range(len(BANDS)):
        at = {r["step"]: r["count"] for r in counts if r["band"] == band}
        tests, beyond, limit = sum(at.values()), 0, DEEPEST + 1
        for step in sorted(at, reverse=True):
            beyond += at[step]
            if tests * 10 ** (-step / STEPS) <= rate * beyond:
                limit = step
        limits.append(limit)
    return limits


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def secret_spans(text: Column, dismissed: list[int]) -> Column:
    """All spans (start, kind, end) in the text by start; ``kind`` is an index into ``KINDS``.

    Random strings that overlap a known form aren't listed again.
    """
    known = _known(text)
    limit = F.array(*map(F.lit, dismissed))
    random = F.filter(_tested(text), lambda t: (t["step"] < F.element_at(limit, t["band"] + 1)) & ~F.exists(
        known, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return F.array_sort(F.concat(known, _spans(random, "random")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """(id_col, secrets) for every row; ``secrets`` lists spans (start, kind, end), in code points.

    A null text has none.  Repeated rows and null ids are kept as they are, and
    other columns are ignored.
    """
    return docs.select(id_col, secret_spans(_text(text_col), dismissal_steps(docs, text_col, rate)).alias("secrets"))


def mask_secrets(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY_RATE,
                 mark: str = MARK) -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``; overlapping spans are replaced once."""
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(acc: Column, span: Column) -> Column:
        new = span["start"] >= acc["at"]
        done = F.when(new, F.concat(acc["done"], F.substring(text, acc["at"] + 1, span["start"] - acc["at"]), F.lit(mark))
                      ).otherwise(acc["done"])
        return F.struct(done.alias("done"), F.greatest(acc["at"], span["end"]).alias("at"))

    spans = secret_spans(_text(text_col), dismissal_steps(docs, text_col, rate))
    masked = F.aggregate(spans, start, replace, lambda acc: F.concat(acc["done"], F.substring(
        text, acc["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(text.isNull(), text).otherwise(masked))
