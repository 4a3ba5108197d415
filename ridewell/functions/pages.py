"""Statistic headings and abbreviated amounts from saved lender pages.

Finding where the marked ``div`` ends needs nesting depth, which regular
expressions cannot track, so heading extraction is the one Python step: an
Arrow-batched pandas UDF around the standard library's tolerant HTML parser.
Everything after it (tokens, units, scaling) is built-in Spark expressions.
"""

from __future__ import annotations

import sys
import unicodedata
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Attribute that marks the statistics block, and the tag of each statistic.
BLOCK_ATTRIBUTE = "data-v-5c2e91d0"
HEADING_TAG = "h3"

# A number (digits, at most one '.' or ',', more digits), optional white
# space, then an optional unit.  Case-sensitive, no word boundary after the
# unit; (?U) makes digits and white space Unicode-aware.
TOKEN_PATTERN = r"(?U)(\d+[.,]?\d*)\s*(jt|ribu|M|T)?"

# Multipliers of the abbreviated units: juta (million), ribu (thousand),
# miliar (billion, written M) and triliun (trillion, written T).
UNIT_FACTORS = {"jt": 1e6, "ribu": 1e3, "M": 1e9, "T": 1e12}

# Decimal digits of all scripts, and the ASCII digit of each.
DIGITS = [chr(c) for c in range(0x80, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
ASCII_DIGITS = [str(unicodedata.decimal(d)) for d in DIGITS]

HEADINGS_TYPE = T.StructType(
    [
        T.StructField("has_block", T.BooleanType(), False),
        T.StructField("headings", T.ArrayType(T.StringType(), False), False),
    ]
)


class _BlockHeadings(HTMLParser):
    """Collects the text of heading tags inside the first marked div."""

    def __init__(self, attribute: str, tag: str):
        super().__init__(convert_charrefs=True)
        self.attribute = attribute
        self.tag = tag
        self.found = False
        self.closed = False
        self.depth = 0
        self.open_headings = 0
        self.buffer: list[str] = []
        self.headings: list[str] = []

    def _flush(self) -> None:
        self.headings.append("".join(self.buffer).strip())
        self.buffer = []

    def handle_starttag(self, tag, attrs):
        if self.closed:
            return
        if tag == "div":
            if self.found:
                self.depth += 1
            elif any(name == self.attribute for name, _ in attrs):
                self.found, self.depth = True, 1
        elif tag == self.tag and self.found:
            self.open_headings += 1

    def handle_endtag(self, tag):
        if self.closed or not self.found:
            return
        if tag == "div":
            self.depth -= 1
            if self.depth == 0:
                if self.open_headings:
                    self._flush()
                    self.open_headings = 0
                self.closed = True
        elif tag == self.tag and self.open_headings:
            self.open_headings -= 1
            if self.open_headings == 0:
                self._flush()

    def handle_data(self, data):
        if self.found and not self.closed and self.open_headings:
            self.buffer.append(data)


def parse_headings(html: str | None, attribute: str = BLOCK_ATTRIBUTE, tag: str = HEADING_TAG) -> tuple[bool, list[str]]:
    """(has_block, headings) of one page; headings are trimmed, inner tags dropped."""
    if html is None:
        return False, []
    p = _BlockHeadings(attribute, tag)
    p.feed(html)
    p.close()
    if p.found and not p.closed and p.open_headings:
        p._flush()
    return p.found, p.headings


@F.pandas_udf(HEADINGS_TYPE)
def block_headings(html: pd.Series) -> pd.DataFrame:
    """Vectorized :func:`parse_headings` over a batch of pages."""
    parsed = [parse_headings(h) for h in html]
    return pd.DataFrame({"has_block": [p[0] for p in parsed], "headings": [p[1] for p in parsed]})


def token_numbers(headings: Column) -> Column:
    """Numbers as written, flattened in order over all headings."""
    return F.flatten(F.transform(headings, lambda h: F.regexp_extract_all(h, F.lit(TOKEN_PATTERN), 1)))


def token_units(headings: Column) -> Column:
    """Units (null when absent), aligned with :func:`token_numbers`."""
    units = F.flatten(F.transform(headings, lambda h: F.regexp_extract_all(h, F.lit(TOKEN_PATTERN), 2)))
    return F.transform(units, lambda u: F.when(u == "", F.lit(None).cast("string")).otherwise(u))


def scaled_amount(number: Column, unit: Column) -> Column:
    """Whole amount: ',' read as '.', times the unit, truncated toward zero."""
    value = F.translate(number, "".join([",", *DIGITS]), "".join([".", *ASCII_DIGITS])).try_cast("double")
    factor = F.lit(1.0)
    for name, mult in UNIT_FACTORS.items():
        factor = F.when(unit == name, F.lit(mult)).otherwise(factor)
    return (value * factor).try_cast("bigint")


def amounts(headings: Column) -> Column:
    """array<bigint> of every token's scaled amount, in order."""
    return F.transform(
        F.arrays_zip(token_numbers(headings).alias("n"), token_units(headings).alias("u")),
        lambda t: scaled_amount(t["n"], t["u"]),
    )
