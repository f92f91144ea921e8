"""Scalar column expressions: numerals, years, NaN handling, labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer numeral: optional surrounding blanks, optional sign, ASCII digits.
_INTEGER_NUMERAL = r"^\s*[+-]?[0-9]+\s*$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_numeral(text) -> Column:
    """``text`` read as an INT, or NULL when it is not an integer numeral."""
    t = col_(text)
    return F.when(t.rlike(_INTEGER_NUMERAL), F.trim(t).try_cast("int"))


def year_text(key) -> Column:
    """The part of a rate date key that names its year: the text before the first '-',
    the whole key if there is none."""
    return F.substring_index(col_(key), "-", 1)


def year_of_key(key) -> Column:
    """Year of a rate date key as an integer; the rest of the key is not validated."""
    return integer_numeral(year_text(key))


def url_start_year(url) -> Column:
    """Start year of a rate request: the digits opening the date range that
    follows the last '/' of the URL."""
    return integer_numeral(F.substring_index(F.substring_index(col_(url), "/", -1), "-", 1))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; infinities, zeros and negative values stay."""
    x = col_(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def fixed_point(c, decimals: int, missing: str = "nan") -> Column:
    """Fixed-point text with ``decimals`` places, no grouping and no exponent,
    rounded correctly from the exact binary value.

    NULL and NaN give ``missing``; infinities print as ``inf``/``-inf``. Spark's own
    formats round the shortest decimal form of a double, which is wrong where that lies
    just between two results. Here the fraction is multiplied together with its rounding
    error, which tells on which side it lies. Digits of 2**63 and more are the shortest.
    """
    scale = float(10**decimals)

    def number(size: Column, whole: Column, rest: Column) -> Column:
        # Both halves of the fraction have so few bits that their products are exact.
        high = rest * 134217729.0 - (rest * 134217729.0 - rest)
        return named(rest * scale, lambda product: named(
            (high * scale - product) + (rest - high) * scale, lambda error: named(
                F.floor(product), lambda steps: named(
                    steps + F.when((product - steps > 0.5) | (product - steps == 0.5)
                                   & ((error > 0) | (error == 0) & (steps % 2 == 1)), 1).otherwise(0),
                    lambda rounded: text(size, whole, rounded)))))

    def text(size: Column, whole: Column, steps: Column) -> Column:
        carry = F.when(steps == int(scale), 1).otherwise(0)
        digits = F.coalesce((whole + carry).try_cast("decimal(38, 0)").cast("string"), size.cast("string"))
        return F.concat(digits, F.lit("."), F.lpad((steps % int(scale)).cast("string"), decimals, "0"))

    def label(value: Column) -> Column:
        sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
        finite = named(F.abs(value), lambda size: named(
            F.when(size < 2.0**52, F.floor(size).cast("double")).otherwise(size), lambda whole: named(
                size - whole, lambda rest: number(size, whole, rest))))
        return (F.when(value.isNull() | F.isnan(value), missing)
                .otherwise(F.concat(sign, F.when(F.abs(value) == float("inf"), "inf").otherwise(finite))))

    return named(col_(c).cast("double"), label)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))
