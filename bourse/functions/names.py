"""Asset names, vendor symbols and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The vendor symbol is the asset name plus this exchange suffix.
SYMBOL_SUFFIX = ".CA"
FILE_SUFFIX = ".csv"


def name_from_ticker(ticker: Column) -> Column:
    """Text before the first '.', or the whole ticker; case kept."""
    return F.substring_index(ticker, ".", 1)


def name_from_file(file_name: Column) -> Column:
    """``KARO.csv`` -> ``KARO``."""
    return F.regexp_replace(file_name, r"\.csv$", "")


def file_from_name(name: Column) -> Column:
    return F.concat(name, F.lit(FILE_SUFFIX))


def symbol_from_name(name: Column) -> Column:
    return F.concat(name, F.lit(SYMBOL_SUFFIX))


def image_file(path: Column) -> Column:
    """The text after the last '/', or all of it."""
    return F.substring_index(path, "/", -1)
