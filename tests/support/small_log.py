"""A synthetic click log small enough to verify by hand. Item N9 is missing from the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from coldslate.operators.cold_start import prepare_slates
from coldslate.schemas import CATALOGUE, RAW_SLATES
from tests.support.compare import make_dataframe

ARTICLES = [
    ("N1", "news", "newsus", "Alpha"),
    ("N2", "news", "newsworld", "Beta"),
    ("N3", "sports", "football_nfl", "Gamma; final"),
    ("N4", "news", "elections-2020-us", 'Delta "quoted"'),
    ("N5", "finance", "markets", "Epsilon"),
]

SLATES = [
    (1, "U1", "11/11/2019 09:05:58 AM", "N3 N2 N1 N2", "N4-1 N5-0 N1-0"),
    (2, "U1", "11/11/2019 01:00:00 PM", "N3 N2 N1 N2", "N2-0 N3-1"),
    (3, "U2", "11/12/2019 08:00:00 AM", "N3 N5", "N1-1 N2-0"),
    (4, "U3", "11/12/2019 09:00:00 AM", None, "N1-1"),
    (5, "U4", "11/12/2019 10:00:00 AM", "N1", "N3-1 N5-0"),
    (6, "U5", "11/12/2019 11:00:00 AM", "N9", "N1-0"),
    (7, "U6", "11/13/2019 08:00:00 AM", "N9 N4", "N9-1 N2-0"),
]


def catalogue(spark: SparkSession) -> DataFrame:
    return make_dataframe(
        spark, [(*article, None, None, None, None) for article in ARTICLES], CATALOGUE
    )


def raw_slates(spark: SparkSession) -> DataFrame:
    return make_dataframe(spark, SLATES, RAW_SLATES)


def prepared_slates(spark: SparkSession) -> DataFrame:
    return prepare_slates(raw_slates(spark), catalogue(spark))
