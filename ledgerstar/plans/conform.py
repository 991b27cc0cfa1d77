"""A customer dimension that meets its declared rules, with one spelling per city."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.plans.quality import COUNTRY_CODES, SEGMENTS
from ledgerstar.session import new_work_dir
from ledgerstar.sources.tables import read_star
from ledgerstar.sources.versioned import write_version

_TEXT_COLUMNS = ("customer_name", "company_name", "city", "country_code", "region", "segment")
# How German letters are written where they are missing.
_WRITTEN_OUT = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}


def _compose(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def composed(text: str) -> Column:
    """A text column in composed Unicode form (NFC). ASCII texts are in that form already and don't leave the JVM."""
    other = F.when(F.col(text).rlike(r"[^\x00-\x7F]"), F.col(text))
    return F.coalesce(F.arrow_udf(_compose, "string")(other), F.col(text))


def city_key(city: str) -> Column:
    """What spellings of one city have in common: lower case, German letters written out."""
    key = F.lower(city)
    for letter, written in _WRITTEN_OUT.items():
        key = F.replace(key, F.lit(letter), F.lit(written))
    return key


def cleaned_customers(customers: DataFrame) -> DataFrame:
    """All rows with cleaned text columns and ``reason``, the first declared rule that a row breaks (null: none).

    Texts are composed and lose spaces at both ends; empty ones become null. Country codes are upper case, and
    segments take their declared spelling.
    """
    composed_texts = customers.withColumns({c: composed(c) for c in _TEXT_COLUMNS})
    trimmed = composed_texts.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in _TEXT_COLUMNS})
    declared = F.coalesce(*(F.when(F.lower("segment") == s.lower(), s) for s in SEGMENTS), "segment")
    spelled = trimmed.withColumns({"country_code": F.upper("country_code"), "segment": declared})
    return spelled.withColumn("reason", F.when(F.col("customer_name").isNull(), "missing_customer_name")
                              .when(~F.col("country_code").isin(*COUNTRY_CODES), "unknown_country_code")
                              .when(~F.col("segment").isin(*SEGMENTS), "unknown_segment"))


def with_common_city_names(customers: DataFrame) -> DataFrame:
    """Each city of a country in the spelling that most customers have; the smallest of several such spellings.

    Customers are counted per spelling first. Only spellings that change are joined with the customers.
    """
    country = F.coalesce("country_code", F.lit(""))
    spellings = (customers.where("city is not null").groupBy(country.alias("_country"), F.col("city").alias("_city"))
                 .agg(F.count(F.lit(1)).alias("_rows")).withColumn("_key", city_key("_city")))
    common = F.first("_city").over(Window.partitionBy("_country", "_key").orderBy(F.col("_rows").desc(), "_city"))
    changed = spellings.withColumn("_common", common).where("_common <> _city").select("_country", "_city", "_common")
    return (customers.join(changed, (country == F.col("_country")) & (F.col("city") == F.col("_city")), "left")
            .withColumn("city", F.coalesce("_common", "city")).select(*customers.columns))


def conform_customers(customers: DataFrame, accepted_dir: str, quarantine_dir: str) -> DataFrame:
    """Store the customers that meet the declared rules after cleaning as a new version of ``accepted_dir``, the
    others with the ``reason`` as one of ``quarantine_dir``, and return the accepted ones as stored.

    Both add up to the input. Running the job on its own output changes nothing.
    """
    spark = customers.sparkSession
    cleaned = cleaned_customers(customers)
    write_version(cleaned.where("reason is not null"), quarantine_dir)
    accepted = with_common_city_names(cleaned.where("reason is null").drop("reason"))
    return spark.read.parquet(write_version(accepted, accepted_dir))


def run_conform_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    return conform_customers(read_star(spark, star_dir).customers, new_work_dir(spark, "customers"),
                             new_work_dir(spark, "customers_quarantine"))
