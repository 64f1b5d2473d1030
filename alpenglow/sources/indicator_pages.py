"""Stored statistics-API response pages: flatten records and quarantine bad pages.

A page body is JSON shaped ``[meta, records]``.  Bodies are read with ``from_json`` and
declared schemas: the top level as an array of raw JSON texts, then the record array with
the fields we use.  Spark's streaming JSON parser reads each body once per level, numbers
requested as text keep their written form, and malformed text yields NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A number written as text: optional sign, digits with an optional fraction, optional
# exponent, surrounding blanks allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A year written as a whole number.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
RECORDS = ("array<struct<country:struct<id:string,value:string>,countryiso3code:string,"
           "date:string,value:string>>")
JSON_OPTIONS = {"mode": "PERMISSIVE"}


def _parts(pages: DataFrame) -> DataFrame:
    """Page columns plus the page shape and its records.

    ``_records`` is NULL unless the whole body is one JSON array whose second element is a
    non-empty array of objects; only such pages yield records.  Counting the elements of
    ``[body]`` finds text after the JSON, which ``from_json`` alone would ignore.
    """
    valid = (F.trim("body") != "") & F.json_array_length(
        F.concat(F.lit("["), F.col("body"), F.lit("]"))).eqNullSafe(F.lit(1))
    top = F.from_json("body", "array<string>", JSON_OPTIONS)
    p = pages.select("page_id", "indicator", "fetched_at", "body", top.alias("_top"))
    meta = F.from_json(F.try_element_at("_top", F.lit(1)), "map<string,string>", JSON_OPTIONS)
    second = F.try_element_at("_top", F.lit(2))
    records = F.when(valid & F.startswith(second, F.lit("[")),
                     F.from_json(second, RECORDS, JSON_OPTIONS))
    usable = (F.size("_r") > 0) & F.forall("_r", lambda r: r.isNotNull())
    return p.select(
        "page_id", "indicator", "fetched_at", valid.alias("_valid"),
        F.coalesce((F.size("_top") == 2) & meta.isNotNull(), F.lit(False)).alias("_pair"),
        F.coalesce(F.map_contains_key(meta, F.lit("message")), F.lit(False)).alias("_msg"),
        records.alias("_r")).withColumn("_records", F.when(usable, F.col("_r"))).drop("_r")


def flatten_indicator_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every page that yields records.

    iso3 falls back to ``country.id`` when ``countryiso3code`` is empty or missing; the
    year is ``date`` as an integer (records with another date are dropped); the value is a
    JSON number or fully numeric text, else NULL.  Repeated fetches are all kept.
    """
    # A plain generator would first filter on the records, and so parse every body twice.
    rec = _parts(pages).select("page_id", "indicator", "fetched_at",
                               F.posexplode_outer("_records").alias("position", "_r"))
    code = F.col("_r.countryiso3code")
    iso3 = F.when(code.isNull() | (code == ""), F.col("_r.country.id")).otherwise(code)
    value_text = F.col("_r.value")
    value = F.when(value_text.rlike(DECIMAL_TEXT), F.trim(value_text).try_cast("double"))
    date_text = F.col("_r.date")
    year = F.when(date_text.rlike(INTEGER_TEXT), F.trim(date_text).try_cast("int"))
    out = rec.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "indicator",
        "fetched_at",
        iso3.alias("iso3"),
        F.col("_r.country.value").alias("country_name"),
        year.alias("year"),
        value.alias("value"),
    )
    return out.filter(F.col("year").isNotNull())


def quarantine_indicator_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no records: 'malformed' (not valid JSON), 'error' (a message
    object, or not a two-element array with an object first) or 'no_records' (anything but a
    list of records as second element)."""
    reason = (F.when(~F.col("_valid"), "malformed")
              .when(F.col("_msg") | ~F.col("_pair"), "error").otherwise("no_records"))
    return _parts(pages).filter(F.col("_records").isNull()).select(
        "page_id", "indicator", "fetched_at", reason.alias("reason"))
