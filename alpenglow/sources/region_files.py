"""Stored CSV files that give committee codes a region label, read into one lookup table.

Files are split into records and fields by regular expressions in the JVM.  Records may end in
CR, LF or CR LF, and quoted fields may hold commas, line breaks and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field: quoted text with doubled quotes inside, or anything up to a comma or line end.
QUOTED = r'"((?:[^"]++|"")*+)"'
FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
LINE_END = r"(?:\r\n|\r|\n|\z)"
RECORD = f"({FIELD}(?:,{FIELD})*+){LINE_END}"
MISSING = ("", "NA")


def _field(fields: str, position: int) -> Column:
    """A field's text without its quotes; NULL when absent, empty or NA."""
    raw = F.try_element_at(fields, F.lit(position))
    inner = F.replace(F.regexp_extract(raw, "^" + QUOTED, 1), F.lit('""'), F.lit('"'))
    text = F.when(raw.rlike("^" + QUOTED), inner).otherwise(raw)
    return F.when(~text.isin(*MISSING), text)


def region_records(files: DataFrame) -> DataFrame:
    """Every record below the header of every file, blank lines left out."""
    records = F.filter(F.regexp_extract_all("content", F.lit(RECORD), F.lit(1)), lambda r: r != "")
    rows = files.select("file_id", "stored_at", F.posexplode(records).alias("position", "_record"))
    rows = rows.filter("position > 0").withColumn("_fields", F.regexp_extract_all(
        F.concat("_record", F.lit(",")), F.lit(f"({FIELD}),"), F.lit(1)))
    return rows.select("file_id", "stored_at", "position", _field("_fields", 1).alias("noc_code"),
                       _field("_fields", 2).alias("region"), _field("_fields", 3).alias("notes"))


def region_lookup(files: DataFrame) -> DataFrame:
    """One row per committee code: the last record of the newest file that lists it.

    Equally new files rank by ``file_id``.  The newest record wins even without a region.
    """
    best = (region_records(files).filter("noc_code is not null").groupBy("noc_code")
            .agg(F.max_by(F.struct("region", "notes", "file_id"),
                          F.struct("stored_at", "file_id", "position")).alias("_b")))
    return best.select("noc_code", "_b.region", "_b.notes", "_b.file_id")
