"""Column-level building blocks, all built-in Spark expressions (JVM side, code-generated)."""

from __future__ import annotations

import json
import math
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
GRID_STEP_DEG = 0.1
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True for NULL and for NaN (pandas treats both as missing)."""
    c = _c(col)
    return c.isNull() | F.isnan(c)


def is_finite(col: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _c(col).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def nan_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)


def flag(predicate: Column) -> Column:
    """0/1 integer flag; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def log10_positive(col: Column | str) -> Column:
    """log10(x) for x > 0, else NULL."""
    c = _c(col)
    return F.when(c > 0, F.log10(c.cast("double")))


def log10_clipped(col: Column | str) -> Column:
    """log10(max(x, 1)); NULL stays NULL (``greatest`` alone would skip it)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.log10(F.greatest(c.cast("double"), F.lit(1.0))))


def log1p_col(col: Column | str) -> Column:
    return F.log1p(_c(col).cast("double"))


def correlation(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation as an aggregate; NULL when either side is constant, where ``corr`` fails."""
    x, y = _c(a).cast("double"), _c(b).cast("double")
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    return F.try_divide(F.covar_pop(x, y), spread)


def per_million(count: Column | str, population: Column | str) -> Column:
    """count / population * 1e6, NULL when population is NULL or 0."""
    return F.try_divide(_c(count).cast("double"), _c(population).cast("double")) * F.lit(1e6)


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round half to even on the scaled double, rint(x * 10^d) / 10^d.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal expansion, so
    neither matches numpy-style rounding of the scaled value.
    """
    scale = float(10 ** digits)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def cell_area_km2(latitude: Column | str, step_deg: float = GRID_STEP_DEG) -> Column:
    """Area of a grid cell centred at ``latitude``: R^2 * d^2 * cos(lat), d in radians."""
    d = math.radians(step_deg)
    return F.lit(EARTH_RADIUS_KM ** 2 * d * d) * F.cos(F.radians(_c(latitude)))


def _named_characters() -> str:
    """JSON of all named character references of HTML and of the numbers that stand for Windows-1252."""
    names = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
    return json.dumps(names | {f"#{i}": text for i in range(128, 160)
                               if (text := bytes([i]).decode("cp1252", "ignore"))})


def decode_references(col: Column | str) -> Column:
    """Replace HTML character references (``&name;``, ``&#233;``, ``&#xE9;``) by their characters.

    References that name no character stay as they are.
    """
    names = F.from_json(F.lit(_named_characters()), "map<string,string>")

    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, r"^&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);", 1)
        number = F.when(name.rlike("^#[0-9]"), F.substring(name, 2, 7).try_cast("int")).when(
            name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10).try_cast("int"))
        valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
        text = F.coalesce(F.try_element_at(names, name), F.when(valid, F.decode(
            F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")))
        return F.when((name == "") | text.isNull(), part).otherwise(
            F.concat(text, F.substring(part, F.length(name) + 3, F.length(part))))

    text = _c(col)
    for space in ("&nbsp;", "&#160;"):  # by far the most frequent ones need no lookup
        text = F.replace(text, F.lit(space), F.lit(NO_BREAK_SPACE))
    parts = F.transform(F.split(text, "(?=&)"), decoded)
    return F.when(F.contains(text, F.lit("&")), F.array_join(parts, "")).otherwise(text)


def strip_tags(col: Column | str) -> Column:
    """Drop HTML tags; of the character references only no-break spaces, for numbers and headers."""
    text = F.regexp_replace(_c(col), r"<[^>]*>", "")
    for space in ("&nbsp;", "&#160;"):
        text = F.replace(text, F.lit(space), F.lit(NO_BREAK_SPACE))
    return text


def plain_text(col: Column | str) -> Column:
    """Drop HTML tags and decode all character references."""
    return decode_references(F.regexp_replace(_c(col), r"<[^>]*>", ""))


def strip_text(col: Column | str) -> Column:
    """Trim whitespace at both ends, no-break spaces included (like Python's str.strip)."""
    return F.regexp_replace(_c(col), "^[\\s\u00a0]+|[\\s\u00a0]+$", "")


def clean_label(col: Column | str) -> Column:
    """Remove '*' and no-break spaces, trailing footnote marks like ``[a]``, then trim."""
    c = F.regexp_replace(_c(col), "[*\u00a0]", "")
    c = F.regexp_replace(c, r"(\s*\[[^\]]*\])+\s*$", "")
    return strip_text(c)
