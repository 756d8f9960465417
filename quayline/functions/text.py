"""Text cleaning and parsing expressions shared by the lake layers.

Every helper returns a built-in Spark Column expression, so it stays inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" in landed text and API payloads.
NULL_TOKENS = ("", "None", "nan", "NULL", "null")

# A 14-digit load stamp appears in landing paths as /<stamp>/ or load_id=<stamp>/.
LOAD_ID_IN_PATH = r"(?:/|load_id=)([0-9]{14})/"

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
NUMBER_SHAPE = r"^[+-]?[0-9]+([.][0-9]*)?$"
# Blanks around integer text: ASCII and Unicode spaces and separators.
BLANKS = r"[\s\x1c-\x1f\x85\p{Z}]*"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_id_from_path(path: str | Column) -> Column:
    """The 14-digit load stamp of a landing path, NULL when absent."""
    return F.nullif(F.regexp_extract(col_of(path), LOAD_ID_IN_PATH, 1), F.lit(""))


def nullify_tokens(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL where the text is one of the null ``tokens``; otherwise unchanged."""
    x = col_of(c)
    return F.when(x.isin(list(tokens)), F.lit(None).cast("string")).otherwise(x)


_DATETIME_PARTS = {
    "yyyy-MM-dd HH:mm:ss": r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$",
    "yyyy/MM/dd HH:mm:ss": r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$",
}


def parse_datetime(c: str | Column, fmt: str = DATETIME_FORMAT) -> Column:
    """``timestamp_ntz`` from text of exactly ``fmt``; anything else is NULL.

    The known formats are built from their digit groups with
    ``try_make_timestamp_ntz``, so no session time zone is involved and an
    impossible date (month 13, 30 February) gives NULL instead of an error.
    """
    x = col_of(c)
    shape = _DATETIME_PARTS.get(fmt)
    if shape is None:
        return F.try_to_timestamp(x, F.lit(fmt)).cast("timestamp_ntz")
    # The shape fixes every field's position, so plain substrings suffice.
    part = [F.substring(x, pos, n).try_cast("int")
            for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    made = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4],
                                    part[5].cast("decimal(16,6)"))
    return F.when(x.rlike(shape), made)


def parse_truncated(c: str | Column, spark_type: str) -> Column:
    """Integer ``spark_type`` from digit text with an optional fraction, truncated.

    ``'3.0'`` is 3 and ``'2.7'`` is 2; other text and out-of-range values are
    NULL.  The fraction is cut off as text, so no rounding can carry over.
    """
    x = F.trim(col_of(c))
    return F.when(x.rlike(NUMBER_SHAPE), F.substring_index(x, ".", 1).try_cast(spark_type))


def canonical_int_text(c: str | Column) -> Column:
    """Integer text in canonical form: ``'007'`` -> ``'7'``, ``' 2'`` -> ``'2'``.

    Text of optional blanks, an optional sign and digits becomes its integer's
    decimal text; anything else (``'3.0'``, labels) is returned unchanged.
    """
    x = col_of(c)
    shape = rf"^{BLANKS}([+-]?)([0-9]+){BLANKS}$"
    m = F.regexp_extract(x, shape, 2)
    sign = F.regexp_extract(x, shape, 1)
    digits = F.regexp_replace(m, r"^0+(?=[0-9])", "")
    neg = (sign == "-") & (digits != "0")
    canon = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), digits)
    return F.when(x.rlike(shape), canon).otherwise(x)


def url_extension(url: str | Column) -> Column:
    """The extension of a URL's path, from its last ``.`` before any ``?``."""
    path = F.substring_index(col_of(url), "?", 1)
    last = F.substring_index(path, ".", -1)
    return F.when(path.contains("."), F.concat(F.lit("."), last))


def flatten_to_text(c: str | Column) -> Column:
    """A value rendered as plain text: lists read ``a, b``; brackets, quotes and
    non-breaking spaces removed."""
    x = col_of(c)
    return F.translate(x, "[]\"' ", "")


def list_to_text(c: str | Column) -> Column:
    """An array of values as ``a, b`` text (NULL elements skipped)."""
    return F.array_join(F.transform(col_of(c), lambda v: v.cast("string")), ", ")


def list_to_json(c: str | Column) -> Column:
    """An array as a JSON array of strings, e.g. ``["1","2"]``."""
    return F.to_json(F.transform(col_of(c), lambda v: v.cast("string")))


def default_if_empty(c: str | Column, default: str = "0") -> Column:
    """``default`` when the text is empty or NULL, else the text."""
    return F.coalesce(F.nullif(col_of(c).cast("string"), F.lit("")), F.lit(default))


def millis_to_seconds(c: str | Column) -> Column:
    """Milliseconds to whole seconds, truncated; 0 or NULL gives NULL."""
    ms = col_of(c)
    return F.when(ms != 0, F.floor(ms / 1000)).cast("bigint")


def feed_url(url: str | Column) -> Column:
    """A feed link without its query string."""
    return F.substring_index(col_of(url), "?", 1)


def feed_type(url: str | Column, markers: tuple[str, str]) -> Column:
    """1 or 2 by which marker the URL contains (first wins); otherwise NULL."""
    u = col_of(url)
    return (F.when(u.contains(markers[0]), F.lit(1))
            .when(u.contains(markers[1]), F.lit(2)).otherwise(F.lit(None).cast("int")))
