"""Expressions over CRM custom-field lists (``array<field>``).

A field element is ``struct<id, fieldCode, fieldName, contentType, content,
optionList array<struct<key, value, subOptionList>>>``.  ``content`` is a
scalar or a list held as JSON text.  Everything here is a higher-order
function over the array (``filter``, ``transform``), evaluated in the JVM
per row: pivoting custom fields needs no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.text import canonical_int_text, col_of

# Characters Python's ``str.split()`` treats as whitespace, for label cleaning.
WHITESPACE = r"[\s\x1c-\x1f\x85\p{Z}]+"


def last_field(fields: str | Column, code: str) -> Column:
    """The last element whose ``fieldCode`` equals ``code``; NULL when none."""
    matching = F.filter(col_of(fields), lambda e: e["fieldCode"] == F.lit(code))
    return F.try_element_at(matching, F.lit(-1))


def first_field(fields: str | Column, code: str) -> Column:
    """The first element whose ``fieldCode`` equals ``code``; NULL when none."""
    matching = F.filter(col_of(fields), lambda e: e["fieldCode"] == F.lit(code))
    return F.try_element_at(matching, F.lit(1))


def content_keys(content: Column) -> Column:
    """The keys of list content (JSON text such as ``["1","3"]`` or ``[2,1]``).

    NULL when the content is not a JSON array.  Numbers are kept as their
    text, so ``[2, 1]`` gives ``["2", "1"]``.
    """
    is_list = F.trim(content).startswith("[")
    return F.when(is_list, F.from_json(content, "array<string>"))


def option_label(field: Column, key: Column) -> Column:
    """Label of ``key`` in ``field``'s own option list, by canonical key text."""
    canon = canonical_int_text(key)
    hits = F.filter(field["optionList"], lambda o: canonical_int_text(o["key"]) == canon)
    return F.try_element_at(hits, F.lit(1))["value"]


def list_labels(field: Column, keys: Column, strip_whitespace: bool = False) -> Column:
    """Labels of ``keys`` in content order; unknown keys are dropped."""
    labels = F.transform(keys, lambda k: option_label(field, k))
    if strip_whitespace:
        labels = F.transform(labels, lambda v: F.regexp_replace(v, WHITESPACE, ""))
    return F.filter(labels, lambda v: v.isNotNull())


def decoded_labels(field: Column, strip_whitespace: bool = False) -> Column:
    """Labels of a field's content: list content in order, scalar content as one.

    NULL when the element or its content is NULL.  An empty array when
    nothing matches.
    """
    content = field["content"]
    keys = F.coalesce(content_keys(content), F.array(content))
    return F.when(content.isNotNull(), list_labels(field, keys, strip_whitespace))


def scalar_label(field: Column) -> Column:
    """Label of scalar content; NULL when nothing matches."""
    return option_label(field, field["content"])


def first_label(field: Column) -> Column:
    """Label, without white space, of the first key of list content or of scalar content."""
    keys = F.coalesce(content_keys(field["content"]), F.array(field["content"]))
    return F.regexp_replace(option_label(field, F.try_element_at(keys, F.lit(1))), WHITESPACE, "")


def content_or_blank(field: Column) -> Column:
    """Canonical content; ``''`` when the element or its content is missing, NULL for null tokens."""
    content = field["content"]
    return F.when(field.isNull() | content.isNull(), F.lit("")) \
        .when(~content.isin("None", "nan", "NULL"), canonical_int_text(content))


def empty_to_null(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def last_element(arr: str | Column) -> Column:
    """The last element of a nested list (NULL for an empty or NULL list)."""
    return F.try_element_at(col_of(arr), F.lit(-1))
