"""JSON text in and out of documents, without leaving the JVM.

Payloads are parsed once into Spark's ``variant`` type; fields are then picked
with ``try_variant_get``, which keeps decimal numbers exact.  Canonical text is
``to_json`` of the variant: object members come out sorted by name at every
level, with non-ASCII characters written as themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands after the text in a list; the parser reads on to it only past one complete value.
_AFTER = "after the value"


def parse_strict(text: Column | str) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else null.

    ``try_parse_json`` stops after the first complete value and ignores what follows, so the text
    is parsed as the first of two list members: text after the value breaks the list.
    """
    text = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_AFTER}"]')))

    def value(pair: Column) -> Column:
        whole = F.try_variant_get(pair, "$[1]", "string") == _AFTER
        return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))

    # Naming the pair twice would parse the text twice; as a list member it is parsed once.
    return F.get(F.transform(F.array(pair), value), F.lit(0))


def is_json(text: Column | str) -> Column:
    return parse_strict(text).isNotNull()


def canonical_json(value: Column, time_members: Iterable[str] = ()) -> Column:
    """JSON text of a variant with members sorted at every level.

    Text members named in ``time_members`` that hold a date-time are rewritten
    as ``yyyy-MM-dd HH:mm:ss``: a ``T`` separator becomes a blank and any
    fraction of a second is dropped.
    """
    text = F.to_json(value)
    names = "|".join(re.escape(m) for m in time_members)
    if names:
        # Only times that change are matched, and the name is looked at once a date is found.
        pattern = (r'(\d{4}-\d{2}-\d{2})(?<=(?<!\\)"(?:' + names + r')":"\d{4}-\d{2}-\d{2})'
                   r'(?:T| (?=[\d:]{8}\.))(\d{2}:\d{2}:\d{2})(?:\.\d*)?"')
        text = F.regexp_replace(text, pattern, '$1 $2"')
    return text


def field(value: Column, path: str, type_: str = "string") -> Column:
    """Field at a JSON path (``$.a.b``) as ``type_``, null when absent or not castable."""
    return F.try_variant_get(value, path, type_)


def array_field(value: Column, path: str) -> Column:
    """Array member as ``array<variant>``; null when missing or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def decimal_field(value: Column, path: str) -> Column:
    """A number or numeric string as an exact decimal (38,18); null otherwise."""
    # JSON true and false would be cast to 1 and 0.
    truth = F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "BOOLEAN"
    return F.when(~F.coalesce(truth, F.lit(False)),
                  F.try_variant_get(value, path, "decimal(38,18)"))


def money(value: Column, path: str) -> Column:
    """Two-place money, rounded half away from zero from the exact value (null if it overflows)."""
    return decimal_field(value, path).try_cast("decimal(14,2)")


def whole_number(value: Column, path: str) -> Column:
    """An integer truncated toward zero from a number or numeric string (null if out of range)."""
    return decimal_field(value, path).try_cast("int")


def text_field(value: Column, path: str) -> Column:
    """A text member exactly as given; null for JSON null, absent, or a non-scalar."""
    return F.try_variant_get(value, path, "string")


def present(value: Column, path: str) -> Column:
    """Whether the member exists and is not JSON null."""
    got = F.try_variant_get(value, path, "variant")
    return got.isNotNull() & ~F.coalesce(F.is_variant_null(got), F.lit(False))
