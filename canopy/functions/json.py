"""Judging JSON text as a whole document.

Spark's JSON readers stop after the first complete value, so text followed by anything
else still reads as valid. Here a text only counts as JSON if it is one value and nothing more.
The readers' own record of broken input is the judge, so whatever they can read is accepted,
objects that repeat a key included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BROKEN = "_broken"
_OPTIONS = {"columnNameOfCorruptRecord": _BROKEN, "allowSingleQuotes": "false"}


def _read(text: Column, kind: str) -> Column:
    return F.from_json(text, f"v {kind}, {_BROKEN} string", _OPTIONS)


def json_document(text: Column, kind: str = "string") -> Column:
    """The text as a struct with ``v`` and ``whole``: its value read as ``kind``, and whether all of it is that one value.

    The text is read as a member of an object and as an element of an array: what closes one
    of them early or adds a second value breaks the other. As ``string``, any value keeps its
    JSON text (strings lose their quotes); as ``array<string>``, so does each element.
    """
    member = _read(F.concat(F.lit('{"v":'), text, F.lit("}")), kind)
    element = _read(F.concat(F.lit('{"v":['), text, F.lit("]}")), "array<string>")
    whole = member["v"].isNotNull() & member[_BROKEN].isNull() & element[_BROKEN].isNull() & (F.size(element["v"]) == 1)
    return F.struct(member["v"].alias("v"), F.coalesce(whole, F.lit(False)).alias("whole"))


def is_string_member(obj: Column, name: str) -> Column:
    """Whether member ``name`` of a JSON object's text is a string, told from the text around its value."""
    value = F.get_json_object(obj, f"$.{name}")
    nested = F.from_json(obj, f"{name} struct<_: string>")[name].isNotNull() | F.from_json(obj, f"{name} array<string>")[name].isNotNull()
    bare = value.rlike(r"^(true|false|-?[0-9][0-9.eE+-]*)$")
    quoted = F.regexp_replace(obj, r"\s+", "").contains(F.concat(F.lit(f'"{name}":"'), value, F.lit('"')))
    return F.coalesce(value.isNotNull() & ~nested & (~bare | quoted), F.lit(False))


def member_json(obj: Column, name: str) -> Column:
    """Member ``name`` of a JSON object's text as JSON text in source order; null if missing or null.

    Spark drops the quotes of a string member; they are put back.
    """
    value = F.get_json_object(obj, f"$.{name}")
    quoted = F.to_json(F.array(value))
    maybe = obj.rlike(rf'"{name}"\s*:\s*"')
    return F.when(maybe & is_string_member(obj, name), F.substring(quoted, F.lit(2), F.length(quoted) - 2)).otherwise(value)
