"""Reading a JSON document's text where Spark's readers would rewrite or type it.

``json_fragments`` returns parts of a document exactly as they stand in it, and ``json_paths`` lists every path
that occurs.  Both are small per-document helpers behind Arrow-batched functions; they expect documents already
found valid (``functions.json_doc``).
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from json.decoder import JSONDecoder, scanstring

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.tsql import col_of

_SKIP = re.compile(r"[\s,:]*")


def _decoder() -> JSONDecoder:
    """Numbers are only recognised, never converted, so their length does not matter."""
    return JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0)


def _parts(text: str) -> list[tuple[str | None, str]]:
    """Members of an object as (key, text) or elements of an array as (None, text)."""
    at = _SKIP.match(text).end()
    keyed, decoder = text[at] == "{", _decoder()
    at, parts = _SKIP.match(text, at + 1).end(), []
    while text[at] not in "]}":
        key = None
        if keyed:
            key, at = scanstring(text, at + 1)
            at = _SKIP.match(text, at).end()
        end = decoder.raw_decode(text, at)[1]
        parts.append((key, text[at:end]))
        at = _SKIP.match(text, end).end()
    return parts


def fragments_at(text: str | None, path: list[str]) -> list[str | None]:
    """Objects and arrays at ``path`` as written; ``*`` steps through an array's elements.

    One entry per element of the arrays passed, None where the rest of the path is missing or a scalar.
    """
    if text is None or not text.lstrip().startswith(("{", "[")):
        return [] if "*" in path else [None]
    if not path:
        return [text.strip()]
    step, rest = path[0], path[1:]
    is_array = text.lstrip()[0] == "["
    if step == "*":
        return [found for _, part in _parts(text) for found in fragments_at(part, rest)] if is_array else []
    members = {} if is_array else dict(_parts(text))
    return fragments_at(members.get(step), rest)


def json_fragments(text, path: list[str]) -> Column:
    """Array of the objects and arrays at ``path``, exactly as they stand in the document."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.pandas_udf("array<string>")
    def read(docs: pd.Series) -> pd.Series:
        return docs.map(lambda d: fragments_at(d, path))

    return read.asNondeterministic()(col_of(text))


def _storable(key: str) -> str:
    """The key with every half of a surrogate pair that stands alone replaced, as no text can hold one."""
    return key if key.isascii() else key.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _type_name(value) -> str:
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
    return names.get(type(value), "null")


def paths_of(text: str) -> Counter:
    """How often each (path, value type) below the root occurs in one document."""
    found: Counter = Counter()
    pending = [("$", _decoder().decode(text))]
    while pending:
        path, value = pending.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{_storable(key)}", member) for key, member in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[*]", element) for element in value]
        else:
            continue
        found.update((p, _type_name(v)) for p, v in inner)
        pending += inner
    return found


def json_paths(text) -> Column:
    """Array of (path, value_type, value_count), one entry per distinct path and type of the document."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.pandas_udf("array<struct<path string, value_type string, value_count bigint>>")
    def read(docs: pd.Series) -> pd.Series:
        return docs.map(lambda d: [{"path": p, "value_type": t, "value_count": n} for (p, t), n in paths_of(d).items()])

    return read.asNondeterministic()(col_of(text))
