"""Series and maps packed as JSON text inside table cells.

Counts are read leniently per element: JSON numbers and numeric strings become ``bigint``,
anything else (``null``, text) becomes NULL. A cell that is NULL, empty or not valid JSON of
the expected shape gives NULL, which the unpacking operators treat as "no entries".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(cell: Column) -> Column:
    """The cell without the white space that JSON allows after a value."""
    return F.rtrim(cell, F.lit(" \t\n\r"))


def count_array(text: Column | str) -> Column:
    """``array<bigint>`` from a JSON array of counts such as ``[1,"2",null]``.

    Elements are parsed as text and the array is cast as a whole (element-wise, in generated
    code), so a non-integer element becomes NULL without a per-element lambda.
    """
    return text_array(text).try_cast("array<bigint>")


def count_map(text: Column | str) -> Column:
    """``map<string,bigint>`` from a JSON object of code to count such as ``{"360610001001":4}``."""
    return text_map(text).try_cast("map<string,bigint>")


def text_array(text: Column | str) -> Column:
    """``array<string>`` with each element's JSON text, or NULL when unreadable.

    The parser ignores what follows a complete value, so the cell is parsed as the one value of a
    surrounding object, where anything after it is an error.
    """
    cell = _col(text)
    parsed = F.from_json(F.concat(F.lit('{"v":'), cell, F.lit("}")), "v array<string>")
    return F.when(_trimmed(cell).endswith("]"), parsed["v"])


def text_map(text: Column | str) -> Column:
    """``map<string,string>`` with each value's JSON text, or NULL when unreadable. The
    cell is parsed as the only element of a surrounding array, for the same reason."""
    cell = _col(text)
    parsed = F.from_json(F.concat(F.lit("["), cell, F.lit("]")), "array<map<string,string>>")
    return F.when((F.size(parsed) == 1) & _trimmed(cell).endswith("}"), parsed[0])


def is_integer_text(text: Column | str) -> Column:
    """True when the text is an optionally signed run of digits."""
    return _col(text).rlike(r"^[+-]?[0-9]+$")


def integer_or_null(text: Column | str) -> Column:
    """The text read as ``bigint`` when it is an integer, else NULL."""
    return F.when(is_integer_text(text), _col(text).try_cast("bigint"))
