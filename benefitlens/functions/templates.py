"""Prompt templates filled from columns without re-reading inserted values."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace every ``{name}`` of ``template`` whose name is in ``values``.

    The template is split once, on the driver, into literal parts and
    placeholders; the result is a native ``concat``, so braces inside the
    inserted values are never treated as placeholders. NULL values insert
    the empty string. Unknown ``{...}`` text stays literal.
    """
    names = "|".join(re.escape(n) for n in values)
    parts: list[Column] = []
    pos = 0
    if names:
        for m in re.finditer(r"\{(" + names + r")\}", template):
            if m.start() > pos:
                parts.append(F.lit(template[pos:m.start()]))
            parts.append(F.coalesce(values[m.group(1)], F.lit("")))
            pos = m.end()
    if pos < len(template) or not parts:
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)
