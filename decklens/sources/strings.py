"""Archetype entries from string-resource lines.

An entry is a line ``!setname 0x<hex> <name>[<TAB><original name>]``; comments
(lines starting with ``#`` after stripping) and other directives are skipped. The lines
carry their file order (``line_no``), so entries keep it without reading whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.text import strip_ascii

# Directive, lower-case hex code, one whitespace character, then the rest of the line.
SETNAME_LINE = r"^!setname\s+0x([0-9a-f]+)\s+?(.*)$"


def scan_archetypes(lines: DataFrame) -> DataFrame:
    """``resource, position, line_no, code, name, origin_name`` per archetype entry, with
    ``position`` the 0-based entry order within its resource."""
    stripped = lines.distinct().select("resource", "line_no", strip_ascii("line").alias("line"))
    entries = stripped.filter(~F.col("line").startswith("#") & F.col("line").rlike(SETNAME_LINE))
    rest = F.regexp_extract("line", SETNAME_LINE, 2)
    tab = F.instr(rest, "\t")
    name = F.when(tab > 0, F.substring(rest, F.lit(1), tab - 1)).otherwise(rest)
    origin = F.when(tab > 0, F.substring(rest, tab + 1, F.length(rest))).otherwise(F.lit(""))
    code = F.conv(F.regexp_extract("line", SETNAME_LINE, 1), 16, 10).try_cast("bigint")
    parsed = entries.select("resource", "line_no", code.alias("code"),
                            strip_ascii(name).alias("name"), strip_ascii(origin).alias("origin_name"))
    # One window per resource file: string resources are game configuration files of a few
    # thousand lines whose size does not grow with the decks or replays processed.
    w = Window.partitionBy("resource").orderBy("line_no")
    return (parsed.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
            .select("resource", "position", "line_no", "code", "name", "origin_name"))
