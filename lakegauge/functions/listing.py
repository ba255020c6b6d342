"""Parse the ``key:value`` lines of an extended table listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keys of a complete table block, in metastore output order.
BLOCK_START_KEY = "tableName"
TEXT_KEYS = (
    BLOCK_START_KEY,
    "owner",
    "location",
    "inputformat",
    "outputformat",
    "columns",
    "partitioned",
    "partitionColumns",
)
NUMERIC_KEYS = (
    "totalNumberFiles",
    "totalFileSize",
    "maxFileSize",
    "minFileSize",
    "lastAccessTime",
    "lastUpdateTime",
)
BLOCK_KEYS = TEXT_KEYS + NUMERIC_KEYS

# Maximum nesting depth of column types handled by the regex fast path.
MAX_REGEX_DEPTH = 6


def parse_line_key(line: Column) -> Column:
    """Return the text before the first colon, or null if there is no colon."""
    return F.when(line.contains(":"), F.substring_index(line, ":", 1))


def parse_line_value(line: Column, compat: bool = False) -> Column:
    """Return all text after the first colon, or null if there is no colon.

    ``compat`` reproduces legacy parsing: trailing colons are stripped, and a value that still
    contains a colon becomes an empty string.
    """
    value = F.when(line.contains(":"), F.substr(line, F.instr(line, ":") + 1))
    if not compat:
        return value
    stripped = F.rtrim(value, F.lit(":"))
    return F.when(stripped.contains(":"), "").otherwise(stripped)


def naive_column_count(column_list: Column) -> Column:
    """Count columns as commas plus one, which miscounts ``decimal(10,2)`` as two columns."""
    return F.regexp_count(column_list, F.lit(",")) + 1


def split_column_entries(column_list: Column) -> Column:
    """The trimmed, non-empty entries of ``struct columns { i64 id, decimal(10,2) fee}``.

    A pattern reads the usual lists in one pass; a slower way reads those that nest more deeply or
    leave a bracket open. Null if the list lacks a brace.
    """
    body = F.regexp_extract(column_list, r"(?s)\{(.*)\}", 1)
    bracket_pattern = _build_bracket_pattern(MAX_REGEX_DEPTH)
    use_fast_path = body.rlike(rf"\A(?:[^()<>]++|{bracket_pattern})*+\z")
    token_pattern = rf"(?:[^ ,()<>]++|{bracket_pattern})"
    entries = F.when(
        use_fast_path,
        F.regexp_extract_all(
            body, F.lit(f"{token_pattern}(?: *+{token_pattern})*+"), 0
        ),
    )
    has_braces = column_list.contains("{") & column_list.contains("}")
    return F.when(has_braces, entries.otherwise(_split_nested_entries(body)))


def parse_column_name(entry: Column) -> Column:
    """Return the column name, which follows the entry's last space."""
    return F.substring_index(entry, " ", -1)


def parse_column_type(entry: Column) -> Column:
    """Return the column type, which precedes the entry's last space; null if there is no space."""
    length = F.length(entry) - F.length(parse_column_name(entry)) - 1
    return F.when(entry.contains(" "), F.left(entry, length))


def _build_bracket_pattern(depth: int) -> str:
    """Build a regex for text in parentheses or angle brackets, nested up to ``depth`` levels."""
    nested = f"|{_build_bracket_pattern(depth - 1)}" if depth > 1 else ""
    return f"[(<](?:[^()<>]++{nested})*+[)>]"


def _split_nested_entries(body: Column) -> Column:
    """Split on every comma, then rejoin fragments that fall inside an open bracket."""
    initial_state = F.expr(
        "struct(cast(array() AS array<string>) AS entries, 0 AS depth)"
    )

    def merge_fragment(state: Column, fragment: Column) -> Column:
        entries, depth = state["entries"], state["depth"]
        rejoined = F.concat_ws(",", F.try_element_at(entries, F.lit(-1)), fragment)
        merged = F.array_append(F.slice(entries, 1, F.size(entries) - 1), rejoined)
        depth_delta = F.regexp_count(fragment, F.lit("[(<]")) - F.regexp_count(
            fragment, F.lit("[)>]")
        )
        return F.struct(
            F.when(depth > 0, merged)
            .otherwise(F.array_append(entries, fragment))
            .alias("entries"),
            F.greatest(depth + depth_delta, F.lit(0)).alias("depth"),
        )

    entries = F.aggregate(F.split(body, ","), initial_state, merge_fragment)["entries"]
    return F.array_remove(F.transform(entries, lambda entry: F.trim(entry)), "")
