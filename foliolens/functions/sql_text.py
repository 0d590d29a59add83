"""Pattern counts over SQL text: joins, common table expressions and window functions.

These are regular-expression counts evaluated by Spark on each row's text,
not a SQL parser. Structural mode first removes comments that lie outside
single-quoted strings: the pattern matches a quoted string or a comment,
and the replacement keeps only the captured string, so comment markers
inside quotes survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted string (kept), a line comment, or a block comment that may run
# unterminated to the end of the text.
# The runs inside quotes are possessive, so long strings need no stack.
COMMENTS = r"('[^']*+(?:''[^']*+)*+')|--[^\n]*+|/\*[\s\S]*?(?:\*/|\z)"
JOIN = r"(?i)\b(?:inner|left|right|full|cross)(?:\s+outer)?\s+join\b"
CTE = r"(?i)(?:\bwith\b(?:\s+recursive\b)?|,)\s*[a-z_][a-z0-9_]*\s+as\s*\("
# The named windows of a WINDOW clause look like common table expressions.
NAMED_WINDOW = r"(?i)\bwindow\s+[a-z_][a-z0-9_]*\s+as\s*\("
# What opens or closes a parenthesis, with the word or comma and the name before one that defines something.
PARENTHESES = r"(?i)(?:\b(?:with(?:\s+recursive)?|window)\b|,)\s*[a-z_][a-z0-9_]*\s+as\s*\(|[()]"
QUOTED = r"'[^']*+(?:''[^']*+)*+'"
WINDOW = r"(?i)\bover\s*\("
KEYWORDS = {"join_count": r"(?i)\bjoin\b", "cte_count": r"(?i)\bwith\b", "window_function_count": r"(?i)\bover\b"}


def strip_comments(sql: Column) -> Column:
    return F.regexp_replace(sql, COMMENTS, "$1")


def _count_in_with_lists(text: Column) -> Column:
    """How many names a WITH list defines, told from those of WINDOW clauses at any depth of parentheses.

    ``lists`` holds, for each open parenthesis, which kind of list stands in
    it: a comma continues the list at its own depth.
    """
    found = F.regexp_extract_all(F.regexp_replace(text, QUOTED, "''"), F.lit(PARENTHESES), F.lit(0))
    none, with_list, window_list = F.lit(0), F.lit(1), F.lit(2)

    def step(state: Column, token: Column) -> Column:
        lists, count = state["lists"], state["count"]
        around = F.slice(lists, F.lit(1), F.greatest(F.size(lists) - 1, F.lit(0)))
        begins = F.when(token.rlike("(?i)^with"), with_list).when(token.rlike("(?i)^window"), window_list)
        continues = token.startswith(",") & (F.element_at(lists, -1) == with_list)
        opened = F.when(begins.isNotNull(), F.concat(around, F.array(begins, none))).otherwise(F.array_append(lists, none))
        closed = F.when(F.size(lists) > 1, around).otherwise(lists)
        return F.struct(
            F.when(token == ")", closed).otherwise(opened).alias("lists"),
            (count + F.when((begins == with_list) | continues, 1).otherwise(0)).alias("count"),
        )

    start = F.struct(F.array(none).alias("lists"), F.lit(0).alias("count"))
    return F.aggregate(found, start, step, lambda state: state["count"])


def complexity_columns(sql: Column, mode: str = "structural") -> dict[str, Column]:
    """join_count, cte_count and window_function_count as int columns."""
    if mode == "keyword":
        return {name: F.regexp_count(sql, F.lit(p)).cast("int") for name, p in KEYWORDS.items()}
    if mode != "structural":
        raise ValueError("mode must be 'structural' or 'keyword'")
    text = strip_comments(sql)
    ctes = F.when(text.rlike(NAMED_WINDOW), _count_in_with_lists(text)).otherwise(F.regexp_count(text, F.lit(CTE)))
    return {
        "join_count": F.regexp_count(text, F.lit(JOIN)).cast("int"),
        "cte_count": ctes.cast("int"),
        "window_function_count": F.regexp_count(text, F.lit(WINDOW)).cast("int"),
    }
