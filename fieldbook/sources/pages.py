"""Page records from dump lines.

A dump line is ``NAME:XHTML``; the name is everything before the first
colon.  Lines without a colon are skipped, and so are names that are empty
or contain '~' (talk and user pages), before any markup is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NON_ARTICLE_MARK = "~"


def page_records(page_lines: DataFrame) -> DataFrame:
    """(page, html) per article line; repeated lines and names give several rows."""
    colon = F.instr("line", ":")
    return (page_lines
            .where(colon > 0)
            .select(F.substring_index("line", ":", 1).alias("page"),
                    F.expr("substr(line, instr(line, ':') + 1)").alias("html"))
            .where((F.col("page") != "") & ~F.col("page").contains(NON_ARTICLE_MARK)))
