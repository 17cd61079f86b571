"""Normalization of extracted hrefs into article link targets.

An href is URL-decoded ('+' becomes a space, %XX escapes are UTF-8 bytes;
the raw text is used when an escape is malformed).  It names an article
when the decoded text starts with '.', contains '/' and ends in '.html'.
The target is the text after the last '/' up to that final '.html'; empty
targets and targets containing '~' (talk and user pages) are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_SUFFIX = ".html"
NON_ARTICLE_MARK = "~"


def link_target(href: Column) -> Column:
    """The article name an href points to, or NULL when it is not an article link."""
    decoded = F.coalesce(F.try_url_decode(href), href)
    last_segment = F.substring_index(decoded, "/", -1)
    name = F.left(last_segment, F.length(last_segment) - F.lit(len(ARTICLE_SUFFIX)))
    is_article = (
        decoded.startswith(".")
        & decoded.contains("/")
        & decoded.endswith(ARTICLE_SUFFIX)
    )
    keep = is_article & (name != "") & ~name.contains(NON_ARTICLE_MARK)
    return F.when(keep, name)


def article_targets(hrefs: Column) -> Column:
    """Distinct article targets of an href array, in order of first appearance."""
    targets = F.transform(hrefs, link_target)
    return F.array_distinct(F.filter(targets, lambda t: t.isNotNull()))
