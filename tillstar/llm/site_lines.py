"""Remove lines that a web site repeats on many of its pages.

The visible text of a page is cut into lines at line breaks and block tags.  A
line is boilerplate when the share of the host's pages that contain it exceeds
a ratio.  Counting uses hashes of lines, once per page.

A host's boilerplate is short, whatever its size: lines found on over a third of
the pages are at most three times as many as an average page has.  So it travels
as one array per host, and pages never leave their place to be cleaned unless
the hosts are too many to broadcast.

Defined cases: a NULL page has no lines; pages whose URL names no host are left
as they are; repeated rows count as pages; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.storage import store_and_read

_HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
_BREAK = (r"(?i)[\r\n]+|</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header"
          r"|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def host(url: Column) -> Column:
    """The host in lower case; NULL where there is none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.when(found != "", F.lower(found))


def visible_lines(html: Column) -> Column:
    """Lines of text as a reader sees them, without markup and blank lines."""
    def clean(line: Column) -> Column:
        line = F.regexp_replace(line, "<[^>]*>", "")
        for entity, char in _ENTITIES.items():
            line = F.replace(line, F.lit(entity), F.lit(char))
        return F.trim(F.regexp_replace(line, r"[\s ]+", " "))

    shown = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, "")
    return F.filter(F.transform(F.split(shown, _BREAK), clean), lambda line: line != "")


def without_boilerplate(pages: DataFrame, max_ratio: float = 0.34, min_pages: int = 3) -> DataFrame:
    """``page_id, host, n_lines, n_dropped, text`` for every page.

    Drops the lines that occur on more than ``max_ratio`` of their host's pages
    and on at least ``min_pages`` of them.  Reads ``page_id, url, html``.
    """
    lined = store_and_read(pages.select("page_id", host(F.col("url")).alias("host"),
                                        visible_lines(F.col("html")).alias("lines")), "site-lines")
    sites = lined.filter("host IS NOT NULL")
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counted = sites.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(
        F.count("*").alias("n")).filter(F.col("n") >= min_pages)
    totals = sites.groupBy("host").agg(F.count("*").alias("pages"))
    repeated = store_and_read(counted.join(totals, "host").filter(F.col("n") > max_ratio * F.col("pages"))
                              .groupBy("host").agg(F.collect_list("line").alias("repeated")), "site-boilerplate")
    kept = F.filter("lines", lambda line: ~F.array_contains("repeated", F.xxhash64(line)))
    return (lined.join(repeated, "host", "left")
            .withColumn("kept", F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(kept))
            .select("page_id", "host", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))
