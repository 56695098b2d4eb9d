"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import checkpoint_frame

#: Repeated lines that are sent to all tasks (8 bytes each); more are joined by site.
BROADCAST_LINES = 1_000_000
#: Pages rarely share a line of so many characters by chance.
LONG_LINE = 60


def _line_key(line):
    """A hash of the line, odd when the line is long."""
    return F.xxhash64(line).bitwiseAND(-2).bitwiseOR((F.length(line) >= LONG_LINE).cast("bigint"))


def repeated_lines(docs: DataFrame, max_share: float, min_pages: int,
                   site_col: str = "source", text_col: str = "text") -> DataFrame:
    """(site, lines): the keys of the lines on more than ``max_share`` of a
    site's pages, or half that share for long lines, and on at least
    ``min_pages``.  For each line, pages with the same longest other line count once, so
    copies of a page, exact or not, do not make its lines look like boilerplate."""
    site, text = F.col(site_col).alias("site"), F.col(text_col)
    entries = F.transform(F.filter(F.split(text, "\n", -1), lambda line: line != ""),
                          lambda line: F.struct(F.length(line).alias("length"), _line_key(line).alias("key")))
    pages = docs.where(text.isNotNull()).select(site, entries.alias("entries"))
    longest = F.array_max("entries")
    # a null among a page's lines stands for the page itself
    keys = F.array_distinct(F.concat(F.array(F.lit(None).cast("bigint")), F.col("entries.key")))
    lines = pages.select("site", longest["key"].alias("first"),
                         F.array_max(F.array_remove("entries", longest))["key"].alias("second"), F.explode(keys).alias("line"))
    page = F.when(F.col("line").eqNullSafe(F.col("first")), F.col("second")).otherwise(F.col("first"))
    counts = checkpoint_frame(lines.select("site", page.alias("page"), "line").distinct()
                              .groupBy("site", "line").agg(F.count("*").alias("pages"))
                              .where(F.col("pages") >= min_pages))
    totals = counts.where("line is null").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    return (counts.where("line is not null").join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where(F.col("pages") * (1 + F.col("line").bitwiseAND(1)) > max_share * F.col("total"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, max_share: float = 0.02, min_pages: int = 2,
                        site_col: str = "source", text_col: str = "text") -> DataFrame:
    """Returns ``docs`` with its own columns and every row, the text without the
    lines that its site repeats (see ``repeated_lines``).

    A line is what stands between line feeds; blank lines always stay.  Null
    texts stay null, pages without a site form one site, and a page of repeated
    lines only becomes an empty text.  Passages inside lines, and lines that only
    different sites share, stay.  On a small site two pages are a large share, so
    what they have in common goes from both, unless their longest lines are the same.  A site's list is short: it holds at
    most ``2 / max_share`` times the lines of an average page.
    """
    sites = checkpoint_frame(repeated_lines(docs, max_share, min_pages, site_col, text_col))
    sites = sites.select(F.struct("site", "lines").alias("_repeated_lines"))
    lines = F.col("_repeated_lines.lines")
    if (sites.agg(F.sum(F.size(lines) + 1)).first()[0] or 0) <= BROADCAST_LINES:
        sites = F.broadcast(sites)
    text = F.col(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n", -1),
                                 lambda line: ~F.array_contains(lines, _line_key(line))), "\n")
    joined = docs.join(sites, F.col(site_col).eqNullSafe(F.col("_repeated_lines.site")), "left")
    return (joined.withColumn(text_col, F.when(lines.isNull(), text).otherwise(kept))
            .select(*docs.columns))
