"""Column expressions for wiki dump records and wiki link markup.

Everything here is a plain Spark column expression, so parsing runs inside
the JVM (mostly inside whole-stage code generation) on whatever partitioning
the input has. No Python runs per row.

Rules, as the link graph defines them:

* A page title is the text between the record's first ``<title>`` and the
  next ``</title>``. Every whitespace character (space, tab, LF, VT, FF, CR)
  becomes one ``_``. Titles are not trimmed, case-folded or entity-decoded.
* A page body runs from the ``>`` that closes the first ``<text`` up to the
  next ``</text>``; it is empty when either is missing (a self-closing text
  element gives an empty body).
* A link is the shortest ``[[...]]`` span on one line: ``[[``, one or more
  characters that are not line terminators, then ``]]``.
* A link's target is its text after ``[[`` up to the first ``#`` in the link,
  else the first ``|``, else the first ``]``; whitespace then becomes ``_``
  and commas are deleted. Empty targets are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters of titles and targets: space, tab, LF, VT, FF, CR.
WHITESPACE_CHARS = " \t\n\u000b\f\r"
# Java regular-expression syntax (Spark's regex engine): '.' without DOTALL
# excludes LF, CR, U+0085, U+2028 and U+2029, the line terminators a link may
# not span.
LINK_PATTERN = r"\[\[.+?\]\]"

TITLE_OPEN, TITLE_CLOSE = "<title>", "</title>"
TEXT_OPEN, TEXT_CLOSE = "<text", "</text>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _between(text: Column, open_tag: str, close_tag: str) -> tuple[Column, Column]:
    """Start position and length of the text between the first ``open_tag``
    and the next ``close_tag`` (0-length, start 0 when either is missing)."""
    start = F.position(F.lit(open_tag), text)
    after = start + F.lit(len(open_tag))
    stop = F.when(start > 0, F.position(F.lit(close_tag), text, after)).otherwise(F.lit(0))
    found = (start > 0) & (stop > 0)
    return F.when(found, after).otherwise(F.lit(0)), F.when(found, stop - after).otherwise(F.lit(0))


def normalise_whitespace(c: Column | str) -> Column:
    """Replace every whitespace character (space, tab, LF, VT, FF, CR) by ``_``."""
    return F.translate(_col(c), WHITESPACE_CHARS, "_" * len(WHITESPACE_CHARS))


def raw_title(xml: Column | str) -> Column:
    """Title text as written between the first title tags; null when absent."""
    x = _col(xml)
    start, length = _between(x, TITLE_OPEN, TITLE_CLOSE)
    return F.when(start > 0, F.substring(x, start, length))


def page_title(xml: Column | str) -> Column:
    """Normalised page title; null when the record has no title element."""
    return normalise_whitespace(raw_title(xml))


def page_body(xml: Column | str) -> Column:
    """Wiki body of a record; empty string when it has none."""
    x = _col(xml)
    open_at = F.position(F.lit(TEXT_OPEN), x)
    gt = F.when(open_at > 0, F.position(F.lit(">"), x, open_at + F.lit(len(TEXT_OPEN)))) \
        .otherwise(F.lit(0))
    close_at = F.when(gt > 0, F.position(F.lit(TEXT_CLOSE), x, gt + F.lit(1))).otherwise(F.lit(0))
    return F.when(close_at > 0, F.substring(x, gt + F.lit(1), close_at - gt - F.lit(1))) \
        .otherwise(F.lit(""))


def wiki_links(body: Column | str) -> Column:
    """All raw ``[[...]]`` spans of a body, in order, repeats kept."""
    return F.regexp_extract_all(_col(body), F.lit(LINK_PATTERN), 0)


def link_target(link: Column) -> Column:
    """Normalised target of one raw link (may be the empty string)."""
    hash_at = F.instr(link, "#")
    pipe_at = F.instr(link, "|")
    bracket_at = F.instr(link, "]")
    stop = F.when(hash_at > 0, hash_at).when(pipe_at > 0, pipe_at).otherwise(bracket_at)
    raw = F.substring(link, F.lit(3), stop - F.lit(3))
    return F.replace(normalise_whitespace(raw), F.lit(","), F.lit(""))


def link_targets(links: Column | str) -> Column:
    """Targets of an array of raw links, in order, empty targets dropped."""
    return F.filter(F.transform(_col(links), link_target), lambda t: t != F.lit(""))


def body_targets(body: Column | str) -> Column:
    """Targets of a wiki body, in link order, repeats kept."""
    return link_targets(wiki_links(body))


def distinct_body_targets(body: Column | str) -> Column:
    """Distinct targets of a wiki body, first occurrence order."""
    return F.array_distinct(body_targets(body))


def loose_spelling(title: Column | str) -> Column:
    """What titles that only differ in spelling have in common (may be the empty string).

    The text from the first ``|`` on and commas go; no-break spaces count as
    ``_``, of which one is left in a row and none at the ends; the first
    letter is small. All else stays as it is.
    """
    name = F.replace(F.translate(F.substring_index(_col(title), "|", 1), "\u00a0", "_"), F.lit(","), F.lit(""))
    name = F.regexp_replace(F.regexp_replace(name, "_+", "_"), "^_|_$", "")
    return F.concat(F.lower(F.substring(name, 1, 1)), F.substring(name, F.lit(2), F.length(name)))


def record_time(xml: Column | str) -> Column:
    """Time of a record's first timestamp (such as ``2026-03-01T00:00:00Z``); null without a valid one."""
    x = _col(xml)
    start, length = _between(x, "<timestamp>", "</timestamp>")
    return F.try_to_timestamp(F.when(start > 0, F.substring(x, start, length)), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
