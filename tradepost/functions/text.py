"""Text folding, display names and free-text sanitising."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Translation table from accented letters to their base letter.

    Built by rule rather than listed: every letter up to U+1FFF whose canonical
    decomposition is another letter and combining marks (U+0300..U+036F) maps to
    that letter. The marks are deleted, so that it does not matter how an
    accented letter is stored. A final sigma equals any other.
    """
    marks = {chr(cp) for cp in range(0x0300, 0x0370)}
    src, dst = ["\u03c2"], ["\u03c3"]
    for ch in map(chr, range(0x00C0, 0x2000)):
        base, *rest = unicodedata.normalize("NFD", ch)
        if rest and base.isalpha() and marks.issuperset(rest):
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(sorted(marks)), "".join(dst)


def fold(col: Column | str) -> Column:
    """Lower-case and strip accents: 'Émile' -> 'emile'."""
    src, dst = _accent_table()
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), src, dst)


def full_name(first: Column | str, last: Column | str) -> Column:
    """first + ' ' + last exactly as stored (null if a part is null)."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def public_name(first: Column | str, last: Column | str) -> Column:
    """Reviewer name as shown publicly: 'Thandi M.'"""
    f = F.col(first) if isinstance(first, str) else first
    l = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), F.substring(l, 1, 1), F.lit("."))


def present(col: Column | str) -> Column:
    """True when a text value is neither null nor ''."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def join_non_empty(parts: list[Column], sep: str = ", ") -> Column:
    """Join the parts that are neither null nor '' with sep; '' if none."""
    arr = F.filter(F.array(*parts), lambda x: x.isNotNull() & (x != F.lit("")))
    return F.array_join(arr, sep)


# Characters removed from both ends of free text before tags are stripped:
# space, tab, newline, carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"
_TRIM_RE = "\\A[ \\t\\n\\r\\x00\\x0B]+|[ \\t\\n\\r\\x00\\x0B]+\\z"
# A tag: '<' followed by a letter, '/', '!' or '?', through the next '>' or the end.
_TAG_RE = "<[\\p{L}/!?][^>]*(?:>|\\z)"


def trim_blank(col: Column) -> Column:
    return F.regexp_replace(col, _TRIM_RE, "")


def strip_tags(col: Column) -> Column:
    return F.regexp_replace(col, _TAG_RE, "")


def html_escape(col: Column) -> Column:
    """Escape & < > " ' as &amp; &lt; &gt; &quot; &#039; (ampersand first)."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def words(col: Column) -> Column:
    """Folded words of a text: maximal runs of letters and digits."""
    folded = fold(F.coalesce(col, F.lit("")))
    return F.filter(F.split(folded, "[^\\p{L}\\p{N}]+"), lambda w: w != F.lit(""))


def words_of(value: str) -> list[str]:
    """The same words of a text that is at hand, such as a query."""
    src, dst = _accent_table()
    table = {ord(c): dst[i] if i < len(dst) else None for i, c in enumerate(src)}
    return re.findall(r"[^\W_]+", value.lower().translate(table))
