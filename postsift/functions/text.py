"""Text transforms on a string column.

Regular expressions are Java's: ``\\w`` and ``\\s`` are ASCII classes
(``\\s`` is space, tab, line feed, vertical tab, form feed, carriage return) and
``.`` matches anything but a line terminator (line feed, carriage return, U+0085,
U+2028, U+2029).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUR_SPACES = " " * 4

# Leading or trailing characters with code at most U+0020, as Java's String.trim removes them.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A repost, "RT @user: body"; group 1 is the body. Unanchored and greedy on purpose.
REPOST_PATTERN = r"\w{2}\s@.+:\s(.+)"
# A leading repost marker only.
REPOST_MARKER = r"^RT @\w+:\s"
# A URL with its scheme, up to the next white space.
URL_PATTERN = r"https?://\S+"
# The three literal characters backslash, dot, star.
BACKSLASH_DOT_STAR = "\\.*"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: Column | str) -> Column:
    """Remove leading and trailing characters with code at most U+0020."""
    return F.regexp_replace(col(c), _EDGE_BLANKS, "")


def normalize_text(c: Column | str, csv: bool = False) -> Column:
    """Remove round brackets and lowercase; with ``csv``, also drop white space after commas."""
    out = F.lower(F.translate(col(c), "()", ""))
    if csv:
        out = F.regexp_replace(out, r",\s+", ",")
    return out


def tokenize(c: Column | str) -> Column:
    """Trim, then split at every single space; two spaces give an empty token."""
    return F.split(jtrim(c), " ")


def first_field(c: Column | str, sep: str = "|") -> Column:
    """Replace each ``sep`` by four spaces, then keep what precedes the first four spaces."""
    spaced = F.replace(col(c), F.lit(sep), F.lit(FOUR_SPACES))
    return F.substring_index(spaced, FOUR_SPACES, 1)


def repost_body(c: Column | str, keep_originals: bool = False) -> Column:
    """Body of ``RT @user: body``.

    By default text that is not a repost becomes ``""``; with ``keep_originals``
    only a leading ``RT @user: `` marker is removed and other text stays.
    """
    if keep_originals:
        return F.regexp_replace(col(c), REPOST_MARKER, "")
    return F.regexp_extract(col(c), REPOST_PATTERN, 1)


def strip_urls(c: Column | str, keep_tail: bool = False) -> Column:
    """Delete from each ``http`` to the end of its line, then trim.

    With ``keep_tail`` only the URLs themselves (``http://`` or ``https://`` and the
    non-blank characters after it) are deleted.
    """
    pattern = URL_PATTERN if keep_tail else "http.*"
    return jtrim(F.regexp_replace(col(c), pattern, ""))


def hashtag_candidates(c: Column | str) -> Column:
    """Pieces between white space or ``_`` that contain ``#``, joined by single spaces."""
    pieces = F.split(col(c), r"[\s_]")
    return F.array_join(F.filter(pieces, lambda p: p.contains("#")), " ")


def strip_dots(c: Column | str, all_dots: bool = False) -> Column:
    """Remove the literal ``\\.*`` sequence, or with ``all_dots`` every ``.``."""
    if all_dots:
        return F.translate(col(c), ".", "")
    return F.replace(col(c), F.lit(BACKSLASH_DOT_STAR), F.lit(""))


def text_hashtag_pieces(c: Column | str) -> Column:
    """Comma-separated pieces of the white-space tokens that start with ``#``.

    ``#x, #y`` gives ``#x``, ``#y``; ``#a,b`` gives ``#a``, ``b``; ``(#ml)`` gives nothing.
    Empty pieces are dropped; case and repeats are kept.
    """
    tokens = F.filter(F.split(col(c), r"\s"), lambda t: t.startswith("#"))
    pieces = F.flatten(F.transform(tokens, lambda t: F.split(t, ",")))
    return F.filter(pieces, lambda p: p != "")


def text_tags(c: Column | str) -> Column:
    """Lowercased pieces of the text split at single spaces that start with ``#``."""
    pieces = F.filter(F.split(col(c), " "), lambda t: t.startswith("#"))
    return F.transform(pieces, lambda t: F.lower(t))


def harvest_tags(c: Column | str) -> Column:
    """The hashtag pieces of a cleaned archive line.

    Keep the white-space or underscore pieces holding ``#``, drop the literal
    ``\\.*``, then split the ``#`` tokens at commas. ``#big_data`` gives ``#big``.
    """
    return text_hashtag_pieces(strip_dots(hashtag_candidates(c)))


def keyword_tokens(c: Column | str) -> Column:
    """Tokens used for keyword tracking: an optional ``#`` and a run of letters, digits or ``_``.

    Matched on the lowercased text, so case never matters.
    """
    return F.regexp_extract_all(F.lower(col(c)), F.lit(r"#?[\p{L}\p{N}_]+"), 0)


def lower_all(c: Column | str) -> Column:
    """Lowercase every element of a string array, keeping order, repeats and nulls."""
    return F.transform(col(c), lambda t: F.lower(t))


def one_line(c: Column | str) -> Column:
    """Replace every line feed and carriage return by a space, so a text is one line."""
    return F.translate(col(c), "\n\r", "  ")
