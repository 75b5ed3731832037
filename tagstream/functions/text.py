"""Text rules for plain and signed messages.

Tokens are the pieces between single spaces (U+0020).  Nothing is normalised:
case, punctuation, tabs and newlines stay inside tokens, and leading, trailing
or doubled spaces give empty tokens, which count like any other.  A hashtag is
any token containing '#', a mention any token containing '@'.

Signed messages read ``<author>:<body>``: the author is the text before the
first colon, the body everything after it, later colons included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHTAG = "#"
MENTION = "@"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the space-separated tokens of ``text``; empty pieces are kept."""
    return F.split(_col(text), " ", -1)


def space_count(text: Column | str) -> Column:
    """Number of U+0020 characters, so tokens = spaces + 1."""
    t = _col(text)
    return F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))


def has_marker(token: Column | str, marker: str) -> Column:
    """True when the token contains ``marker`` anywhere ('C#', '#', 'a@b')."""
    return _col(token).contains(marker)


def author_of(payload: Column | str) -> Column:
    """Text before the first colon, untrimmed; NULL when there is no colon."""
    p = _col(payload)
    return F.when(p.contains(":"), F.substring_index(p, ":", 1))


def body_of(payload: Column | str) -> Column:
    """Everything after the first colon; NULL when there is no colon."""
    p = _col(payload)
    return F.when(p.contains(":"), p.substr(F.instr(p, ":") + 1, F.lit(2147483647)))


def same_author(author: Column | str, user: str) -> Column:
    """Author matches ``user`` ignoring case but not surrounding spaces."""
    return F.lower(_col(author)) == F.lit(user.lower())


def is_ascii(text: Column | str) -> Column:
    """True when every character lies in U+0000..U+007F."""
    t = _col(text)
    return F.octet_length(t) == F.length(t)
