"""Text column expressions shared by the feed, trending, site and corpus jobs.

All of them are native Spark expressions (no Python UDFs), so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Java's Unicode \s class plus the
# information separators U+001C to U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+\z"

# One \uXXXX escape written out literally (backslash, 'u', four hex digits).
_ESCAPE = r"\\u[0-9a-fA-F]{4}"
# A run of escapes that is valid UTF-16: no lone high or low surrogates.
_BMP = r"\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}"
_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_DECODABLE_RUN = rf"^(?:{_BMP}|{_PAIR})+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip`` semantics)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def blank_to_empty(col: Column) -> Column:
    """Strip white space and read null as ''."""
    return F.coalesce(strip_ws(col), F.lit(""))


def split_tokens(text: Column) -> Column:
    """Split text at every single space U+0020 with Java ``String.split(" ")`` semantics.

    Trailing empty tokens are dropped, leading and inner ones (from leading or doubled
    spaces) stay as ``''``; text of spaces only gives no tokens and empty text gives one
    empty token. Tabs, newlines and other white space never split. ``rtrim`` removes only
    U+0020, which is what drops the trailing empties.
    """
    trimmed = F.rtrim(text)
    return F.when((F.length(text) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " ", -1))


def is_hashtag(token: Column) -> Column:
    """A hashtag token starts with '#' and has at least two characters ('#tag' and '#tag#')."""
    return token.startswith("#") & (F.length(token) >= 2)


def decode_unicode_escapes(col: Column) -> Column:
    r"""Decode literal ``\uXXXX`` escapes into the characters they stand for.

    The text is cut into runs of escapes and runs of other text; each run of escapes is
    decoded as UTF-16 code units, so surrogate pairs become one character. A run that does
    not decode (an unpaired surrogate) is kept as written, as is all other text.
    """
    pieces = F.regexp_extract_all(col, F.lit(rf"(?s)(?:{_ESCAPE})+|(?:(?!{_ESCAPE}).)+"), 0)

    def decode_piece(piece: Column) -> Column:
        decoded = F.decode(F.unhex(F.regexp_replace(piece, r"\\u", "")), "UTF-16BE")
        return F.when(piece.rlike(_DECODABLE_RUN), decoded).otherwise(piece)

    decoded_text = F.array_join(F.transform(pieces, decode_piece), "")
    return F.when(col.contains("\\u"), decoded_text).otherwise(col)


def preview(col: Column, limit: int = 20, suffix: str = "...") -> Column:
    """The text itself if it has at most ``limit`` code points, else its first ``limit`` and ``suffix``."""
    return F.when(F.length(col) > limit, F.concat(F.substring(col, 1, limit), F.lit(suffix))).otherwise(col)


def md5_hex(col: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a string."""
    return F.md5(col.cast("binary"))


# One %XX escape of a URL (percent sign and two hex digits).
_PERCENT = r"%[0-9A-Fa-f]{2}"


def percent_decode(col: Column, plus_as_space: bool = False) -> Column:
    """Decode %XX escapes as UTF-8; escapes that are not %XX stay as written.

    Runs of consecutive escapes are decoded together so multi-byte characters come out
    whole; bytes that are not valid UTF-8 become U+FFFD. With ``plus_as_space`` every '+'
    becomes a space first (form encoding); otherwise '+' is kept.
    """
    text = F.regexp_replace(col, r"\+", " ") if plus_as_space else col
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)(?:{_PERCENT})+|(?:(?!{_PERCENT}).)+"), 0)

    def decode_piece(piece: Column) -> Column:
        raw = F.unhex(F.regexp_replace(piece, "%", "")).cast("string")
        return F.when(piece.startswith("%") & piece.rlike(rf"^(?:{_PERCENT})+$"), F.make_valid_utf8(raw)) \
            .otherwise(piece)

    decoded = F.array_join(F.transform(pieces, decode_piece), "")
    return F.when(text.contains("%"), decoded).otherwise(text)
