"""Column expressions shared by the jobs.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Release label inside a runtime page key: major.minor, then optional "lts",
# then optional "-ml" (so "14.3ml" labels as "14.3").
VERSION_LABEL_PATTERN = r"\d{1,2}\.\d{1,2}(?:lts)?(?:-ml)?"

# ISO-8601 instant with a "Z" or numeric offset and optional fraction.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"

# Leading or trailing Unicode whitespace, as Python's str.strip() sees it
# (includes the information separators U+001C..U+001F).
_EDGE_SPACE = r"^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(status="status", content="content") -> Column:
    """A fetch succeeded when the server answered 200 with a body."""
    return (col_(status) == 200) & col_(content).isNotNull()


def decode_body(content="content", charset="charset") -> Column:
    """Body bytes to text by the declared charset.

    Charset names compare case-insensitively; NULL means UTF-8 and
    ISO-8859-1 means Latin-1.  Bytes invalid in UTF-8 become U+FFFD, so
    decoding never fails.
    """
    cs = F.lower(F.trim(col_(charset)))
    latin1 = F.decode(col_(content), "ISO-8859-1")
    utf8 = F.make_valid_utf8(col_(content).cast("string"))
    return F.when(cs.isin("iso-8859-1", "latin-1", "latin1"), latin1).otherwise(utf8)


def snapshot_name(url="url") -> Column:
    """Snapshot file name of a URL: text after the last '/', plus '.html'."""
    return F.concat(F.substring_index(col_(url), "/", -1), F.lit(".html"))


def page_key(file_name="file_name") -> Column:
    """Page key of a snapshot file: every '.html' removed."""
    return F.replace(col_(file_name), F.lit(".html"), F.lit(""))


def version_label(key="page_key", pattern=VERSION_LABEL_PATTERN) -> Column:
    """First release label in a page key, or '' when there is none."""
    return F.regexp_extract(col_(key), pattern, 0)


def clean_text(c) -> Column:
    """Trim Unicode whitespace at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def first_token(c) -> Column:
    """Trimmed text up to its first ASCII space: 'abs function' gives 'abs'."""
    return F.substring_index(clean_text(c), " ", 1)


def parse_instant(c) -> Column:
    """ISO-8601 instant text to a timestamp, NULL when unreadable."""
    text = F.trim(col_(c))
    # Spark reads no instant with an offset but without seconds
    full = F.regexp_replace(text, r"^(.{10}T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(full))


def floor_days(later, earlier) -> Column:
    """``later - earlier`` in whole days, rounded toward minus infinity."""
    diff = F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def digits_to_long(c) -> Column:
    """Count text such as '1,200' to a long; anything else gives NULL."""
    text = F.regexp_replace(col_(c), ",", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def decimal_text_to_double(c) -> Column:
    """Decimal text such as '19,773' or '29.12' to a double, NULL if unreadable."""
    text = F.regexp_replace(col_(c), ",", "")
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast("double"))


def utc_date(c) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(c) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(c), "month")


def utc_hour(c) -> Column:
    """An instant truncated to its UTC hour."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col_(c)) / F.lit(hour)).cast("bigint") * F.lit(hour))


def latest_first(ts="fetched_at", tie="fetch_id"):
    """Order keys that put the newest row first (ties to the greatest id)."""
    return [F.col(ts).desc(), F.col(tie).desc()]
