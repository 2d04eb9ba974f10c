"""Encode and decode ``application/x-www-form-urlencoded``, the message format the hub accepts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_replace,
    sort_array,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from emberbook.functions.columns import let

_REPLACEMENT_CHAR = "\ufffd"


def form_encode(pairs: Column) -> Column:
    """Encode an array of ``(key, value)`` structs as ``key=value&...``, sorted by key."""
    encoded = transform(
        sort_array(pairs),
        lambda pair: concat(
            url_encode(pair["key"]), lit("="), url_encode(pair["value"])
        ),
    )
    return array_join(encoded, "&")


def url_decode(text: Column) -> Column:
    """Decode a form value, returning null for a malformed escape or invalid UTF-8."""
    # Java replaces invalid UTF-8 with U+FFFD, so check for one that wasn't in the input.
    masked = regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "?")
    has_invalid_utf8 = try_url_decode(masked).contains(_REPLACEMENT_CHAR)
    return let(
        when(~text.rlike("%(?![0-9A-Fa-f]{2})"), try_url_decode(text)),
        lambda decoded: when(
            ~(decoded.contains(_REPLACEMENT_CHAR) & has_invalid_utf8), decoded
        ),
    )
