"""Parse free-text locations such as ``2F boiler room by door, North wing``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from emberbook.functions.columns import collection_literal, let
from emberbook.functions.text import MOJIBAKE_CAPITALS, MOJIBAKE_LETTERS, replace_all

# Spelled-out floors and short floor codes. A short code could also be a room number.
FLOOR_WORDS = (
    r"ground floor|(?:basement|cellar|kjeller|floor|level) ?[0-9]{1,3}"
    r"|[0-9]{1,3}(?:st|nd|rd|th|\.)? ?(?:floor|fl|etasje|etg)"
)
FLOOR_CODE = r"gf|[bu][0-9]{1,2}|[0-9]{1,3}\.? ?f"
NO_ROOM_LOOKBEHIND = r"(?<!\b(?:room|rom)(?: no\.?| nr\.?)? )"
# A match that starts with a word or an ordinal is a floor regardless of what precedes it.
UNAMBIGUOUS_FLOOR_LOOKAHEAD = r"(?=[a-z]|[0-9]+(?:st|nd|rd|th|\.))"
# In priority order. Each pattern captures the preceding text, the floor and the following text.
FLOOR_PATTERNS = (
    rf"\A(.*?)\b(?:{UNAMBIGUOUS_FLOOR_LOOKAHEAD}|{NO_ROOM_LOOKBEHIND})({FLOOR_WORDS})\b\.?(.*)",
    rf"\A(.*?)\b{NO_ROOM_LOOKBEHIND}({FLOOR_CODE})\b\.?(.*)",
    r"\A(.*?)\b(basement|cellar|kjeller)\b\.?(.*)",
)

WING_PATTERN = r"(?:^|,) ?([^,]+?) wing(?= ?(?:,|$))"
POSITION_PATTERN = (
    r"\b((?:by|on|in|at|near|under|above|behind|beside|opposite|outside|inside) [^,]+"
    r"|(?:north|south|east|west) (?:wall|side|end)\b)"
)
AREA_SYNONYMS = {
    "cafe": "café",
    "staircase": "stairwell",
    "hallway": "corridor",
    "wc": "toilet",
}
MOJIBAKE_ACCENTS = {"Ã©": "é", "Ã‰": "É", "Ã&#137;": "É"}
# Maps a base letter plus combining mark to its precomposed form.
COMPOSED_LETTERS = {"e\u0301": "é", "a\u030a": "å"}


def with_location_parts(df: DataFrame, column: str) -> DataFrame:
    """Add ``floor_no``, ``floor``, ``area``, ``position``, ``wing`` and ``standard_location``.

    Normalises case, whitespace and Unicode form, and repairs mojibake. The ground floor is 0
    and basements are negative. Missing parts are null, and unrecognised words remain in
    ``area``.
    """
    text, remainder, place, floor_words = map(
        col, ("_text", "_rest", "_place", "_floor_words")
    )
    digits = _extract_or_null(floor_words, "([0-9]+)").cast("int")
    floor_no = (
        when(floor_words.startswith("g"), 0)
        .when(floor_words.rlike("^(b|u|cellar|kjeller)"), -coalesce(digits, lit(1)))
        .otherwise(digits)
    )
    area = _collapse_separators(regexp_replace(place, POSITION_PATTERN, ""))
    synonyms = collection_literal(AREA_SYNONYMS, "map<string, string>")
    parts = {
        "floor_no": floor_no,
        "area": let(area, lambda area_name: coalesce(synonyms[area_name], area_name)),
        "position": _extract_or_null(place, POSITION_PATTERN),
        "wing": initcap(_extract_or_null(remainder, WING_PATTERN)),
    }

    floor_no_col = col("floor_no")
    floor = (
        when(floor_no_col == 0, "GF")
        .when(floor_no_col < 0, concat(lit("B"), (-floor_no_col).cast("string")))
        .otherwise(concat(floor_no_col.cast("string"), lit("F")))
    )
    base_location = _null_if_empty(concat_ws(" ", floor, "area", "position"))
    standard_location = _null_if_empty(
        concat_ws(", ", base_location, concat("wing", lit(" wing")))
    )
    return (
        df.withColumn("_text", _normalise_location(col(column)))
        .withColumn("_floor_words", _extract_floor_groups(text, "$2", lit("")))
        .withColumn("_rest", _extract_floor_groups(text, "$1$3", text))
        .withColumn("_place", regexp_replace(remainder, WING_PATTERN, ""))
        .withColumns(parts)
        .withColumns({"floor": floor, "standard_location": standard_location})
        .select(
            *df.columns,
            "floor_no",
            "floor",
            "area",
            "position",
            "wing",
            "standard_location",
        )
    )


def _extract_floor_groups(text: Column, group_refs: str, default: Column) -> Column:
    """Extract capture groups from the first matching pattern. Other floor mentions are ignored."""
    candidates = (
        when(text.rlike(p), regexp_replace(text, p, group_refs)) for p in FLOOR_PATTERNS
    )
    return coalesce(*candidates, default)


def _normalise_location(text: Column) -> Column:
    mojibake_fixes = MOJIBAKE_LETTERS | MOJIBAKE_CAPITALS | MOJIBAKE_ACCENTS
    repaired = when(text.contains("Ã"), replace_all(text, mojibake_fixes)).otherwise(
        text
    )
    composed = replace_all(lower(repaired), COMPOSED_LETTERS)
    return trim(regexp_replace(composed, r"[\x00-\x20\xa0]+", " "))


def _extract_or_null(text: Column, pattern: str) -> Column:
    return _null_if_empty(trim(regexp_extract(text, pattern, 1)))


def _collapse_separators(text: Column) -> Column:
    return _null_if_empty(trim(regexp_replace(text, "[ ,]+", " ")))


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
