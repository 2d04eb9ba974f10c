"""Text cleaning, comparison and formatting."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    split_part,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from emberbook.functions.columns import ColumnOrName, as_column, quoted

# Separators for packed code/text values, used in messages and the standing report respectively.
CODE_SEPARATOR = "@@@@"
REPORT_SEPARATOR = "-@-@-"

# Norwegian letters whose UTF-8 bytes were decoded as Latin-1.
MOJIBAKE_LETTERS = {
    "Ã¦": "æ",
    "Ã¸": "ø",
    "Ã¥": "å",
    "Ã&#134;": "Æ",
    "Ã&#152;": "Ø",
    "Ã&#133;": "Å",
}
# The uppercase letters decoded as Windows-1252, as seen in client logs.
MOJIBAKE_CAPITALS = {"Ã†": "Æ", "Ã˜": "Ø", "Ã…": "Å"}

# Characters that are escaped as entities in HTML reports.
HTML_ENTITIES = {
    "<": "&lt;",
    ">": "&gt;",
    "æ": "&aelig;",
    "ø": "&oslash;",
    "å": "&aring;",
    "Æ": "&AElig;",
    "Ø": "&Oslash;",
    "Å": "&Aring;",
}

INTEGER_PATTERN = r"[+-]?[0-9]+"

_SPACE_AND_CONTROLS = " " + "".join(map(chr, range(0x20)))
_UNSAFE_FOLDER_CHARS = "[^A-Za-z0-9_-]"
_FOLDER_STEM_LENGTH = 48
_FOLDER_DIGEST_LENGTH = 16


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return btrim(text, lit(_SPACE_AND_CONTROLS))


def is_not_blank(text: ColumnOrName) -> Column:
    """Return true unless the text is null or empty after stripping. Never returns null."""
    return coalesce(strip(text) != "", lit(False))


def normalise_for_search(text: ColumnOrName) -> Column:
    """Right-trim and lowercase text for search comparisons."""
    return lower(rtrim(text))


def normalise(text: ColumnOrName) -> Column:
    """Strip and lowercase text, returning null if the result is empty."""
    return nullif(lower(strip(text)), lit(""))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Match the entire string. Avoids ``$``, which would accept a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def render_text(text: ColumnOrName) -> Column:
    """Strip text and replace null with an empty string."""
    return coalesce(strip(text), lit(""))


def render(column: Column, data_type: DataType) -> Column:
    """Format a value for output: ``9750.0``, ``1999-03-01 00:00:00.0``, or empty for null."""
    if isinstance(data_type, StringType):
        return render_text(column)
    text = column.cast("string")
    if isinstance(data_type, DoubleType | FloatType):
        # 340 decimal places are enough to format any double without scientific notation.
        fixed_point = regexp_replace(format_string("%.340f", column), r"(?<!\.)0+$", "")
        text = when(text.contains("E"), fixed_point).otherwise(text)
    elif isinstance(data_type, TimestampNTZType | TimestampType):
        text = when(text.contains("."), text).otherwise(concat(text, lit(".0")))
    return coalesce(text, lit(""))


def columns_as_text(schema: StructType) -> list[Column]:
    """Render every column of ``schema`` as a string, preserving column names."""
    return [render(col(quoted(f.name)), f.dataType).alias(f.name) for f in schema]


def render_as_text(df: DataFrame) -> DataFrame:
    return df.select(columns_as_text(df.schema))


def replace_all(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def count_mojibake(text: ColumnOrName) -> Column:
    return regexp_count(text, lit("|".join(MOJIBAKE_LETTERS)))


def fix_mojibake(text: ColumnOrName) -> Column:
    """Repair mis-decoded Norwegian letters and strip the text. Correct letters are unchanged."""
    return strip(replace_all(text, MOJIBAKE_LETTERS))


def escape_html(text: ColumnOrName) -> Column:
    """Escape angle brackets and Norwegian letters, including mis-decoded ones, as HTML entities.

    Ampersands are not escaped because logged responses already contain entities.
    """
    return replace_all(text, MOJIBAKE_LETTERS | MOJIBAKE_CAPITALS | HTML_ENTITIES)


def parse_int(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, returning null if invalid."""
    return when(full_match(text, INTEGER_PATTERN), as_column(text).try_cast("int"))


def parse_id(text: Column) -> Column:
    """Parse a bigint id, returning null unless ``text`` is its canonical decimal form."""
    parsed_id = text.try_cast("bigint")
    return when(parsed_id.cast("string") == text, parsed_id)


def pack_code(code: Column, text: Column, separator: str = CODE_SEPARATOR) -> Column:
    """Concatenate a code and its text into one value. Return null if the code is null."""
    return concat(code, lit(separator), coalesce(text, lit("")))


def unpack_code(
    packed: Column, separator: str = CODE_SEPARATOR
) -> tuple[Column, Column]:
    """Split a packed value into code and text. A missing part becomes an empty string."""
    code, text = (split_part(packed, lit(separator), lit(part)) for part in (1, 2))
    return code, text


def folder_name(text: ColumnOrName) -> Column:
    """Sanitise text into a short folder name, preventing path injection.

    Names that are already safe are unchanged. Others get a hash suffix to avoid collisions.
    """
    text = as_column(text)
    stem = substring(
        regexp_replace(text, _UNSAFE_FOLDER_CHARS, "_"), 1, _FOLDER_STEM_LENGTH
    )
    digest = substring(sha2(text, 256), 1, _FOLDER_DIGEST_LENGTH)
    return when((stem == text) & (text != ""), text).otherwise(
        concat(stem, lit("~"), digest)
    )


def folder_name_from_str(text: str) -> str:
    """Sanitise a Python string with the same rules as ``folder_name``."""
    stem = re.sub(_UNSAFE_FOLDER_CHARS, "_", text)[:_FOLDER_STEM_LENGTH]
    digest = hashlib.sha256(text.encode()).hexdigest()[:_FOLDER_DIGEST_LENGTH]
    return text if text and stem == text else f"{stem}~{digest}"
