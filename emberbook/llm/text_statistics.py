"""Counts that describe the make-up of a text, as one built-in expression per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from emberbook.functions.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WORDS = 3

_POSITION_BITS = 31


def text_statistics(text: Column | str) -> Column:
    """A struct of counts over the whole text. A null text counts as empty.

    - ``n_words``: runs of anything but ASCII white space, and ``word_chars``, their code points.
    - ``n_symbols``: characters that are typical of markup and spam.
    - ``n_capitals``: upper-case letters.
    - ``n_lines``: lines with a word, and ``n_dup_lines``, those of them that equal an earlier one.
    - ``n_repeat_words``: words in a window of three that occurs more than once.
    """

    def count(whole: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(whole, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(whole, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    whole = coalesce(text, lit(""))
    all_words = regexp_extract_all(whole, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(worded_lines, lambda lines: count(whole, words, lines)),
    )


def _repeated_words(words: Column) -> Column:
    """Sort the windows by hash to find the few that may repeat, then compare those by their words.

    The first sort is of plain numbers, each a hash above a position, which keeps it cheap.
    """
    windows = greatest(size(words) - REPEAT_WORDS + 1, lit(0))

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WORDS)]

    def hashed(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), _POSITION_BITS).bitwiseOR(start)

    def spelled(code: Column) -> Column:
        start = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    codes = transform(F.slice(words, 1, windows), hashed)
    suspects = _find_duplicates(codes, lambda code: shiftright(code, _POSITION_BITS))
    starts = _find_duplicates(
        transform(suspects, spelled), lambda found: found["words"]
    )["start"]
    covered = transform(starts, lambda start: sequence(start, start + REPEAT_WORDS - 1))
    return size(array_distinct(flatten(covered)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key, which must lead their sort order, is also that of another item."""

    def beside_an_equal(ordered: Column) -> Column:
        def recurs(item: Column, place: Column) -> Column:
            before, after = (key(get(ordered, place + step)) for step in (-1, 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, recurs)

    return let(sort_array(items), beside_an_equal)
