"""Bottom-k fingerprints of documents.

A fingerprint holds the k smallest hashes of a text's five-word shingles. Two
fingerprints estimate how alike their texts are, how much of one lies in the
other and how many distinct shingles a text has, and the fingerprints of a
text's parts merge into that of the whole. Everything is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_PER_SHINGLE = 5
#: Hashes a fingerprint keeps. The standard error of a likeness is at most 0.5 / sqrt(k).
SIZE = 128
#: Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The text's words in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def using(value: Column, make: Callable[[Column], Column]) -> Column:
    """make(value), with the value computed once for each row however often it is used."""
    return F.element_at(F.transform(F.array(value), make), 1)


def fingerprint(text: Column, size: int = SIZE, shingle: int = WORDS_PER_SHINGLE) -> Column:
    """The `size` smallest distinct shingle hashes of a text, ascending.

    A text with fewer words than a shingle counts as one shingle; a null or
    blank text has an empty fingerprint. Letter case does not matter.
    """

    def hashes(found: Column) -> Column:
        starts = F.slice(found, F.lit(1), F.greatest(F.size(found) - (shingle - 1), F.least(F.size(found), F.lit(1))))
        return F.transform(starts, lambda _, i: F.hash(F.slice(found, i + 1, shingle)))

    return F.slice(F.sort_array(F.array_distinct(using(words(F.lower(text)), hashes))), 1, size)


def merge(one: Column, other: Column, size: int = SIZE) -> Column:
    """The fingerprint of two sets of shingles together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, size)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1; two blank texts are alike."""

    def share(both: Column) -> Column:
        shared = F.size(F.array_intersect(F.array_intersect(both, one), other))
        return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))

    return using(merge(one, other, size), share)


def distinct_shingles(one: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while a fingerprint is not full."""
    below = (F.element_at(one, size).cast("double") + F.lit(2.0**31)) / F.lit(2.0**32)
    return F.when(F.size(one) < size, F.size(one).cast("double")).otherwise((size - 1) / below)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for a blank first text."""
    alike = resemblance(one, other, size)
    shared = alike / (1 + alike) * (distinct_shingles(one, size) + distinct_shingles(other, size))
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(one, size)))


def as_text(one: Column) -> Column:
    """A fingerprint as text, for storing and comparing."""
    return F.array_join(one.cast("array<string>"), " ")
