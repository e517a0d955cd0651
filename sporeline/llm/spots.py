"""Document fingerprints from spot signatures, in Spark expressions only.

Common words occur in running text but hardly in menus and boilerplate.  Each
one is an anchor: it and the next content words, common words skipped, form a
signature.  The set of signatures is the fingerprint of a document, and the
Jaccard similarity of two sets the likeness of their documents.

The start of a text is an anchor too.  A text with too few content words for
any signature is one signature as a whole; NULL counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "the of and to in is that for it was as with be by on are or an this from "
    "le la les des du et en que qui un une pour dans sur au "
    "der die das und den von zu mit ist ein eine dem im nicht auf "
    "el los las y con por para se su al lo del de como"
).split()


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = 2) -> Column:
    """The sorted set of signature hashes of a text, in time proportional to its length."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    # Common words are tied to the content word after them: "^~the~first word of~a text".
    tied = F.regexp_replace(F.concat(F.lit("^~"), words, F.lit(" ")), rf"(?<=[ ~])({'|'.join(sorted(set(anchors)))}) ", "$1~")
    content = F.filter(F.split(tied, " "), lambda s: (s != "") & ~F.endswith(s, F.lit("~")))

    def hashed(spots: Column) -> Column:
        def at(spot: Column, i: Column) -> Column:
            following = F.concat_ws(" ", *[F.substring_index(F.get(spots, i + k), "~", -1) for k in range(chain)])
            before = F.array_distinct(F.split(F.substring(spot, F.lit(1), F.length(spot) - F.length(F.substring_index(spot, "~", -1)) - 1), "~"))
            found = F.transform(before, lambda anchor: F.xxhash64(F.concat_ws(" ", anchor, following)))
            return F.when(F.contains(spot, F.lit("~")) & (i + chain <= F.size(spots)), found).otherwise(F.array().cast("array<bigint>"))
        return F.sort_array(F.array_distinct(F.flatten(F.transform(spots, at))))

    whole = F.array(F.xxhash64(F.coalesce(text, F.lit(""))))
    return _once(_once(content, hashed), lambda found: F.when(F.size(found) == 0, whole).otherwise(found))


def fingerprint(signatures: Column) -> Column:
    """A short name of a signature set: equal for equal sets."""
    return F.sha1(F.array_join(F.transform(signatures, lambda s: F.hex(s)), " "))


def length_partition(signatures: Column, least: float) -> Column:
    """Number sets by length so that sets as alike as ``least`` are in the same partition or neighbouring ones."""
    return F.floor(F.log(F.size(signatures)) / -F.log(F.lit(least)) / 1.001).cast("int")


def compare(pairs: DataFrame, a: str, b: str, out: str, least: float = 0.0) -> DataFrame:
    """Add ``out``: the Jaccard similarity of the signature sets in columns ``a`` and ``b``, or 0 if below ``least``.

    Sets of partitions too far apart in length cannot reach ``least`` and are
    not intersected.
    """
    alike = _once(F.size(F.array_intersect(a, b)), lambda both: both / (F.size(a) + F.size(b) - both))
    if least > 0:
        near = F.abs(length_partition(F.col(a), least) - length_partition(F.col(b), least)) <= 1
        alike = F.when(near & (alike >= least), alike).otherwise(0.0)
    return pairs.withColumn(out, alike)
