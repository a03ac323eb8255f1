"""Keeping texts out of a shuffle that only a few of them need, in SQL functions only.

A list of documents grows with the corpus, so it cannot be broadcast, and joining it would shuffle
every text. A bitmap of its hashes can be, and it clears most unlisted rows where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# With this many bits per listed key, about 3% of the other rows are suspects.
BITS_PER_KEY = 32
# The size bound of the broadcast. Beyond 16 million keys the bitmap fills up and clears fewer rows:
# four in five at 120 million keys, and one in two at 370 million.
MAX_BITMAP_BYTES = 64 * 1024 * 1024

# The size of one bitmap of ``bitmap_construct_agg``.
_PAGE_BITS = 32_768


class PrefilterResult(NamedTuple):
    """Rows that are certainly not listed, and all others. Equal keys are on the same side."""

    cleared: DataFrame
    suspects: DataFrame


def prefilter_by_keys(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split ``rows`` without a shuffle by whether their ``keys`` may be in ``listed``.

    The key columns must have the same types in both, and null matches null. Every row is on exactly
    one side, with its columns unchanged; none of them may be named ``_page`` or ``_bits``.
    """
    pages = (
        min(listed.count() * BITS_PER_KEY, MAX_BITMAP_BYTES * 8 - 1) // _PAGE_BITS + 1
    )
    place = pmod(xxhash64(*keys), lit(pages * _PAGE_BITS))
    page = floor(place / _PAGE_BITS)
    bit = (place % _PAGE_BITS).cast("int")
    bitmap = listed.groupBy(page.alias("_page")).agg(
        bitmap_construct_agg(bit).alias("_bits")
    )

    byte = conv(F.hex(substring("_bits", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_set = bit_get(byte, bit % 8).eqNullSafe(1)
    paged = rows.join(broadcast(bitmap), page == col("_page"), "left")
    return PrefilterResult(
        *(paged.filter(side).drop("_page", "_bits") for side in (~is_set, is_set))
    )
