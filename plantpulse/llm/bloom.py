"""A blocked Bloom filter as a column expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries for each 64-bit block of a filter. Fewer than one miss in a hundred then passes.
ENTRIES_IN_BLOCK = 4
#: Blocks of the largest filter (8 MB, sent along with the plan). A list of more than
#: four million entries lets more misses through to the join behind the filter.
MOST_BLOCKS = 1 << 20
#: Bits that an entry sets in its block.
BITS = 4


def _mask(value: Column) -> Column:
    """The bits that a hash sets in its block, from the hash's upper half."""
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.shiftrightunsigned(value, 32 + 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


class BloomFilter:
    """Holds the values of the string column ``entry``."""

    def __init__(self, entries: DataFrame) -> None:
        value, size = F.xxhash64("entry"), min(MOST_BLOCKS, 1 + entries.count() // ENTRIES_IN_BLOCK)
        self.size = F.lit(size)
        filled = entries.groupBy(F.pmod(value, self.size).alias("at")).agg(F.bit_or(_mask(value)).alias("mask"))
        masks = {r["at"]: r["mask"] for r in filled.collect()}
        self.blocks = F.split(F.lit(",".join(str(masks.get(i, 0)) for i in range(size))), ",").cast("array<bigint>")

    def possible(self, values: Column) -> Column:
        """Those of an array of strings that may be entries; none that is one is missing."""
        hashed = F.transform(values, lambda v: F.struct(v.alias("v"), F.xxhash64(v).alias("h")))
        held = F.filter(hashed, lambda x: F.bitwise_not(F.get(self.blocks, F.pmod(x["h"], self.size).cast("int"))).bitwiseAND(_mask(x["h"])) == 0)
        return F.transform(held, lambda x: x["v"])
