"""Keep rows out of a join that can't find a partner there.

Joining a few documents' results to all texts would shuffle every text. A sieve
holds one bit for each hash of the wanted ids; rows whose bit isn't set go past
the join. Its size is fixed, so it can be broadcast whatever the number of ids. A
row that passes wrongly costs its way through the join and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 24  # 2^24 bits, in at most 2^18 rows


def _slot(column: str) -> tuple[Column, Column]:
    slot = F.pmod(F.xxhash64(column), F.lit(1 << _BITS))
    return F.shiftright(slot, 6), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({column}), {1 << _BITS}) & 63 as int))")


def sift(rows: DataFrame, wanted: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose id may be in ``wanted`` and those whose id surely isn't.

    ``wanted`` is read once more than the caller reads it, so it should be stored.
    """
    word, bit = _slot(id_col)
    sieve = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumn("_at", word).join(F.broadcast(sieve), F.col("_at") == F.col("_word"), "left")
    held = F.coalesce(F.col("_bits").bitwiseAND(bit), F.lit(0)) != 0
    drop = ("_at", "_word", "_bits")
    return marked.where(held).drop(*drop), marked.where(~held).drop(*drop)
