"""Approximate filtering by an id set of any size, without shuffling the filtered rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.lookup import estimate_size_bytes

# Maximum number of rows in the broadcast bitmap. At two longs per row, this is 32 MB.
BITMAP_WORDS = 2**21

_GRANULARITY_SHIFTS = range(0, 64, 3)


class BitmapFilter:
    """A bitmap filter on the ``id`` column of ``ids``, with few false positives and no false negatives.

    An exact join on a large id set requires a shuffle, which sends all rows of a hot ticket to one
    task. The bitmap is bounded in size, so it can always be broadcast. Each block of 64 consecutive
    ids is hashed to one of ``num_words`` words, which keeps it compact for sequential ticket ids.
    If the ids would set over a quarter of the bits, adjacent ids share a bit, since those tickets
    were usually created together.
    """

    def __init__(self, ids: DataFrame, num_words: int = BITMAP_WORDS):
        ids = ids.select("id")
        self._words = num_words
        self._grain = _grain(ids, 16 * num_words)
        word, mask = map(F.expr, self._place("id"))
        self._bitmap = F.broadcast(
            ids.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the id set. All calls in a query reuse one broadcast."""
        return self._joined(df, key, "left_semi")

    def rest(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows that :meth:`sift` drops, whose ``key`` is definitely not in the id set."""
        return self._joined(df, key, "left_anti")

    def as_sql(self, relation: str, ids: str) -> list[str]:
        """Return SQL subqueries that apply :meth:`sift` and :meth:`rest` to the ``id`` column of ``relation``.

        ``ids`` is a SQL relation containing the ids this filter was built from.
        """
        word, mask = self._place("id")
        bitmap = f"(select {word} as _word, bit_or({mask}) as _bits from {ids} group by _word)"
        return [
            f"""(select /*+ broadcast(bitmap) */ * from {relation} as sifted
                 {how} join {bitmap} as bitmap on {word} = _word and ({mask} & _bits) != 0)"""
            for how in ("semi", "anti")
        ]

    def _joined(self, df: DataFrame, key: str, how: str) -> DataFrame:
        word, mask = map(F.expr, self._place(key))
        return df.join(
            self._bitmap,
            (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
            how,
        )

    def _place(self, column: str) -> tuple[str, str]:
        """Return SQL expressions for an id's word index and bit mask.

        The hash also permutes the bit positions, to reduce collisions between evenly spaced ids.
        """
        bucket = f"shiftright(bigint({column}), {self._grain})"
        block_hash = f"xxhash64(shiftright({bucket}, 6))"
        return (
            f"pmod({block_hash}, {self._words})",
            f"shiftleft(1L, int(({bucket} ^ shiftright({block_hash}, 58)) & 63))",
        )


def _grain(ids: DataFrame, max_bits: int) -> int:
    """Return the right shift needed for the ids to set at most ``max_bits`` bits. Only large tables are scanned."""
    if estimate_size_bytes(ids) <= max_bits:
        return 0
    counts = ids.agg(
        *(
            F.approx_count_distinct(F.shiftright("id", shift))
            for shift in _GRANULARITY_SHIFTS
        )
    ).first()
    return next(
        shift for shift, count in zip(_GRANULARITY_SHIFTS, counts) if count <= max_bits
    )
