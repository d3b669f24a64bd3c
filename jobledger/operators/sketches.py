"""Sketches for tables that are too large to store or count exactly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.keys import quoted
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup

# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.4%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter whose bit array is a table of (`word`, `bits`).

    All bits of a key are in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient
    Bloom Filters", 2007). Building is therefore an aggregation and probing a join, and the filter
    never has to fit on one machine.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, key_col: str, capacity: int) -> "BloomFilter":
        """Build a filter on `key_col`, sized for `capacity` distinct values."""
        word_count = capacity // _KEYS_PER_WORD + 1
        words = aggregate_by(
            cls._located(df, key_col, word_count), ["word"], bits="bit_or(_mask)"
        )
        return cls(words, word_count)

    def screen(self, df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        """Add `flag_col`, which is false only if the row's key is definitely not in the filter."""
        probed = lookup(
            self._located(df, key_col, self.word_count), self.words, ["word"]
        )
        return with_columns(probed, **{flag_col: "(bits & _mask) <=> _mask"}).drop(
            "word", "bits", "_mask"
        )

    @staticmethod
    def _located(df: DataFrame, key_col: str, word_count: int) -> DataFrame:
        bit_exprs = (
            f"shiftleft(1L, int(xxhash64({key_col}, {n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
        return with_columns(
            df,
            word=f"pmod(xxhash64({key_col}), {word_count})",
            _mask=" | ".join(bit_exprs),
        )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], percent: int = 1
) -> DataFrame:
    """Find each string column's values, including null, that occur in at least `percent`% of rows.

    The first pass keeps a fixed number of counters per column (Misra and Gries, 1982) and has no
    false negatives; the second counts only those candidates. Returns `field`, `value`, the exact
    `value_rows` and `total_rows`.
    """
    num_counters = 200 // percent
    # Prefix non-null values so that null stays distinct from every string in `freqItems`.
    tagged = df.selectExpr(
        *(f"coalesce('=' || {quoted(name)}, '') AS {quoted(name)}" for name in columns)
    )
    candidates = (
        tagged.freqItems(list(columns), 1 / num_counters)
        .toDF(*columns)
        .unpivot([], list(columns), "field", "tags")
        .selectExpr("field", "explode(tags) AS tag")
    )
    # The broadcast side has at most `num_counters` rows per column.
    occurrences = tagged.unpivot([], list(columns), "field", "tag").join(
        F.broadcast(candidates), ["field", "tag"], "left_semi"
    )
    value_counts = with_columns(
        aggregate_by(occurrences, ["field", "tag"], value_rows="count(1)"),
        value="substr(nullif(tag, ''), 2)",
        total_rows=df.selectExpr("count(1)").scalar(),
    )
    return value_counts.filter(f"value_rows * 100 >= total_rows * {percent}").drop(
        "tag"
    )
