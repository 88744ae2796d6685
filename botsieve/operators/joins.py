"""Skew-aware joins between a large fact table and a lookup table."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from botsieve.session import materialize, observe

BROADCAST_BYTES_CONF = "spark.botsieve.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never results.
HOT_KEY_SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_PARTITION = 4

# Each key sets four bits in one 64-bit word of the Bloom filter. The false positive rate is about 1 in 1,000 at the
# target number of keys per word, and 1 in 6 at the maximum.
BITS_PER_KEY = 4
TARGET_KEYS_PER_WORD = 2
MAX_KEYS_PER_WORD = 16
BLOOM_FILTER_ROW_BYTES = 16


def fits_broadcast(rows: DataFrame, num_broadcasts: int = 1) -> bool:
    """Check whether broadcasting the rows ``num_broadcasts`` times stays within the broadcast limit."""
    return rows.select(_within_broadcast_limit(rows, num_broadcasts)).first()[0]


class LookupTable:
    """A lookup table that is materialized once and selects a join strategy based on its measured size.

    A small table is broadcast, which avoids shuffling the fact table. Otherwise both sides are shuffled, with the
    fact table's hot keys salted across tasks. Inner and semi joins first prefilter the fact table with a Bloom
    filter (``KeyScreen``), provided a sufficiently selective one fits the broadcast limit.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self.keys = list(keys)
        observed_df, observation = observe(
            rows, count=F.count("*"), is_small=_within_broadcast_limit(rows)
        )
        self.rows = materialize(observed_df)
        self.count = observation.get["count"]
        self.is_small = observation.get["is_small"]

    def join_to(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` (left side) to this table. Supports ``left``, ``inner``, ``left_semi`` and ``left_anti``."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        if how in ("inner", "left_semi") and self._screen:
            facts = self._screen.sift(facts)
        salter = HotKeySalter(facts, self.keys)
        return (
            salter.scatter(facts)
            .join(salter.replicate(self.rows), salter.join_keys, how)
            .drop("salt")
        )

    @cached_property
    def _screen(self) -> "KeyScreen | None":
        num_words = min(
            self.count // TARGET_KEYS_PER_WORD + 1,
            _broadcast_limit(self.rows) // BLOOM_FILTER_ROW_BYTES,
        )
        return (
            KeyScreen(self.rows.select(*self.keys), num_words)
            if self.count < num_words * MAX_KEYS_PER_WORD
            else None
        )


class KeyScreen:
    """A Bloom filter that is broadcast as a table of at most ``num_words`` rows, regardless of the key count."""

    def __init__(self, keys: DataFrame, num_words: int) -> None:
        self._key_types = keys.dtypes
        # The word index and each bit position use disjoint bits of the same hash.
        bit_masks = (
            f"shiftleft(1L, int(shiftright(key_hash, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
        self._place = {
            "key_word": F.shiftrightunsigned("key_hash", 6 * BITS_PER_KEY) % num_words,
            "key_bits": F.expr(" | ".join(bit_masks)),
        }
        self._words = materialize(
            self._placed(keys)
            .groupBy("key_word")
            .agg(F.expr("bit_or(key_bits) AS set_bits"))
        )

    def sift(self, facts: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives. Skip filtering if the key types differ."""
        if not set(self._key_types) <= set(facts.dtypes):
            return facts
        probed = self._placed(facts).join(F.broadcast(self._words), "key_word")
        return probed.filter("(key_bits & set_bits) = key_bits").drop(
            "key_hash", *self._place, "set_bits"
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "key_hash", F.xxhash64(*dict(self._key_types))
        ).withColumns(self._place)


class RepeatedJoin(AbstractContextManager):
    """A fact table prepared for repeated joins with lookup tables no larger than ``like``.

    The lookup size is measured once, and the lookups of all ``rounds`` share one broadcast limit. If they exceed
    it, the fact table is salted, partitioned and sorted once, so that each join shuffles only the lookup table.
    """

    def __init__(
        self, facts: DataFrame, key: str, like: DataFrame, rounds: int = 1
    ) -> None:
        self.key = key
        self._facts = facts
        self._salts = None
        if not fits_broadcast(like, rounds):
            self._salts = HotKeySalter(facts, [key])
            join_keys = self._salts.join_keys
            self._facts = (
                self._salts.scatter(facts)
                .repartition(*join_keys)
                .sortWithinPartitions(*join_keys)
                .persist()
            )

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the fact table with ``lookup``."""
        if self._salts is None:
            return self._facts.join(F.broadcast(lookup), self.key)
        # Spark plans each iteration separately and might still broadcast every lookup without the merge hint.
        return self._facts.join(
            self._salts.replicate(lookup).hint("merge"), self._salts.join_keys
        ).drop("salt")

    def __exit__(self, *_: object) -> None:
        if self._salts is not None:
            self._facts.unpersist()


class HotKeySalter:
    """Splits a table's hot keys into salt buckets that each fill only a fraction of a shuffle partition.

    There are fewer hot keys than total buckets, which bounds the size of the broadcast hot key table.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        self.join_keys = [*keys, "salt"]
        self._key_hash = F.xxhash64(*keys)
        num_buckets = SALT_BUCKETS_PER_PARTITION * int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_counts = (
            facts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(self._key_hash.alias("key_hash"))
            .count()
        )
        splits = F.ceil(
            F.col("count") * num_buckets / key_counts.agg(F.sum("count")).scalar()
        )
        self._hot_keys = materialize(
            key_counts.select("key_hash", splits.alias("splits")).filter("splits > 1")
        )

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign a ``salt`` to each fact row.

        The salt hashes the long and timestamp columns, which are cheap to read, and the input partition ID, which
        also spreads duplicate rows. It is independent of row order, so it is deterministic across task retries.
        """
        salt_cols = [
            f"`{field.name}`"
            for field in facts.schema
            if isinstance(field.dataType, LongType | TimestampType)
        ]
        row_hash = f"xxhash64({', '.join(['spark_partition_id()', *salt_cols])})"
        return self._salted(facts, f"pmod({row_hash}, coalesce(splits, 1))")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per possible ``salt`` value of its key."""
        return self._salted(lookup, "explode(sequence(0L, coalesce(splits, 1) - 1))")

    def _salted(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        with_splits = rows.withColumn("key_hash", self._key_hash).join(
            F.broadcast(self._hot_keys), "key_hash", "left"
        )
        return with_splits.withColumn("salt", F.expr(salt_sql)).drop(
            "key_hash", "splits"
        )


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def _within_broadcast_limit(rows: DataFrame, num_broadcasts: int = 1) -> Column:
    row_bytes = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(
        f"coalesce(sum({row_bytes}), 0) * {num_broadcasts} <= {_broadcast_limit(rows)}"
    )


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _value_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_bytes}), 8L)"
    return "8L"
