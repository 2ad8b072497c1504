"""Size limits read from the Spark session config. They affect how work is split, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's current value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum in-memory size of a join's hash table, whether broadcast or built per partition.
BROADCAST_BYTES = Setting("spark.trefoil.broadcastBytes", 128 * 1024 * 1024)

# A join key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = Setting("spark.trefoil.hotKeyRows", 100_000)

# Maximum number of rows that a NumPy step holds in memory at once.
BLOCK_ROWS = Setting("spark.trefoil.blockRows", 1_000_000)

# Built-in Spark setting, with Spark's default.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
