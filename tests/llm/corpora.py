"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key row page bucket kept keep_id component component_id first last id version spans words size start offset "
    "slot score rejected label lines host position part content statistics a.b"
).split()


def random_words(length: int, seed: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghié")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(length)
    ]


def mutate_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    edits = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            random_words(num_edits, seed + 10**6, 10**6),
        )
    )
    return [edits.get(position, word) for position, word in enumerate(words)]


LONG_TEXT = " ".join(random_words(400_000, seed=1))
EDGE_CASE_DOCS = [
    (-5, None),
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "one"),
    (904, " ONE\n"),
    (905, "ÉCOLE İstanbul ΟΔΟΣ K 😀 x\x00y"),
    (906, "école İstanbul ΟΔΟΣ k 😀 x\x00y"),
    (907, "École İSTANBUL ΟΔΟΣ K 😀 X\x00Y"),
    (908, LONG_TEXT),
    (2**63 - 1, LONG_TEXT + " and more"),
    (909, "x" * 300_000),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def corpus(spark, docs, schema: str = "doc_id long, text string") -> DataFrame:
    """Build a DataFrame from `docs`, adding a null-ID copy of the first row and the `COLLIDING_COLUMNS`."""
    docs = list(docs)
    return with_colliding_columns(
        make_df(spark, schema, docs + [(None, *row[1:]) for row in docs[:1]])
    )


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
