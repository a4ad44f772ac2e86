"""Clean, deduplicate and mix raw documents into an ordered training dataset.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All but the last
only filter rows and preserve the input schema. The stages read ``doc_id``, ``text``, ``lang`` and ``source``.
Every stage drops rows with a null id, processes text without truncation, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from docforge.llm.decontamination import decontaminate
from docforge.llm.hash_index import HashIndex
from docforge.llm.language import LanguageModel
from docforge.llm.mixing import mix_sources, with_piece_texts
from docforge.llm.near_duplicates import NearDuplicates
from docforge.session import build_session
from docforge.sources.connection import read_table
from docforge.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language model trained on ``lang``, including null text and text with no letters.

    A null ``lang`` only excludes a row from training. Rows are scored independently, so duplicates get the same result.
    """
    return LanguageModel.fit(docs).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id. Null text is treated as empty."""
    return HashIndex.build(docs).distinct_rows()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return NearDuplicates().drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, and all rows sharing their id. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into text blocks, ordered to upweight small sources. A null source is treated as its own source."""
    return with_piece_texts(mix_sources(docs), docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the training order")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).orderBy(
        "slot", "place"
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
