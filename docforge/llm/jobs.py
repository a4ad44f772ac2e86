"""Jobs that run each operator on a full table. Each takes ``(spark, data_dir)`` and reads Parquet from ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.boilerplate import drop_boilerplate
from docforge.llm.corpus import fold
from docforge.llm.decontamination import find_leaks
from docforge.llm.hash_index import HashIndex
from docforge.llm.language import LanguageModel
from docforge.llm.mixing import mix_sources
from docforge.llm.near_duplicates import NearDuplicates
from docforge.llm.personal_data import RULE_KINDS, find_personal_data
from docforge.llm.quality import QualityModel, document_statistics
from docforge.llm.quotes import format_conversations
from docforge.llm.substrings import RepeatedPassages
from docforge.sources.connection import read_table
from docforge.storage import materialize

MIN_GOOD_SCORE = 0.3


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group size and the id of the document kept for that group."""
    return HashIndex.build(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).groups()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark ``item_ids`` and highest ``similarity``."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).groupBy("doc_id")
    leaks = leaks.agg(
        F.sort_array(F.collect_list("item_id")).alias("items"),
        F.max("similarity").alias("best"),
    )
    joined = docs.select("doc_id").dropna().join(leaks, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS item_ids",
        "coalesce(best, 0D) AS similarity",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as messages and as ChatML, in reply order and with quoted text removed."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: match counts by rule, a digest of those matches, all ``spans`` and ``n_discovered``."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    spans_by_rule = {
        kind: F.expr(f"filter(spans, span -> span.kind = '{kind}')")
        for kind in RULE_KINDS
    }
    discovered_spans = F.expr("filter(spans, span -> span.iteration > 0)")
    return detections.select(
        "doc_id",
        *(
            F.size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in spans_by_rule.items()
        ),
        F.sha2(_format_spans(*spans_by_rule.values()), 256).alias("base_sha256"),
        _format_spans(*spans_by_rule.values(), discovered_spans).alias("spans"),
        F.size(discovered_spans).cast("long").alias("n_discovered"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    predictions = (
        LanguageModel.fit(docs.filter(~held_out))
        .predict(docs)
        .withColumnRenamed("language", "lang_pred")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page and remove its site's boilerplate."""
    return drop_boilerplate(
        read_table(spark, data_dir, "pages"), is_html=True, text_col="html"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the documents are ``held_out`` for model evaluation."""
    features = materialize(
        document_statistics(read_table(spark, data_dir, "documents"))
    )
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .filter(~held_out)
    )
    model = QualityModel.fit(features.join(labels, "doc_id"))
    scored = model.score(features).select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return NearDuplicates().groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a digest of each remaining text."""
    cleaned = RepeatedPassages().remove(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _format_spans(*span_groups: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` values, sorting each group by kind and then start."""
    fields = ("kind", "start", "end")
    sorted_groups = (
        F.array_sort(
            F.transform(
                spans,
                lambda span: F.struct(*(span[name].alias(name) for name in fields)),
            )
        )
        for spans in span_groups
    )
    formatted = F.transform(
        F.concat(*sorted_groups),
        lambda span: F.concat_ws(":", *map(span.getField, fields)),
    )
    return F.array_join(formatted, ",")
