"""From raw documents to training sequences, stage by stage.

``run(spark, tables_dir)`` takes the ``documents`` table through all stages. Each stage's
result is written as Parquet below the shared checkpoint folder and read again, so a lost
executor never sends the pipeline back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import queries
from rivulet.llm.common import stored
from rivulet.llm.mixing import emit_copies, mix_sources
from rivulet.llm.packing import pack_by_length
from rivulet.llm.secrets import with_secrets
from rivulet.llm.simhash import near_duplicates
from rivulet.llm.toxicity import fit_toxicity, labelled_texts, with_toxicity
from rivulet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~queries.held_out())
    model = fit_toxicity(labelled_texts(docs, labels), hash_col="text_hash")
    scored = with_toxicity(docs, model, score_col="__toxicity")
    return scored.where(F.col("__toxicity") < queries.TOXIC_FROM).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, null last.

    Rows are told apart by a number of their own, so repeated and missing ids change nothing.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    keyed = stored(docs.withColumn("__key", key), "keyed-documents")
    first = near_duplicates(keyed, id_col="__key", shingle_words=4).where("__key = component_id")
    return keyed.withColumn("__row", F.col("__key.row")).join(
        first.select(F.col("__key.row").alias("__row")), "__row", "left_semi"
    ).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    found = with_secrets(docs, queries.secret_ratios(docs), masked_col="text")
    return found.withColumn("n_chars", F.length("text").cast("long")).drop("secrets")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    return emit_copies(mix_sources(docs.withColumn("__size", queries.words_in()), "__size")).drop("__size")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return pack_by_length(docs, queries.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's rows.

    Null texts count as empty. Rows with a null or repeated id are documents like any other, and
    those with a null source form a source of their own. Very long texts are scored, masked
    and packed whole. An empty table gives no rows. Columns beside those of ``documents`` are carried
    along until the last stage, which returns token sequences.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
