"""One job per operator over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import chat, secrets, warc
from rivulet.llm.best_fit import pack_best_fit
from rivulet.llm.collocations import collocations
from rivulet.llm.common import WORD
from rivulet.llm.licences import with_licences
from rivulet.llm.mixing import mix_sources
from rivulet.llm.neighbours import nearest
from rivulet.llm.packing import pack_by_length
from rivulet.llm.quality import COUNTS, judge_quality
from rivulet.llm.repair import repair_conversations
from rivulet.llm.simhash import near_duplicates
from rivulet.llm.toxicity import fit_toxicity, labelled_texts, with_toxicity
from rivulet.session import job_dir
from rivulet.sources.tables import read_table


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequences_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of power-of-two length, with a checksum of each one's ids."""
    packed = pack_by_length(read_table(spark, tables_dir, "documents"), vocabulary_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near copies."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


# Texts score as toxic from here on.
TOXIC_FROM = 0.7


def held_out() -> F.Column:
    """One document in three never teaches a classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a classifier fitted on the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = fit_toxicity(labelled_texts(docs, labels), hash_col="text_hash")
    scored = with_toxicity(docs, model, score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def secret_ratios(docs: DataFrame) -> list[float]:
    """The secret scan's models, trained on random strings and on words of the documents."""
    samples = secrets.random_strings(docs.sparkSession).withColumn("is_random", F.lit(True)).unionByName(
        secrets.ordinary_strings(docs).withColumn("is_random", F.lit(False))
    )
    return secrets.train_ratios(samples)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts and a checksum of the known formats, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secret_ratios(docs)).withColumn(
        "known", F.filter("secrets", lambda s: s["rank"] < len(secrets.FORMATS))
    )
    counts = [F.size(F.filter("known", lambda s: s["rank"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(secrets.FORMATS)]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list("known"), 256).alias("base_sha256"), secrets.span_list("secrets").alias("spans"))


def words_in(text_col: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that gives sources weights 1, 2 and 3 in turn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", words_in().alias("size"))
    return mix_sources(docs, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule counts, and whether it is kept."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return judge_quality(docs, labels).select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every formatted conversation, with checksums of what can be read back from it."""

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conversation, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
                said = chat.parse(text)
                learned = chat.unescape("".join(text[start:end] for start, end in spans))
                whole = "".join(f"{role}\n{said_text}\n" for role, said_text in said)
                rows.append((conversation, len(said), _sha256(whole), len(learned), _sha256(learned), len(text)))
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = chat.format_conversations(turns).select(F.col("conv_id").cast("string"), "formatted", "loss_spans")
    return formatted.mapInPandas(
        read_back,
        "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    ).withColumn("conv_id", F.col("conv_id").cast("long"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all vectors."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as padded sequences of 2,048 ids, with piece lengths and positions."""
    return pack_best_fit(read_table(spark, tables_dir, "documents"), vocabulary_file(), length=2048)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence notices found in its text."""
    return with_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licences")


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words stand together most reliably."""
    return collocations(read_table(spark, tables_dir, "documents"))


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, with a checksum of its repaired turns.

    ``ids`` has a row for each conversation to report on; those without turns have nothing to repair.
    """
    plans, repaired = repair_conversations(turns)
    said = F.struct("position", F.concat_ws(":", "role", "text").alias("line"))
    texts = repaired.groupBy("id").agg(F.array_join(F.sort_array(F.collect_list(said))["line"], "\n").alias("whole"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    known = ids.select(F.col("conv_id").alias("id")).distinct()
    return known.join(plans, "id", "left").join(texts, "id", "left").select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("whole", F.lit("")), 256).alias("repaired_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, and list what every record read back says about its page."""
    folder = job_dir(spark, "warc")
    warc.write_warc(warc.with_revisits(read_table(spark, tables_dir, "pages")), folder)
    return warc.read_warc(spark, folder, payloads=False).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"),
    )
