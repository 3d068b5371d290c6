"""From raw documents to packed training sequences: five stages, each over all that the one before kept.

``run`` returns where every piece of every document lies; with a folder of its own, it also leaves each
stage's documents there, and ``training_sequences`` makes the token ids of all sequences from them. In every stage, rows that repeat are judged
alike, null and empty texts count as texts without words, and columns that the stages don't use stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import language, mixing, packing, quality, queries, simhash
from inboxlens.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised with a chance of at least one half.

    Texts without letters go, null ones too. Without any labelled text, no language is known and all go.
    """
    model = language.train_language_model(docs)
    found = language.identify_language(docs, model)
    return found.where((found.lang_pred != language.UNDETERMINED) & (found.score >= 0.5)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are too short, repetitive or mostly bad lines.

    Null and empty texts are too short. A column ``n_chars`` is brought up to date.
    """
    kept = docs.select("*", F.struct(*docs.columns).alias("_given"))
    kept = quality.clean_documents(kept).where("kept").select("_given.*", F.col("text").alias("_text"))
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumns(changed).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Texts without words are one group. Of repeated rows, one stays.
    """
    return simhash.keep_one(docs, shingle=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more; those without a source are one source."""
    return mixing.mix_sources(docs, exponent=0.7).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and place documents in sequences of 2048 tokens; repeated ones are placed one by one."""
    return queries.place_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def stage_path(folder: str, name: str) -> str:
    """Where a stage's result lies in the folder of a run."""
    return f"{folder.rstrip('/')}/{name.replace(' ', '_')}.parquet"


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder, each result written before the next stage.

    The results go to ``folder``, which must not hold any yet, or to a new one for temporary tables.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = folder or scratch_path(spark, "pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(stage_path(folder, name))
        docs = spark.read.parquet(stage_path(folder, name))
    return STAGES[-1][1](spark, docs, sf_dir)


def training_sequences(spark: SparkSession, folder: str, placed: DataFrame) -> DataFrame:
    """The token ids of every sequence (sequence_id, ids) that ``run`` placed, from the documents in its folder."""
    docs = spark.read.parquet(stage_path(folder, STAGES[-2][0]))
    return packing.sequences(queries.document_pieces(docs), placed)
