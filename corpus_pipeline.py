"""From raw documents to an encoded training corpus, in stages.

Each stage takes the session, the rows that the stage before it kept, and the
folder with the tables.  It returns the rows to go on with.  The last one
returns piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from billframe.llm import jaccard, mixing, pieces, quality_classifier, quality_rules
from billframe.session import new_work_dir, remove_folder, temporary_work_dirs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rates low.

    The model learns from the stored documents, because those that the rules
    have dropped are its examples of low quality.
    """
    stored, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return quality_classifier.keep_good_documents(docs, quality_classifier.train_quality_model(stored, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that each source has its share of words."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as piece ids, with the next best segmentations to train on."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder before the next stage.

    What a stage needed on the way, and the result of the stage before it, are removed then.
    """
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        with temporary_work_dirs(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        if number:
            remove_folder(spark, f"{folder}/stage-{number - 1}")
    return docs
