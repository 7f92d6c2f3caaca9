"""Prepare a training corpus: from raw documents to files of token ids.

Five stages, each on what the one before kept: toxic documents go, one document of
each class of near duplicates stays, documents that hold benchmark items go, the
sources are mixed to their target weights, and the result is written as token
files. ``run`` writes each stage's rows to the shared folder and reads them back,
so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import new_folder, read_table, save_step
from orderlake.llm.decontamination import find_leaks
from orderlake.llm.shingle_join import keep_one_of_each_class
from orderlake.llm.source_mixing import mixed_documents
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labels, doesn't call
    toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where("size(leaks) = 0").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources in proportion to their weights, some twice."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the shared folder; returns where each document lies in them.
    ``TOKENIZER_DIR`` names the folder of the tokenizer file."""
    path = new_folder(spark, "corpus-tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save_step(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
