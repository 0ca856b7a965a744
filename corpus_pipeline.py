"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last return rows with the ``documents`` schema.

Every stage processes untruncated text, accepts empty input, and passes extra columns through;
only the last overwrites columns that collide with its output. Null and empty texts are accepted
and count as duplicates of each other; mixing drops them because they have no words. A null source
is treated as its own source, and a null id has the lowest priority in its duplicate group.
Identical rows are deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dialstar.llm.corpus import read_table
from dialstar.llm.exact_duplicates import drop_exact_duplicates
from dialstar.llm.mixing import Mixture, default_mixture_config
from dialstar.llm.near_duplicates import drop_near_duplicates
from dialstar.llm.sentence_pieces import DEFAULT_FILE, with_piece_ids
from dialstar.llm.toxicity import fit_on_tables
from dialstar.llm.workers import resolve_tokenizer_path
from dialstar.sources.folders import Folder, TemporaryFolder
from dialstar.sources.scratch import scratch_scope, shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return fit_on_tables(spark, sf_dir).drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's lowest id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. A document appears once per epoch."""
    mixed_df = Mixture(docs, default_mixture_config()).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and check that they round-trip."""
    return with_piece_ids(docs, resolve_tokenizer_path(DEFAULT_FILE)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet.

    If ``work_dir`` is set, outputs persist there and an interrupted run resumes after its last
    completed stage. Otherwise they are kept only for the lifetime of the application.
    """
    work_dir = work_dir or TemporaryFolder(spark, shared_folder(spark)).path
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = Folder(spark, f"{work_dir}/{name}").names()
        path = f"{work_dir}/{name}/{len(attempts):04d}"
        if not Folder(spark, f"{path}/_SUCCESS").exists():
            path = f"{work_dir}/{name}/{len(attempts) + 1:04d}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
