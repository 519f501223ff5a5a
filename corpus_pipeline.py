"""Build a training corpus: from raw documents to packed token sequences.

Bad documents go first, so that later steps compare fewer texts. Passages that
repeat are cut before near-duplicate documents are looked for. The documents
that are left are mixed by source, tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm import line_dedup, line_quality, mixing, packing, simhash
from indicata.llm.queries import bpe_ranks
from indicata.settings import new_output_dir

#: Least quality of a document that stays.
GOOD = 0.7
#: How often a small source is read at most while the largest is read once.
REPEAT_LIMIT = 2.0


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, by a model fitted to the labelled documents.

    Null and empty texts are scored as one empty line. Without labels every document is scored 0.5 and goes.
    """
    model = line_quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(line_quality.quality_score(F.col("text"), model) >= GOOD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of three and more lines that an earlier one has; emptied documents go.

    Rows without an id or a text stay as they are, and repeated rows keep their lines.
    """
    cut = line_dedup.drop_repeated_lines(docs)
    chars = F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("row.text"))
    return cut.where("n_removed = 0 or row.text != ''").select(F.col("row").withField("n_chars", chars).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates; repeated rows and texts without words form groups as well."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources again until the limit on repetition; in the order of the mixture.

    Without documents there is nothing to mix, and a null source is a source of its own.
    """
    return mixing.in_order(mixing.mix_sources(docs, repeat_limit=REPEAT_LIMIT))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenised documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, bpe_ranks())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
