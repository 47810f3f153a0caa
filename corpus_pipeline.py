"""Clean a text corpus and mix its sources, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the data folder, and returns documents. ``run`` writes every stage's result
under the checkpoint folder and reads it back, so a stage that fails can start
again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.llm import contamination, mixing, pseudonyms, quality_rules, similar_texts
from reservia.llm.queries import MIX_SHARE, pseudonym_key
from reservia.session import materialize, table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return similar_texts.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return contamination.drop_contaminated(docs, items)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with pseudonyms in place of personal data, and their lengths counted anew."""
    hidden = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, shuffled within shards."""
    places = mixing.mix_sources(docs, lambda n: (3, 1, 2)[n % 3], total_share=MIX_SHARE)
    return mixing.mixed_texts(docs, places)


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
