"""The text operators applied to the tables of a data folder, one function per question."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.llm import (
    clustering,
    contamination,
    language_model,
    manifest,
    mixing,
    packing,
    pseudonyms,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    similar_texts,
    token_counts,
)
from reservia.session import table_path

log = logging.getLogger(__name__)

MIX_SHARE = 1.5  #: words of a mix of sources, as a multiple of the corpus's


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(key: Column, modulus: int, remainder: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text decides. False for NULL."""
    rest = F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(modulus))
    return F.coalesce(rest == remainder, F.lit(False))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document.

    Sources weigh 3, 1, 2, 3, 1, 2 and so on, and none is used more than twice.
    """
    mix = mixing.mix_sources(
        _table(spark, data_dir, "documents"), lambda n: (3, 1, 2)[n % 3], total_share=MIX_SHARE
    )
    return mix.select(
        "doc_id", "size", "source_size", "target",
        (F.size("shards") * F.col("size")).alias("taken"), "source", "shards",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones not held out."""
    docs = _table(spark, data_dir, "documents")
    held = held_out(F.col("doc_id"), 5, 0)
    model = quality_model.fit_quality_model(
        docs.filter(~held), _table(spark, data_dir, "labels").filter(~held)
    )
    scored = docs.select(
        "doc_id", held.alias("held_out"), quality_model.quality_score(docs, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(docs, name="rules").select(
        "doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines",
        "rules.n_repeat_words", "rules.base_failed", "rules.kept", "rules.ratio",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 512 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = _table(spark, data_dir, "documents")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(docs, file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination.find_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        F.size("near").cast("long").alias("n_near"),
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms: ``spark.reservia.pseudonymKey`` of the session.

    Without it a public default is used, which anyone can undo; a warning says so.
    """
    key = spark.conf.get("spark.reservia.pseudonymKey", None)
    if not key:
        log.warning("spark.reservia.pseudonymKey is not set: anyone can undo the pseudonyms")
    return key or "public default"


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, and how many values were."""
    docs = _table(spark, data_dir, "documents")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count_col="n_replaced")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in secret_scan.STRONG],
        F.sha2(secret_scan.spans_text(of_kinds(*secret_scan.STRONG)), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that stand in earlier ones."""
    left = repeats.drop_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, to a model learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    held = held_out(F.col("doc_id"), 7, 2)
    model = language_model.fit_language_model(docs.filter(~held))
    scored = docs.select(
        "doc_id", held.alias("held_out"), language_model.text_scores(model, F.col("text")).alias("s")
    )
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of each document, and to how many other texts it is linked.

    Near copies share at least 80 percent of their five-word runs.
    """
    found = similar_texts.similar_texts(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")


#: What the manifest of the documents vouches for, in this order.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def audited_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of all documents, and whether each one's copy still agrees with it.

    ``docs`` are documents with a struct column ``received``: the same columns as
    some recipient holds them. The documents of each language form one tree.
    """
    received = manifest.row_digest([f"received.{name}" for name in MANIFEST_COLUMNS])
    rows = docs.select(
        "doc_id", "lang", manifest.row_digest(MANIFEST_COLUMNS).alias("leaf"), received.alias("received")
    )
    proven = manifest.merkle_proofs(rows, F.col("leaf"), order_by=["doc_id"], group_by="lang")
    audited = proven.select(
        "doc_id", "leaf", F.col("proof.group_root").alias("subroot"), "proof.root",
        F.sha2(manifest.siblings(F.col("proof.path")), 256).alias("proof_sha256"),
        manifest.folded_root(F.col("received"), F.col("proof.path")).alias("folded_root"),
    )
    return audited.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings: each vector's cluster and its distance from the centre."""
    clustered = clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))
    centre = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centre, 256).alias("centroid_sha256")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of each document stand in training sequences of 4,096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_texts(_table(spark, data_dir, "documents"), file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_tokens",
    )
