"""The jobs of this package over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each takes (spark, folder) and returns its whole result. Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookmart.llm import (
    context_mixing,
    credentials,
    decontamination,
    fertility,
    host_trust,
    near_duplicates,
    packing,
    pseudonyms,
    repeats,
    subword_classifier,
    toxicity,
)

# Names the pseudonym key; deployments pass their own secret.
PSEUDONYM_KEY = "catalogue-2024"

# Which addresses to allow and block; a rule covers a host, its subdomains and all paths that begin like it.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, which need not have it installed."""
    sc = spark.sparkContext
    if getattr(sc, "_bookmart_shipped", False):
        return
    root = Path(__file__).resolve().parents[2]
    archive = os.path.join(tempfile.mkdtemp(prefix="bookmart-code-"), "bookmart.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted((root / "bookmart").rglob("*.py")):
            z.write(source, source.relative_to(root))
    sc.addPyFile(archive)
    sc._bookmart_shipped = True


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def fertility_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word, repetition and tokenizer measures and whether it is kept."""
    return fertility.fertility_rules(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), keep=["doc_id"])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probability of good quality; labels of one fold in five are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = subword_classifier.fit(docs, labels.where(_fold(5) != 0), "quality")
    return subword_classifier.classify(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probability of being toxic; labels of one fold in five are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(_fold(5) != 0), "toxic")
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of secrets per kind and the places of all spans."""
    found = credentials.find_credentials(_table(spark, folder, "documents"), keep=["doc_id"])
    base = F.filter("spans", lambda s: s["base"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms of the same format."""
    return pseudonyms.pseudonymize(_table(spark, folder, "documents").select("doc_id", "text"), PSEUDONYM_KEY)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its sequence of 1024 tokens and its offset there."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), keep=["doc_id"])


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark text it repeats, with the place and size of the overlap."""
    return decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log10 probability; one fold in seven is held out of training."""
    scored = context_mixing.text_likelihood(_table(spark, folder, "documents"), _fold(7) != 2)
    return scored.withColumn("held_out", _fold(7) == 2)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one that stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how much of it repeats earlier passages, and a digest of what is left."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, the address rule that fits and the verdict of that rule or of its host."""
    return host_trust.judge_pages(_table(spark, folder, "pages"), URL_RULES)
