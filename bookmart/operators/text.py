"""Lexical enrichment: negation-aware sentiment and extractive summaries.

Each distinct text is scored once. Its words travel with a digest of the text, not with the text itself, and meet the
lexicon or the stop list in a join, so lists of any size take the same path; Spark broadcasts a list that proves small.
Lists of words are unfolded with the outer forms: the others add a filter to each reading of the texts, which then differ
and are moved once for each use instead of once for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookmart.functions.text import SENTENCE_PATTERN, tokens
from bookmart.operators.joins import broadcast_if_small

# Constant of the score normalisation s / sqrt(s^2 + alpha), as in VADER.
NORMALISATION_ALPHA = 15.0
TEXTS_PER_TASK = 5000  # each word of a text is a row of its own for a while
OUTER_SPACE = r"^[\p{IsWhite_Space}\x1c-\x1f]++|(?<![\p{IsWhite_Space}\x1c-\x1f])[\p{IsWhite_Space}\x1c-\x1f]++\z"


def lexicon_frames(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(words: term, weight) with repeated terms averaged, and (negators: term); trimmed, lower-cased."""
    clean = lexicon.select(F.lower(F.trim("term")).alias("term"), F.col("weight").cast("double").alias("weight"),
                           F.lower(F.trim("kind")).alias("kind")).where(F.col("term") != "")
    words = clean.where(F.col("kind") == "word").groupBy("term").agg(F.avg("weight").alias("weight"))
    negators = clean.where(F.col("kind") == "negator").select("term").distinct()
    return words, negators


def text_id(text: Column) -> Column:
    return F.md5(text)


def distinct_texts(df: DataFrame, text: str = "description") -> DataFrame:
    """(text_id, text) for every distinct non-NULL text, dealt out so that a task's memory does not grow with their number."""
    described = df.where(F.col(text).isNotNull())
    parts = described.count() // TEXTS_PER_TASK + 1
    digest = F.coalesce(text_id(F.col(text)), F.lit(""))  # never NULL, so no reading of the texts adds a test for it
    return described.select(digest.alias("text_id"), F.col(text).alias("text")).repartition(parts, "text_id").distinct()


def sentiments(texts: DataFrame, lexicon: DataFrame, alpha: float = NORMALISATION_ALPHA) -> DataFrame:
    """(text_id, ai_sentiment) for every text with a lexicon word: summed weights, flipped after a negator, normalised."""
    words, negators = (broadcast_if_small(f) for f in lexicon_frames(lexicon))
    listed = texts.select("text_id", tokens(F.col("text")).alias("term")).withColumn("before", F.concat(F.array(F.lit("")), "term"))
    pairs = listed.select("text_id", F.explode_outer(F.arrays_zip("term", "before")).alias("pair")).select("text_id", "pair.*")
    hits = pairs.join(words, "term").join(negators.select(F.col("term").alias("before"), F.lit(-1.0).alias("sign")), "before", "left")
    s = F.col("s")
    return hits.groupBy("text_id").agg(F.sum(F.col("weight") * F.coalesce("sign", F.lit(1.0))).alias("s")).select(
        "text_id", (s / F.sqrt(s * s + F.lit(alpha))).alias("ai_sentiment"))


def sentences(text: Column) -> Column:
    """The sentences of a text with their terminators, trimmed; empty ones are dropped."""
    found = F.transform(F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0), lambda s: F.regexp_replace(s, OUTER_SPACE, ""))
    return F.filter(found, lambda s: s != "")


def summaries(texts: DataFrame, stop_terms: DataFrame, n: int = 2) -> DataFrame:
    """(text_id, ai_summary): the n sentences with the highest mean in-text frequency of their non-stop tokens.

    Ties go to the earlier sentence; the kept sentences are joined in text order with single spaces. A text with no
    sentence gives itself trimmed.
    """
    cut = texts.select("text_id", "text", sentences(F.col("text")).alias("sentences"))
    words = cut.select("text_id", F.posexplode_outer("sentences").alias("number", "sentence")).select(
        "text_id", "number", F.explode_outer(tokens(F.col("sentence"))).alias("term")).where("term is not null").groupBy("text_id", "term", "number").agg(F.count("*").alias("n"))
    words = words.withColumn("frequency", F.sum("n").over(Window.partitionBy("text_id", "term")))
    stop = stop_terms.select(F.lower(F.trim("term")).alias("term")).distinct()
    scored = words.join(broadcast_if_small(stop), "term", "left_anti").groupBy("text_id", "number").agg((F.sum(F.col("n") * F.col("frequency")) / F.sum("n")).alias("score"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "number"))), 1, n)
    chosen = scored.groupBy("text_id").agg(F.transform(best, lambda s: s["number"]).alias("best"))
    # Sentences of stop words alone score 0: they follow, in order, where too few others exist.
    size = F.size("sentences")
    every = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    kept = F.array_sort(F.slice(F.concat("best", F.array_except("every", "best")), 1, n))
    placed = cut.join(chosen, "text_id", "left").withColumns({"best": F.coalesce("best", F.array().cast("array<int>")), "every": every}).withColumn("kept", kept)
    summary = F.array_join(F.transform("kept", lambda i: F.get("sentences", i)), " ")
    return placed.select("text_id", F.when(size > 0, summary).otherwise(F.regexp_replace("text", OUTER_SPACE, "")).alias("ai_summary"))


def text_sentiment(bronze: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct non-NULL description with its sentiment score; 0.0 without a lexicon word."""
    texts = distinct_texts(bronze)
    return texts.join(sentiments(texts, lexicon), "text_id", "left").select(F.col("text").alias("description"), F.coalesce("ai_sentiment", F.lit(0.0)).alias("ai_sentiment"))


def text_summary(bronze: DataFrame, stop_terms: DataFrame, n: int = 2) -> DataFrame:
    """One row per distinct non-NULL description with its extractive summary."""
    texts = distinct_texts(bronze)
    return texts.join(summaries(texts, stop_terms, n), "text_id").select(F.col("text").alias("description"), "ai_summary")
