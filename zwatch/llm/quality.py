"""Keep documents whose language is closer to a trusted sample than to the raw corpus.

Words and punctuation marks and their pairs are hashed into buckets, whose
number grows with the corpus. Two
multinomials over the buckets are counted, one from trusted documents and one
from all documents. A document's score is the mean log-likelihood ratio of its
n-grams, so that length doesn't matter. Ratios of rare n-grams are drawn to 0,
since their counts say little. One half of the labelled documents is counted;
the other half sets the threshold, which lies between the mean scores of good
and bad ones, at the same number of deviations from either. Every document
gets the same decision in every run.

Plain rules come first: too few words, or too many words in repeated phrases.

Everything runs as DataFrame expressions. Null and empty texts have no words
and fail the base rules. Rows that share an id share the score of their joint
text, but have their own counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zwatch.sources.staging import broadcast_if_small, stored
from zwatch.sources.tables import read_table

#: The least number of buckets; larger corpora have one for every TOKENS_PER_BUCKET tokens.
MIN_BUCKETS = 1 << 16
TOKENS_PER_BUCKET = 512
#: Tokens are estimated from the size of the texts.
TOKEN_BYTES = 5
#: Documents need so many words, and at most this share of them in repeated 3-word phrases.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Added to both counts of an n-gram.
PRIOR_COUNT = 10.0
#: Without labelled bad documents, the threshold is so many deviations below the mean of the good ones.
DEVIATIONS = 4.0

WORD = r"[^\x20\x09-\x0D]+"
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _empty_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def repeated_words(docs: DataFrame) -> DataFrame:
    """docs (with the column words) with n_repeat_words: words inside 3-word windows that the text repeats.

    Windows are sorted by hash, so that equal ones are neighbours; the places
    of repeated ones then say how many words they cover together.
    """
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"),
                           i.alias("place")))).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>"))

    def repeated(window: Column, i: Column) -> Column:
        beside = [F.coalesce(F.get("windows", i + step)["hash"] == window["hash"], F.lit(False)) for step in (-1, 1)]
        return beside[0] | beside[1]

    def covered(place: Column, i: Column) -> Column:
        return F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - place, F.lit(3)))

    return (docs.withColumn("windows", F.sort_array(windows))
            .withColumn("places", F.sort_array(F.filter("windows", repeated)["place"]))
            .withColumn("n_repeat_words", F.aggregate(F.transform("places", covered), F.lit(0).cast("long"),
                                                      lambda total, n: total + n))
            .drop("windows", "places"))


def base_counts(docs: DataFrame) -> DataFrame:
    """doc_id, the counts that the base rules need, and base_failed."""
    text = _empty_if_null(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                          F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
                          F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                          lines.alias("lines"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (repeated_words(counted)
            .withColumns({"n_words": F.size("words").cast("long"),
                          "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")})
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))


def bucket_count(docs: DataFrame) -> int:
    """How many buckets the n-grams of these documents need."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(MIN_BUCKETS, size // (TOKEN_BYTES * TOKENS_PER_BUCKET))


def hashed_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """The columns of docs with one row per token and per pair of neighbouring tokens, as its bucket.

    Tokens become rows before they are hashed, since Spark compiles expressions over rows, but not those over arrays.
    """
    tokens = F.regexp_extract_all(F.lower(_empty_if_null(F.col("text"))), F.lit(TOKEN), F.lit(0))
    rest = [name for name in docs.columns if name != "text"]
    one, following = F.xxhash64("token"), F.get("tokens", F.col("place") + 1)
    pair = F.when(following.isNotNull(), F.xxhash64(one, F.xxhash64(following)))
    # The outer form keeps Spark from finding the tokens twice, once to see whether there are any.
    return (docs.select(*rest, tokens.alias("tokens"))
            .select(*rest, "tokens", F.posexplode_outer("tokens").alias("place", "token")).where("token is not null")
            .select(*rest, F.explode(F.array(one, pair)).alias("hash")).where("hash is not null")
            .select(*rest, F.pmod("hash", F.lit(buckets)).cast("long").alias("bucket")))


def labelled_halves(labels: DataFrame) -> DataFrame:
    """labelled_id, quality and counted (half of them) of all labelled documents."""
    return labels.filter("doc_id is not null and quality is not null").groupBy(
        F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality")).withColumn(
        "counted", F.pmod(F.xxhash64("labelled_id", F.lit("half")), F.lit(2)) == 0)


def fit_ratios(docs: DataFrame, labelled: DataFrame, buckets: int) -> DataFrame:
    """bucket and ratio, the log of its probability in trusted documents over that in all documents."""
    trusted = broadcast_if_small(labelled.filter("counted and quality = 1"))
    marked = docs.select("doc_id", "text").join(trusted, F.col("doc_id") == F.col("labelled_id"), "left").select(
        "text", F.col("labelled_id").isNotNull().cast("long").alias("trusted"))
    counts = stored(hashed_ngrams(marked, buckets).groupBy("bucket").agg(
        F.count("*").alias("n_all"), F.sum("trusted").alias("n_trusted")), "ngram-counts")
    total = counts.agg(F.sum("n_all").alias("all"), F.sum("n_trusted").alias("trusted")).first()
    expected = F.col("n_all") * F.lit((total["trusted"] or 0) / (total["all"] or 1))
    return counts.select("bucket", F.log((F.col("n_trusted") + PRIOR_COUNT) / (expected + PRIOR_COUNT)).alias("ratio"))


def score_documents(docs: DataFrame, ratios: DataFrame, buckets: int) -> DataFrame:
    """scored_id and the mean ratio of its n-grams; documents without any have no row."""
    return (hashed_ngrams(docs.select("doc_id", "text"), buckets).join(broadcast_if_small(ratios), "bucket")
            .groupBy(F.col("doc_id").alias("scored_id")).agg(F.avg("ratio").alias("score")))


def choose_threshold(scores: DataFrame, labelled: DataFrame) -> float:
    """The score that lies equally many deviations from the good and the bad documents' means."""
    of = {row["quality"]: row for row in
          scores.join(broadcast_if_small(labelled.filter("not counted")), F.col("scored_id") == F.col("labelled_id"))
          .groupBy("quality")
          .agg(F.avg("score").alias("mean"), F.coalesce(F.stddev("score"), F.lit(0.0)).alias("spread")).collect()}
    good, bad = of.get(1), of.get(0)
    if not good:
        return float("-inf")
    if not bad or bad["mean"] >= good["mean"]:
        return good["mean"] - DEVIATIONS * good["spread"]
    spread = good["spread"] + bad["spread"]
    return (good["mean"] * bad["spread"] + bad["mean"] * good["spread"]) / spread if spread else bad["mean"]


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Base counts, score and verdict of every document; labels holds doc_id and quality (1 good, 0 bad)."""
    labelled, buckets = stored(labelled_halves(labels), "labelled-halves"), bucket_count(docs)
    scores = stored(score_documents(docs, fit_ratios(docs, labelled, buckets), buckets), "quality-scores")
    good = F.coalesce(F.col("score") >= F.lit(choose_threshold(scores, labelled)), F.lit(False))
    return (base_counts(docs).join(scores, F.col("doc_id").eqNullSafe(F.col("scored_id")), "left").drop("scored_id")
            .withColumn("kept", ~F.col("base_failed") & good))


def run_judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document of a folder, against its labelled good documents."""
    judged = judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")
