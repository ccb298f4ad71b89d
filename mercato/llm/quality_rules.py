"""Quality rules for whole texts, with built-in Spark functions only.

Plain counts catch texts that are too short or repeat themselves.  The others
are judged by how much likelier their words and word pairs are in trusted texts
than in the corpus at large: n-grams are hashed into buckets, more of them the
larger the corpus is, both sides give a multinomial over the buckets, and a
text's score is its mean log-likelihood ratio per n-gram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import words_of

# Trusted keys that are sent to every task; more of them are joined by a shuffle of the texts.
MOST_BROADCAST = 1_000_000
# There is a bucket for each text, rounded up to a power of two within these bounds.  The upper
# one keeps the weights at 8 MB, as every task has them; beyond it more n-grams share a bucket.
FEWEST_BUCKETS, MOST_BUCKETS = 1 << 14, 1 << 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Trusted n-grams as in the corpus at large that each bucket has to begin with: rare ones weigh little.
PRIOR = 10.0
MIN_SCORE = -0.05


def bucket_count(texts: int) -> int:
    """Number of buckets for a corpus of so many texts."""
    return min(MOST_BUCKETS, max(FEWEST_BUCKETS, 1 << max(0, texts - 1).bit_length()))


def word_hashes(words: Column) -> Column:
    """64-bit hashes of words."""
    return F.transform(words, lambda w: F.xxhash64(w))


def longer(ngrams: Column, hashes: Column, n: int) -> Column:
    """Hashes of a text's runs of ``n`` words, from those of its runs of ``n - 1`` and of its words."""
    runs = F.greatest(F.size(hashes) - (n - 1), F.lit(0))
    return F.zip_with(F.slice(ngrams, F.lit(1), runs), F.slice(hashes, F.lit(n), runs), lambda run, word: F.xxhash64(run, word))


def bucket_of(ngram: Column, buckets: int) -> Column:
    """The bucket of an n-gram's hash."""
    return ngram.bitwiseAND(F.lit(buckets - 1)).cast("int")


def bucket_weights(corpus: DataFrame, text: str, trusted: str, buckets: int) -> DataFrame:
    """One row with column ``weights``: the log-likelihood ratio of every bucket.

    Counts cover all rows of ``corpus``; rows whose column ``trusted`` is true
    count for the trusted side too.  Buckets that the corpus lacks weigh 0, and
    so do all where no text is trusted.
    """
    counts = (
        corpus.select(word_hashes(words_of(F.col(text))).alias("hashes"), F.coalesce(F.col(trusted), F.lit(False)).cast("long").alias("t"))
        .select("t", F.explode(F.concat("hashes", longer(F.col("hashes"), F.col("hashes"), 2))).alias("ngram"))
        .groupBy(bucket_of(F.col("ngram"), buckets).alias("id"))
        .agg(F.count("*").alias("n"), F.sum("t").alias("t"))
    )
    every = corpus.sparkSession.range(buckets).join(counts, "id", "left").na.fill(0)
    listed = every.agg(
        F.array_sort(F.collect_list(F.struct("id", "n", "t"))).alias("buckets"), F.sum("n").alias("n"), F.sum("t").alias("t")
    )

    def weight(b: Column) -> Column:
        expected = b["n"] * (F.col("t") / F.col("n"))
        return F.when(F.col("t") > 0, F.log((b["t"] + PRIOR) / (expected + PRIOR))).otherwise(0.0)

    return listed.select(F.transform("buckets", weight).alias("weights"))


def apply_quality_rules(df: DataFrame, trusted_ids: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add counts, ``score`` and the verdicts ``base_failed`` and ``kept``.

    ``trusted_ids`` holds the keys of trusted texts, as many as there are.  n_words: words of the whole text (none for null).  word_chars:
    code points in words.  n_symbols: characters of ``#*$%&|<>``.  n_dup_lines:
    lines with a word that equal an earlier line.  n_repeat_words: words in a
    window of three that occurs more than once in the text.  base_failed: too
    few words or too many repeated ones.  kept: not failed, and a score of at
    least ``MIN_SCORE``; a text without words fails.  Columns that already have
    one of these names are replaced; every input row gives one row.
    """
    trusted = trusted_ids.select(F.col(key), F.lit(True).alias("__trusted")).distinct()
    if trusted.count() <= MOST_BROADCAST:
        trusted = F.broadcast(trusted)
    buckets = bucket_count(df.count())
    weights = bucket_weights(df.select(key, text).join(trusted, key, "left"), text, "__trusted", buckets).scalar()

    value = F.coalesce(F.col(text), F.lit(""))
    words, hashes, pairs, triples, windows = map(F.col, ("__words", "__hashes", "__pairs", "__triples", "__windows"))
    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Only texts with a repeated window need to know where the windows lie.
    placed = F.when(
        F.size(F.array_distinct(triples)) < F.size(triples),
        F.sort_array(F.transform(triples, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    )
    repeated = F.filter(
        windows, lambda w, i: (F.get(windows, i - 1)["hash"] == w["hash"]) | (F.get(windows, i + 1)["hash"] == w["hash"])
    )
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    total = F.aggregate(F.concat(hashes, pairs), F.lit(0.0), lambda acc, h: acc + F.get(F.col("__weights"), bucket_of(h, buckets)))
    n_grams = F.size(hashes) + F.size(pairs)

    counted = (
        df.withColumn("__words", words_of(F.col(text)))
        .withColumn("__lines", lines)
        .withColumn("__hashes", word_hashes(words))
        .withColumn("__pairs", longer(hashes, hashes, 2))
        .withColumn("__triples", longer(pairs, hashes, 3))
        .withColumn("__windows", placed)
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.array_join(words, "")).cast("long"),
                "n_symbols": (F.length(value) - F.length(F.regexp_replace(value, r"[#*$%&|<>]", ""))).cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)).cast("long"),
            }
        )
        # In a step of their own and used once, the weights are not copied into every row.
        .withColumn("__weights", weights)
        .withColumn("score", F.when(n_grams > 0, total / n_grams))
        .drop("__words", "__lines", "__hashes", "__pairs", "__triples", "__windows", "__weights")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE))
