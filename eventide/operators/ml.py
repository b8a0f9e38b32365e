"""Model building blocks: closed-form regression, thresholds, text features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, Tokenizer, Word2Vec
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.operators.relational import attach_row
from eventide.session import land

# ---------------------------------------------------------------- regression


def elastic_net_1d(df: DataFrame, x: str, y: str, reg: float, l1: float) -> DataFrame:
    """One-feature elastic-net fit in closed form, plus its RMSE and r2.

    With population deviations sx, sy and c = covar_pop(x, y) / sx, the slope is
    sign(c) * max(|c| - reg*l1, 0) / (sx * (1 + reg*(1 - l1)/sy)), the objective
    Spark's standardized solver minimises; the intercept is mean(y) - slope*mean(x).
    Two aggregate passes: moments, then residuals.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    m = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                 F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"), F.covar_pop("x", "y").alias("cxy"))
    c = F.col("cxy") / F.col("sx")
    slope = (F.signum(c) * F.greatest(F.abs(c) - F.lit(reg * l1), F.lit(0.0))
             / (F.col("sx") * (1 + F.lit(reg * (1 - l1)) / F.col("sy"))))
    fit = m.select("n", "my", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"))
    res = attach_row(rows, fit).agg(
        F.avg(F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")), 2)).alias("mse"),
        F.sum(F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")), 2)).alias("ssr"),
        F.sum(F.pow(F.col("y") - F.col("my"), 2)).alias("sst"))
    out = attach_row(fit, res)
    return out.select("n", "slope", "intercept", F.sqrt("mse").alias("rmse"),
                      (1 - F.col("ssr") / F.col("sst")).alias("r2"))


# ---------------------------------------------------------------- thresholds


#: Blocks of neighbouring scores whose running counts are made in parallel.
SCORE_BLOCKS = 64


def threshold_report(df: DataFrame, label: str, score: str, blocks: int = SCORE_BLOCKS) -> DataFrame:
    """Best-F1 threshold (predict 1 when score >= t, ties to the larger t), its accuracy, and AUC.

    Rows are first counted per distinct score. The scores are cut into ``blocks``
    of about equal size; running counts are made inside each block and moved on
    by the totals of the blocks above, so no task orders all scores.
    """
    per = land(df.groupBy(F.col(score).alias("t")).agg(F.count_if(F.col(label) == 1).alias("p"),
                                                       F.count_if(F.col(label) == 0).alias("q")), "score-counts")
    cuts = sorted(set(per.approxQuantile("t", [i / blocks for i in range(blocks)], 0.2 / blocks)))
    block = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < F.col("t")))
    per = per.withColumn("block", block)
    above = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = per.groupBy("block").agg(F.sum("p").alias("p"), F.sum("q").alias("q")).select(
        "block", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "pq"])
    inside = Window.partitionBy("block").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    totals = per.agg(F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"))
    running = per.select("*", F.sum("p").over(inside).alias("p_in"), F.sum("q").over(inside).alias("q_in")).join(sums, "block")
    c = attach_row(running, totals).select(
        "t", "p", "q", "n_pos", "n_neg", (F.col("p_in") + F.col("p_above")).alias("tp"), (F.col("q_in") + F.col("q_above")).alias("fp"))
    c = c.withColumn("f1", 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + (F.col("n_pos") - F.col("tp"))))
    c = c.withColumn("acc", (F.col("tp") + (F.col("n_neg") - F.col("fp"))) / (F.col("n_pos") + F.col("n_neg")))
    best = c.orderBy(F.col("f1").desc(), F.col("t").desc()).limit(1).select(
        F.col("t").alias("best_threshold"), F.col("f1").alias("best_f1"), F.col("acc").alias("accuracy"))
    below = F.col("n_neg") - F.col("fp")
    auc = c.agg((F.sum(F.col("p") * (below + 0.5 * F.col("q"))) / (F.first("n_pos") * F.first("n_neg"))).alias("auc"))
    return attach_row(best, auc)


# ---------------------------------------------------------------- text models


def tfidf_logistic_pipeline(text: str = "content", label: str = "positive", features: int = 1 << 16,
                            min_doc_freq: int = 5, max_iter: int = 100, stop_words: list[str] | None = None) -> Pipeline:
    """Whitespace tokens, without ``stop_words`` if given, hashed term counts, IDF and an unregularised logistic regression."""
    words = "kept" if stop_words else "tokens"
    remover = StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=stop_words, caseSensitive=True) if stop_words else None
    return Pipeline(stages=[
        Tokenizer(inputCol=text, outputCol="tokens"),
        *([remover] if remover else []),
        HashingTF(inputCol=words, outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=0.0,
                           elasticNetParam=0.0, threshold=0.5),
    ])


def naive_bayes_pipeline(stop_words: list[str], text: str = "content", label: str = "positive",
                         features: int = 20) -> Pipeline:
    """Non-word-split tokens, stop words removed, hashed counts, multinomial naive Bayes."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="raw", pattern="\\W+", gaps=True, minTokenLength=1, toLowercase=True),
        StopWordsRemover(inputCol="raw", outputCol="tokens", stopWords=stop_words, caseSensitive=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
        NaiveBayes(featuresCol="features", labelCol=label, smoothing=1.0, modelType="multinomial"),
    ])


def word2vec_logistic_pipeline(stop_words: list[str], text: str = "content", label: str = "positive",
                               size: int = 100, seed: int = 42, partitions: int = 1) -> Pipeline:
    """Non-word tokens, stop words removed, mean Word2Vec vector (fitted in ``partitions`` tasks), logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="raw", pattern="\\W+", gaps=True, minTokenLength=1, toLowercase=True),
        StopWordsRemover(inputCol="raw", outputCol="tokens", stopWords=stop_words, caseSensitive=True),
        Word2Vec(inputCol="tokens", outputCol="features", vectorSize=size, minCount=5, windowSize=5, maxIter=1,
                 numPartitions=partitions, seed=seed),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=100),
    ])


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction") -> Column:
    return F.avg((F.col(label).cast("double") == F.col(prediction)).cast("double"))
