"""Model jobs: price regression, k-means, text features, sentiment training and streamed scoring."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.text import split_whitespace, word_tokens
from eventide.operators import ml as M
from eventide.operators.clusters import new_means, settled_centres, with_nearest
from eventide.operators.posts import decode_posts, decode_tweets, term_set
from eventide.operators.relational import sample_n
from eventide.session import land, prepare, ship_code, table_name, work_dir
from eventide.sinks.documents import DocumentWriter, FolderIndex
from eventide.sources.tables import read_table, stream_table, table_path
from eventide.streaming.runner import finish, for_each_row, path_exists

# ---------------------------------------------------------------- regression

REG, L1 = 0.3, 0.8


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net regression of extended price on quantity (closed form), with RMSE and r2."""
    prepare(spark)
    return M.elastic_net_1d(read_table(spark, data_dir, "lineitem"), "l_quantity", "l_extendedprice", REG, L1)


LINEAR_REGRESSION_FIT_SQL = """
WITH r AS (SELECT CAST(l_quantity AS DOUBLE) AS x, CAST(l_extendedprice AS DOUBLE) AS y FROM lineitem
           WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
             covar_pop(x, y) / stddev_pop(x) AS c FROM r),
f AS (SELECT n, my, sign(c) * greatest(abs(c) - 0.3 * 0.8, 0) / (sx * (1 + 0.3 * (1 - 0.8) / sy)) AS slope, mx FROM m)
SELECT n, slope, my - slope * mx AS intercept,
       sqrt((SELECT avg(power(y - (f.my - f.slope * f.mx + f.slope * x), 2)) FROM r)) AS rmse,
       1 - (SELECT sum(power(y - (f.my - f.slope * f.mx + f.slope * x), 2)) FROM r)
         / (SELECT sum(power(y - f.my, 2)) FROM r) AS r2
FROM f"""


def regression_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same model fitted by MLlib's solver: coefficients, iterations and objective history."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    prepare(spark)
    li = read_table(spark, data_dir, "lineitem").where(F.col("l_quantity").isNotNull() & F.col("l_extendedprice").isNotNull())
    data = VectorAssembler(inputCols=["l_quantity"], outputCol="features").transform(li)
    model = LinearRegression(featuresCol="features", labelCol="l_extendedprice", maxIter=10, regParam=REG,
                             elasticNetParam=L1).fit(data)
    s = model.summary
    return spark.createDataFrame([(float(model.coefficients[0]), float(model.intercept), int(s.totalIterations),
                                   [float(v) for v in s.objectiveHistory], float(s.rootMeanSquaredError), float(s.r2))],
                                 "slope double, intercept double, iterations int, objective_history array<double>, "
                                 "rmse double, r2 double")


def regression_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lineitem row scored with the fitted price model (null quantity gives null)."""
    prepare(spark)
    li = read_table(spark, data_dir, "lineitem")
    fit = M.elastic_net_1d(li, "l_quantity", "l_extendedprice", REG, L1).select("slope", "intercept")
    scored = M.attach_row(li.select("l_orderkey", "l_linenumber", "l_quantity"), fit)
    return scored.select("l_orderkey", "l_linenumber", "l_quantity",
                         (F.col("intercept") + F.col("slope") * F.col("l_quantity")).alias("prediction"))


REGRESSION_PREDICT_SQL = """
WITH r AS (SELECT CAST(l_quantity AS DOUBLE) AS x, CAST(l_extendedprice AS DOUBLE) AS y FROM lineitem
           WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL),
m AS (SELECT avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy, covar_pop(x, y) / stddev_pop(x) AS c FROM r),
f AS (SELECT my, mx, sign(c) * greatest(abs(c) - 0.3 * 0.8, 0) / (sx * (1 + 0.3 * (1 - 0.8) / sy)) AS slope FROM m)
SELECT l_orderkey, l_linenumber, l_quantity, (f.my - f.slope * f.mx) + f.slope * l_quantity AS prediction
FROM lineitem, f"""

# ---------------------------------------------------------------- k-means


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    e = read_table(spark, data_dir, "embeddings")
    v = F.col("embedding").cast("array<double>")
    return e.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())).select(
        "vec_id", v.alias("vec"))


def kmeans_step(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One assignment-and-update step from the first ``k`` eligible vectors by id."""
    ship_code(spark)
    pts = _points(spark, data_dir)
    start = [r.vec for r in pts.orderBy("vec_id").limit(k).collect()]
    if not start:
        return spark.createDataFrame([], "centre int, n_points bigint, vector array<double>")
    return new_means(pts, "vec", np.array(start))


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 10, tol: float = 1e-4, seed: int = 7) -> DataFrame:
    """k-means from ``k`` sampled start centres until the summed squared centre movement is within ``tol``.

    Each pass is one distributed job over the cached points; only the k centres
    return to the driver to test convergence. Vectors with a component that isn't
    a finite number are left out.
    """
    ship_code(spark)
    finite = F.forall("vec", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    pts = _points(spark, data_dir).where(finite)
    start = [r.vec for r in sample_n(pts, k, seed, ["vec_id"]).orderBy("vec_id").collect()]
    if not start:
        return spark.createDataFrame([], "vec_id bigint, cluster int")
    cached = pts.persist()
    centres = settled_centres(cached, "vec", start, tol)
    cached.unpersist()
    return with_nearest(pts, "vec", centres, "cluster")


KMEANS_STEP_SQL = """
WITH pts AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
             WHERE embedding IS NOT NULL AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL))),
c AS (SELECT CAST(row_number() OVER (ORDER BY vec_id) - 1 AS INTEGER) AS centre, v FROM (SELECT * FROM pts ORDER BY vec_id LIMIT 10)),
d AS (SELECT p.vec_id, p.v, c.centre,
             list_sum(list_transform(list_zip(p.v, c.v), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS dist FROM pts p, c),
a AS (SELECT vec_id, any_value(v) AS v, arg_min(centre, [dist, centre]) AS centre FROM d GROUP BY vec_id),
e AS (SELECT centre, i, avg(v[i]) AS m FROM a, range(1, len(v) + 1) t(i) GROUP BY centre, i),
n AS (SELECT centre, count(*) AS n_points FROM a GROUP BY centre),
m AS (SELECT centre, list(m ORDER BY i) AS mean FROM e GROUP BY centre)
SELECT c.centre, coalesce(n.n_points, 0) AS n_points, coalesce(m.mean, c.v) AS vector
FROM c LEFT JOIN n ON c.centre = n.centre LEFT JOIN m ON c.centre = m.centre"""


# ---------------------------------------------------------------- text features


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "training_posts")


def idf_weights(spark: SparkSession, data_dir: str, min_doc_freq: int = 5) -> DataFrame:
    """Document frequency and IDF weight ln((N+1)/(df+1)) of each whitespace term (0 below min df)."""
    docs = _training(spark, data_dir).where(F.col("content").isNotNull())
    n = docs.agg(F.count(F.lit(1)).alias("N"))
    terms = docs.select(F.explode(F.array_distinct(split_whitespace("content"))).alias("term"))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = M.attach_row(df, n)
    return w.select("term", "df", F.when(F.col("df") >= min_doc_freq,
                                         F.log((F.col("N") + 1) / (F.col("df") + 1))).otherwise(0.0).alias("weight"))


IDF_WEIGHTS_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS rid, content FROM training_posts WHERE content IS NOT NULL),
t AS (SELECT DISTINCT rid, unnest(regexp_split_to_array(regexp_replace(lower(content), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')) AS term
      FROM d WHERE NOT regexp_full_match(content, '[ \t\n\x0B\f\r]+')),
c AS (SELECT term, count(*) AS df FROM t GROUP BY term)
SELECT term, df, CASE WHEN df >= 5 THEN ln(((SELECT count(*) FROM d) + 1) / (df + 1)) ELSE 0 END AS weight FROM c"""


def _stop_it(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_set(read_table(spark, data_dir, "word_lists"), "stop_it")


MAX_STOP_WORDS = 100_000


def _stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop words as a model stage needs them: a list of checked size."""
    terms = [r["term"] for r in _stop_it(spark, data_dir).limit(MAX_STOP_WORDS + 1).collect()]
    if len(terms) > MAX_STOP_WORDS:
        raise ValueError(f"more than {MAX_STOP_WORDS} stop words")
    return terms


def hashed_term_counts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Token occurrences per hashed feature bucket (MurmurHash3 x86 32, seed 42, mod n)."""
    docs = _training(spark, data_dir).where(F.col("content").isNotNull())
    toks = docs.select(F.explode(word_tokens("content")).alias("term"))
    kept = toks.join(_stop_it(spark, data_dir), "term", "left_anti")
    terms = kept.groupBy(F.array("term").alias("terms")).agg(F.count(F.lit(1)).alias("n"))
    hashed = HashingTF(inputCol="terms", outputCol="tf", numFeatures=n).transform(terms)
    counts = hashed.groupBy((F.array_position(vector_to_array("tf"), F.lit(1.0)) - 1).cast("int").alias("bucket")).agg(
        F.sum("n").alias("n_terms"))
    grid = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    return grid.join(counts, "bucket", "left").select("bucket", F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"))


def word2vec_vectors(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42) -> DataFrame:
    """Word vectors learnt from filtered tokens; each post gets the mean vector of its words."""
    from pyspark.ml.feature import Word2Vec
    stops = _stop_words(spark, data_dir)
    docs = _training(spark, data_dir).where(F.col("content").isNotNull()).select(
        "id", F.filter(word_tokens("content"), lambda t: ~t.isin(stops) if stops else F.lit(True)).alias("tokens"))
    model = Word2Vec(inputCol="tokens", outputCol="v", vectorSize=size, minCount=5, windowSize=5, maxIter=1,
                     numPartitions=spark.sparkContext.defaultParallelism, seed=seed).fit(docs)
    return model.transform(docs).select("id", vector_to_array("v").alias("vector"))


# ---------------------------------------------------------------- thresholds and classifiers


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training(spark, data_dir).where(F.col("content").isNotNull() & F.col("positive").isin(0, 1))


def score_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 threshold of the length score L/(L+1000), with accuracy there and AUC."""
    rows = _labelled(spark, data_dir).select(
        "positive", (F.length("content") / (F.length("content") + 1000.0)).alias("score"))
    return M.threshold_report(rows, "positive", "score")


SCORE_THRESHOLD_TUNING_SQL = """
WITH r AS (SELECT positive, length(content) / (length(content) + 1000.0) AS s FROM training_posts
           WHERE content IS NOT NULL AND positive IN (0, 1)),
per AS (SELECT s AS t, count(*) FILTER (WHERE positive = 1) AS p, count(*) FILTER (WHERE positive = 0) AS q FROM r GROUP BY s),
tot AS (SELECT sum(p) AS n_pos, sum(q) AS n_neg FROM per),
c AS (SELECT t, p, q, sum(p) OVER (ORDER BY t DESC) AS tp, sum(q) OVER (ORDER BY t DESC) AS fp,
             coalesce(sum(q) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM per),
m AS (SELECT t, 2.0 * tp / (2 * tp + fp + (n_pos - tp)) AS f1, (tp + (n_neg - fp)) * 1.0 / (n_pos + n_neg) AS acc FROM c, tot)
SELECT (SELECT t FROM m ORDER BY f1 DESC, t DESC LIMIT 1) AS best_threshold,
       (SELECT f1 FROM m ORDER BY f1 DESC, t DESC LIMIT 1) AS best_f1,
       (SELECT acc FROM m ORDER BY f1 DESC, t DESC LIMIT 1) AS accuracy,
       (SELECT sum(p * (nb + 0.5 * q)) FROM c) / ((SELECT n_pos FROM tot) * (SELECT n_neg FROM tot)) AS auc"""

# The declared training export schema (nine columns).
TRAINING_SCHEMA = ("id string, subjective int, positive int, negative int, ironic int, lpositive int, "
                   "lnegative int, top int, content string")


def eligible_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows read with the declared schema, exact repeats once, split by id % 5."""
    prepare(spark)
    rows = spark.read.schema(TRAINING_SCHEMA).parquet(table_path(data_dir, "training_posts"))
    rows = rows.where(F.col("content").isNotNull() & F.col("positive").isin(0, 1)).distinct()
    held = F.coalesce(F.col("id").try_cast("bigint") % 5 == 0, F.lit(False))
    return rows.withColumn("split", F.when(held, "holdout").otherwise("train")).withColumn(
        "positive", F.col("positive").cast("double"))


def _split_accuracy(scored: DataFrame) -> DataFrame:
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), M.accuracy(scored, "positive").alias("accuracy"))


def sentiment_tfidf_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the TF-IDF logistic sentiment model on training rows, save, reload, and report accuracy per split.

    The rows are written once and read back, since finding repeats shuffles all content and
    the fit reads its input several times. The solver caches its own instances.
    """
    rows = land(eligible_training(spark, data_dir).select("content", "positive", "split"), "training-rows")
    model = M.tfidf_logistic_pipeline().fit(rows.where(F.col("split") == "train"))
    path = model_dir or work_dir(spark, "tfidf-model")
    model.save(path)
    loaded = PipelineModel.load(path)
    return _split_accuracy(loaded.transform(rows))


def naive_bayes_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on 20 hashed features of filtered tokens; accuracy per split."""
    rows = eligible_training(spark, data_dir)
    stops = _stop_words(spark, data_dir)
    model = M.naive_bayes_pipeline(stops).fit(rows.where(F.col("split") == "train"))
    return _split_accuracy(model.transform(rows))


def sentiment_model_choice(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit every sentiment model on the training rows, compare them on held-out rows and save the best.

    The chosen model is saved under ``model_dir``, from where ``PipelineModel.load`` gets it
    for scoring. Of equally good models the first is chosen.
    """
    rows = land(eligible_training(spark, data_dir).select("content", "positive", "split"), "training-rows")
    train, held = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "holdout")
    stops = _stop_words(spark, data_dir)
    pipelines = {
        "tfidf": M.tfidf_logistic_pipeline(),
        "tfidf_stop": M.tfidf_logistic_pipeline(stop_words=stops),
        "word_vectors": M.word2vec_logistic_pipeline(stops, partitions=spark.sparkContext.defaultParallelism),
        "naive_bayes": M.naive_bayes_pipeline(stops),
    }
    fitted = {name: pipeline.fit(train) for name, pipeline in pipelines.items()}
    results = {name: model.transform(held).agg(F.count("*"), M.accuracy(held, "positive")).first() for name, model in fitted.items()}
    best = max(results, key=lambda name: results[name][1] or 0.0)
    fitted[best].save(model_dir or work_dir(spark, "chosen-model"))
    return spark.createDataFrame([(name, n, accuracy, name == best) for name, (n, accuracy) in results.items()],
                                 "model string, n_rows bigint, accuracy double, chosen boolean")


# ---------------------------------------------------------------- streamed scoring


def _score_nullable(model: PipelineModel, df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Score rows with text; rows without text keep a null prediction instead of failing the stream."""
    has = model.transform(df.where(F.col(text).isNotNull())).select(*keep, F.col("prediction"))
    missing = df.where(F.col(text).isNull()).select(*keep, F.lit(None).cast("double").alias("prediction"))
    return has.unionByName(missing)


def social_sentiment_stream(spark: SparkSession, data_dir: str, table: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Score every post on the topic stream with the sentiment model and append it to the post index.

    The model is trained on all eligible training rows before the stream starts.
    The index table is created if missing (created_at a timestamp, content text) and
    never dropped. Without a name, it gets one of its own for the output folder.
    """
    prepare(spark)
    out = out_dir or work_dir(spark, "social-sentiment")
    model = M.tfidf_logistic_pipeline().fit(eligible_training(spark, data_dir))
    table = table or table_name("post_index", out)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id string, created_at timestamp, content string, "
              f"prediction double) USING parquet LOCATION '{out}/index'")
    rec = stream_table(spark, data_dir, "topic_records").where((F.col("topic") == "posts") & F.col("value").isNotNull())
    posts = decode_posts(rec, objects_only=False).select("id", F.col("created_ts").alias("created_at"), "content")
    scored = _score_nullable(model, posts, "content", ["id", "created_at", "content"])
    finish(scored.writeStream.outputMode("append").option("checkpointLocation", f"{out}/_checkpoint")
           .trigger(availableNow=True).toTable(table))
    return spark.read.table(table)


def _tweet_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The word-vector sentiment model that scores tweets."""
    stops = _stop_words(spark, data_dir)
    train = _labelled(spark, data_dir).withColumn("positive", F.col("positive").cast("double"))
    return M.word2vec_logistic_pipeline(stops, partitions=spark.sparkContext.defaultParallelism).fit(train)


def tweet_sentiment_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score tweets from the topic stream with a word-vector model; index them with their parsed time."""
    prepare(spark)
    out = out_dir or work_dir(spark, "tweet-sentiment")
    model = _tweet_model(spark, data_dir)
    rec = stream_table(spark, data_dir, "topic_records").where((F.col("topic") == "tweets") & F.col("value").isNotNull())
    tweets = decode_tweets(rec, objects_only=False).select("id_str", "created_at", F.col("text").alias("content"))
    scored = _score_nullable(model, tweets, "content", ["id_str", "created_at", "content"])
    finish(scored.withColumnRenamed("content", "text").writeStream.format("parquet").option("path", f"{out}/index")
           .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    return spark.read.parquet(f"{out}/index").select("id_str", "created_at", "text", "prediction")


TWEET_DOCUMENT = "doc_id string, created_at string, tweet string, prediction double"


def tweet_scored_documents(spark: SparkSession, data_dir: str, writer: DocumentWriter | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Score arriving tweets and hand each to ``writer``, which creates it in its store; return what was created.

    Without a writer, documents go to an index under ``out_dir``. The model is fitted when the
    stream first starts and saved, so a restart scores alike. How many documents were refused,
    because an earlier record has their id, is written under ``report``.
    """
    prepare(spark)
    ship_code(spark)
    out = out_dir or work_dir(spark, "tweet-documents")
    writer = writer or FolderIndex(f"{out}/index", TWEET_DOCUMENT)
    if not path_exists(spark, f"{out}/fitted/_SUCCESS"):
        _tweet_model(spark, data_dir).write().overwrite().save(f"{out}/model")
        spark.range(1).write.mode("overwrite").parquet(f"{out}/fitted")
    rec = stream_table(spark, data_dir, "topic_records").where((F.col("topic") == "tweets") & F.col("value").isNotNull())
    text = lambda c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    tweets = decode_tweets(rec).where(F.col("id_str").isNotNull()).select(
        F.col("id_str").alias("doc_id"), text("created_at").alias("created_at"), F.col("text").alias("content"),
        text("timestamp").alias("timestamp"), "partition", "offset")
    scored = _score_nullable(PipelineModel.load(f"{out}/model"), tweets, "content", tweets.columns).select(
        "doc_id", "created_at", F.col("content").alias("tweet"), "prediction", "timestamp", "partition", "offset")
    for_each_row(scored, writer, f"{out}/_checkpoint")
    spark.createDataFrame([(writer.refused(spark),)], "n_refused bigint").write.mode("overwrite").json(f"{out}/report")
    return writer.documents(spark).withColumn("created_at", F.col("created_at").cast("timestamp"))


# ---------------------------------------------------------------- feature stages on their own


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training content lower-cased and split at each white-space character (MLlib Tokenizer)."""
    from pyspark.ml.feature import Tokenizer
    docs = _training(spark, data_dir).where(F.col("content").isNotNull()).select("id", "content")
    return Tokenizer(inputCol="content", outputCol="tokens").transform(docs).select("id", "tokens")


TOKENIZE_WHITESPACE_SQL = r"""
SELECT id, CASE WHEN regexp_full_match(lower(content), '[ \t\n\x0B\f\r]+') THEN CAST([] AS VARCHAR[])
                ELSE regexp_split_to_array(regexp_replace(lower(content), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens
FROM training_posts WHERE content IS NOT NULL"""


def tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training content lower-cased and split at non-word characters, empty tokens dropped."""
    from pyspark.ml.feature import RegexTokenizer
    docs = _training(spark, data_dir).where(F.col("content").isNotNull()).select("id", "content")
    tok = RegexTokenizer(inputCol="content", outputCol="tokens", pattern="\\W", gaps=True, minTokenLength=1)
    return tok.transform(docs).select("id", "tokens")


TOKENIZE_REGEX_SQL = r"""
SELECT id, list_filter(regexp_split_to_array(lower(content), '[^a-zA-Z0-9_]'), lambda t: t <> '') AS tokens
FROM training_posts WHERE content IS NOT NULL"""


def remove_stop_words(spark: SparkSession, data_dir: str, language: str = "italian") -> DataFrame:
    """Regex tokens of training content without the language's stop words; order and repeats stay."""
    from pyspark.ml.feature import StopWordsRemover
    toks = tokenize_regex(spark, data_dir)
    stops = StopWordsRemover.loadDefaultStopWords(language)
    return StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=stops).transform(toks).select(
        "id", F.col("kept").alias("tokens"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container samples' numeric columns assembled into one feature vector (rows with nulls skipped)."""
    from pyspark.ml.feature import VectorAssembler
    m = _metrics_rows(spark, data_dir)
    cols = ["cpu_pct", "mem_bytes", "net_in_bytes", "net_out_bytes"]
    v = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="skip").transform(m)
    return v.select("container_name", "sampled_at", vector_to_array("features").alias("features"))


ASSEMBLE_FEATURES_SQL = """
SELECT container_name, sampled_at, [cpu_pct, CAST(mem_bytes AS DOUBLE), CAST(net_in_bytes AS DOUBLE), CAST(net_out_bytes AS DOUBLE)] AS features
FROM container_metrics WHERE cpu_pct IS NOT NULL"""


def _metrics_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "container_metrics")


def logistic_regression(spark: SparkSession, data_dir: str, reg: float = 0.01, l1: float = 0.5) -> DataFrame:
    """Elastic-net logistic regression of the positive flag on the other annotation flags.

    Returns the coefficients per flag, the intercept and training accuracy.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    flags = ["subjective", "negative", "ironic", "lpositive", "lnegative", "top"]
    rows = _training(spark, data_dir).where(F.col("positive").isin(0, 1))
    for c in flags:
        rows = rows.where(F.col(c).isNotNull())
    data = VectorAssembler(inputCols=flags, outputCol="features").transform(
        rows.withColumn("label", F.col("positive").cast("double")))
    model = LogisticRegression(maxIter=100, regParam=reg, elasticNetParam=l1).fit(data)
    acc = model.transform(data).agg(M.accuracy(data, "label")).first()[0]
    names = flags + ["intercept", "train_accuracy"]
    values = [float(x) for x in model.coefficients] + [float(model.intercept), float(acc)]
    return spark.createDataFrame(list(zip(names, values)), "name string, value double")


def eval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy at 0.5 and area under ROC of the fixed length score, by MLlib's evaluators."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    rows = _labelled(spark, data_dir).select(
        F.col("positive").cast("double").alias("label"),
        (F.length("content") / (F.length("content") + 1000.0)).alias("score"))
    rows = rows.withColumn("prediction", (F.col("score") >= 0.5).cast("double"))
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", metricName="areaUnderROC", numBins=0).evaluate(rows)
    return spark.createDataFrame([(float(acc), float(auc))], "accuracy double, auc double")


EVAL_METRICS_SQL = """
WITH r AS (SELECT CAST(positive AS DOUBLE) AS label, length(content) / (length(content) + 1000.0) AS s FROM training_posts
           WHERE content IS NOT NULL AND positive IN (0, 1)),
per AS (SELECT s, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q FROM r GROUP BY s),
c AS (SELECT p, q, coalesce(sum(q) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM per)
SELECT (SELECT avg(CASE WHEN (s >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) FROM r) AS accuracy,
       (SELECT sum(p * (nb + 0.5 * q)) FROM c) / ((SELECT sum(p) FROM per) * (SELECT sum(q) FROM per)) AS auc"""


def stream_top_words(spark: SparkSession, data_dir: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """The most frequent words of post content on the topic stream (running counts)."""
    from eventide.operators.relational import top_ranked
    from eventide.streaming.changes import running_table
    prepare(spark)
    out = out_dir or work_dir(spark, "top-words")
    posts = decode_posts(stream_table(spark, data_dir, "topic_records"))
    words = posts.select(F.explode(word_tokens("content")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    found = running_table(counts, ["word"], f"{out}/result", f"{out}/_checkpoint")
    return top_ranked(found, k, [F.col("n").desc(), F.col("word")]).select(
        "rank", "word", "n")


STREAM_TOP_WORDS_SQL = """
WITH raw AS (SELECT decode(value) AS v FROM topic_records WHERE topic = 'posts' AND value IS NOT NULL),
o AS (SELECT json_extract_string(v, '$.content') AS content FROM raw WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
w AS (SELECT unnest(regexp_split_to_array(lower(content), '[^a-zA-Z0-9_]+')) AS word FROM o WHERE content IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 20"""


def feed_sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: captured feed lines to post records on a topic, a stream that decodes and scores
    them with the trained sentiment model into the post index, then posts per hour and prediction."""
    from eventide.plans.postindex import feed_capture_extract
    prepare(spark)
    out = work_dir(spark, "feed-sentiment")
    feed_capture_extract(spark, data_dir, out_dir=f"{out}/feed")
    model = M.tfidf_logistic_pipeline().fit(eligible_training(spark, data_dir))
    topic_schema = spark.read.parquet(f"{out}/feed/topic").schema
    rec = spark.readStream.schema(topic_schema).parquet(f"{out}/feed/topic")
    posts = decode_posts(rec, objects_only=True).select("id", F.col("created_ts").alias("created_at"), "content")
    scored = _score_nullable(model, posts, "content", ["id", "created_at", "content"])
    finish(scored.writeStream.format("parquet").option("path", f"{out}/index")
           .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    idx = spark.read.parquet(f"{out}/index").where(F.col("created_at").isNotNull())
    return idx.groupBy(F.date_trunc("hour", "created_at").alias("hour"), "prediction").agg(
        F.count(F.lit(1)).alias("n_posts"))
