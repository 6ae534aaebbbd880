"""Learning jobs on postings: pay prediction, experience-level filling and title clustering.

Features are hashed token sets (``HashingTF``): each posting becomes one sparse vector built from
prefixed tokens (title words, level, work type, industries, state, company size, description
words), so there is no vocabulary to collect on the driver and the width is fixed whatever the
data size. Models are Spark ML estimators trained on executors (L-BFGS / OWL-QN); predictions
are a distributed ``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import alnum_words, letter_words, state_code
from hirescope.operators.graph import connected_components
from hirescope.operators.similarity import similar_pairs
from hirescope.plans.postings import annual_factor
from hirescope.plans.reports import company_by_name

# Width of the hashed feature vectors. 2^16 buckets keep held-out pay error unchanged against
# 2^18 while each L-BFGS step moves a quarter of the gradient.
FEATURES = 1 << 16
LEVEL_FEATURES = 1 << 16

# Words that mark seniority rather than the role itself; dropped from titles before clustering (so
# "Senior Data Engineer" and "Data Engineer II" share a role). Words that make another role, such as
# assistant, associate, staff, head and chief, are not among them. Entry, mid and level count only
# together ("entry level", not "data entry" or "level designer"), and lead only where it ranks a
# person, not where leads are what the job is about ("lead generation").
SENIORITY = (
    r"\b(?:(?:entry|mid|junior|senior) level|senior|sr|junior|jr|principal|intern|trainee|apprentice|i|ii|iii|iv|v"
    r"|lead(?! (?:generation|generator|gen|qualification|qualifier|nurturing)\b))\b"
)


def _prefixed(prefix: str, values: Column) -> Column:
    present = F.coalesce(values, F.array().cast("array<string>"))
    return F.transform(present, lambda v: F.concat(F.lit(prefix), v))


def _one(prefix: str, value: Column) -> Column:
    return F.array(F.concat(F.lit(prefix), F.coalesce(value.cast("string"), F.lit("?"))))


def annual_pay(current: DataFrame) -> Column:
    """Yearly pay of a current USD posting (max, else median salary, scaled by pay period)."""
    pay = F.coalesce("max_salary", "med_salary") * annual_factor(F.col("pay_period"))
    return F.when(F.col("currency") == "USD", pay)


def pay_features(current: DataFrame, job_industries: DataFrame, companies: DataFrame) -> DataFrame:
    """(job_id, title, tokens, annual_pay, states_pay) with tokens from title words, level, work type,
    industries, state and company size (company matched by exact trimmed name)."""
    inds = job_industries.groupBy("job_id").agg(F.collect_set(F.col("industry_id").cast("string")).alias("inds"))
    sizes = company_by_name(companies)
    base = (
        current.join(inds, "job_id", "left")
        .join(sizes.select("match_name", "company_size"), F.col("company_name") == F.col("match_name"), "left")
    )
    tokens = F.concat(
        _prefixed("t:", letter_words("title", 2)),
        _one("lvl:", F.col("formatted_experience_level")),
        _one("wt:", F.col("work_type")),
        _prefixed("ind:", F.coalesce("inds", F.array().cast("array<string>"))),
        _one("st:", state_code("location")),
        _one("size:", F.col("company_size")),
    )
    states_pay = F.coalesce("min_salary", "med_salary", "max_salary").isNotNull()
    return base.select(
        "job_id", "title", tokens.alias("tokens"), annual_pay(base).alias("annual_pay"), states_pay.alias("states_pay")
    )


def train_pay_model(features: DataFrame):
    """Linear model of log yearly pay on hashed binary tokens, trained on postings that state
    pay. The Huber loss keeps the rare amounts entered a thousand times too high from pulling
    the fit; features are not standardised, so rare words are not magnified."""
    train = features.where(F.col("annual_pay") > 0).withColumn("label", F.log1p("annual_pay"))
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True),
            LinearRegression(
                featuresCol="features",
                labelCol="label",
                loss="huber",
                regParam=0.1,
                standardization=False,
                maxIter=100,
            ),
        ]
    )
    return pipe.fit(train)


def salary_prediction(current: DataFrame, job_industries: DataFrame, companies: DataFrame) -> DataFrame:
    """Predicted yearly pay (USD) of current postings that state none."""
    feats = pay_features(current, job_industries, companies).checkpoint()
    model = train_pay_model(feats)
    todo = feats.where(~F.col("states_pay"))
    return model.transform(todo).select("job_id", "title", F.expm1("prediction").alias("predicted_annual_pay"))


def level_features(current: DataFrame) -> DataFrame:
    """(job_id, formatted_experience_level, tokens) from title and description words."""
    tokens = F.concat(
        _prefixed("t:", letter_words("title", 2)),
        _prefixed("d:", F.array_distinct(letter_words(F.coalesce("description", F.lit("")), 3))),
    )
    return current.select("job_id", "formatted_experience_level", tokens.alias("tokens"))


def train_level_model(features: DataFrame):
    """Multinomial logistic regression of the experience level on hashed binary words.

    Regularised enough that, where the words carry no level signal, predictions fall back to
    the most frequent level instead of fitting noise. Returns the fitted feature-and-model
    pipeline and the level names by label index."""
    train = features.where(F.col("formatted_experience_level").isNotNull())
    indexer = StringIndexer(inputCol="formatted_experience_level", outputCol="label").fit(train)
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=LEVEL_FEATURES, binary=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=0.1, standardization=False, maxIter=50
            ),
        ]
    )
    return pipe.fit(indexer.transform(train)), list(indexer.labels)


def experience_level_classifier(current: DataFrame) -> DataFrame:
    """Every current posting with its experience level, predicted from title and description
    where it is missing (``predicted`` marks those rows)."""
    feats = level_features(current).checkpoint()
    model, labels = train_level_model(feats)
    todo = feats.where(F.col("formatted_experience_level").isNull())
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=labels)
    guessed = to_text.transform(model.transform(todo)).select(
        "job_id", F.col("predicted_level").alias("experience_level"), F.lit(True).alias("predicted")
    )
    known = feats.where(F.col("formatted_experience_level").isNotNull()).select(
        "job_id", F.col("formatted_experience_level").alias("experience_level"), F.lit(False).alias("predicted")
    )
    return known.unionByName(guessed)


# ---------------------------------------------------------------------------------------------
# title clustering


def role_key(title: Column) -> Column:
    """A title reduced to its role: lower-cased letter/digit words without seniority words. A title
    of such words alone, or without any word, is its own role."""
    role = F.regexp_replace(F.array_join(alnum_words(title), " "), "(?U)" + SENIORITY, " ")
    role = F.trim(F.regexp_replace(role, " +", " "))
    return F.coalesce(F.nullif(role, F.lit("")), F.lower(F.trim(title)))


def _char_trigrams(key: Column) -> Column:
    padded = F.concat(F.lit("  "), key, F.lit(" "))
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
            lambda i: F.xxhash64(F.substring(padded, i, 3)),
        )
    )


def title_clustering(postings: DataFrame, spelling_threshold: float = 0.8) -> DataFrame:
    """Cluster distinct trimmed titles into roles.

    A title's role key drops case, punctuation and seniority words; keys whose character
    trigram sets have Jaccard similarity at least ``spelling_threshold`` (found by MinHash LSH,
    verified exactly) are merged as spellings of one role by connected components. Each
    cluster is named by its most posted title. Returns (title, role_key, cluster_id,
    canonical_title, postings).
    """
    titles = postings.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("postings"))
    keyed = titles.withColumn("role_key", role_key(F.col("title")))
    keys = keyed.groupBy("role_key").agg(F.sum("postings").alias("n")).withColumn(
        "key_id", F.xxhash64("role_key")
    ).checkpoint()
    grams = keys.select("key_id", _char_trigrams(F.col("role_key")).alias("grams"))
    pairs = similar_pairs(grams, "key_id", "grams", spelling_threshold)
    links = pairs.select(F.col("a").alias("node"), F.col("a").alias("via")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("a").alias("via"))
    )
    comps = connected_components(keys.select(F.col("key_id").alias("node")), links)
    clustered = keyed.join(keys.select("role_key", "key_id"), "role_key").join(
        comps.withColumnRenamed("node", "key_id"), "key_id"
    )
    names = clustered.groupBy("component").agg(
        F.max_by("title", F.struct("postings", F.col("title"))).alias("canonical_title")
    )
    return clustered.join(names, "component").select(
        "title", "role_key", F.col("component").alias("cluster_id"), "canonical_title", "postings"
    )
