"""Match prediction models. Each trains on matches before a cutoff date and scores those on or after it.

A trained model is saved as a new version under ``models/`` in the output directory and reloaded
for scoring, so the reported results come from the deployable artifact.
"""

import math
from datetime import date

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.analytics.games import explode_minutes, read_leads, read_lineups
from feedmill.functions.times import timestamp_ntz_literal
from feedmill.operators.keyed import literal_df, stack
from feedmill.sources import folders
from feedmill.sources.folders import Scratch
from feedmill.sources.tables import Store

SCORE_FROM = date(2023, 10, 1)

# L2 regularisation strength. It is fixed, so its effect shrinks as the training set grows.
DRAFT_PENALTY = 10.0
DURATION_PENALTY = 10.0

USUAL_DURATION_SECONDS = 2400
# Gold and experience leads are asinh-scaled, which is roughly logarithmic above this value.
LEAD_SCALE = 1000
# Bin width for scaled leads. Rows in the same bin are aggregated into one weighted training example.
LEAD_STEP = 0.125


def predict_win_from_draft(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Predict radiant's win probability from hero picks alone using logistic regression.

    The training set is augmented by swapping sides, so a hero's games on both sides contribute
    to one strength estimate. Unseen heroes are treated as average.
    """
    store = Store(spark, data_dir, out_dir)
    lineups = read_lineups(spark, data_dir).filter(
        "size(radiant) > 0 and size(dire) > 0"
    )
    train_df, test_df = _train_test_split(
        lineups.join(store.source("pro_matches_fact"), "match_id"), score_from
    )

    def build_tokens(side: str, opponent: str) -> Column:
        return F.concat(
            F.array(F.lit(side)),
            _hero_tokens("with", side),
            _hero_tokens("against", opponent),
        ).alias("tokens")

    mirrored_examples = F.array(
        F.struct(
            build_tokens("radiant", "dire"),
            F.col("radiant_win").cast("double").alias("label"),
        ),
        F.struct(
            build_tokens("dire", "radiant"),
            (~F.col("radiant_win")).cast("double").alias("label"),
        ),
    )
    examples = train_df.filter(F.isnotnull("radiant_win")).select(
        F.inline(mirrored_examples)
    )
    estimator = LogisticRegression(fitIntercept=False, tol=1e-5)
    model = _save_and_reload(
        store,
        "win_from_draft",
        _fit_token_model(examples, estimator, DRAFT_PENALTY, prior_labels=[0.0, 1.0]),
    )
    predictions = model.transform(
        test_df.select("match_id", "radiant_win", build_tokens("radiant", "dire"))
    )
    return predictions.select("match_id", "radiant_win", _win_probability())


def predict_win_in_game(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Predict radiant's win probability at each minute from that minute's gold and experience leads.

    Rows are binned and aggregated into weighted examples before fitting the logistic regression,
    so the data scanned per iteration stays bounded regardless of the number of matches.
    """
    store = Store(spark, data_dir, out_dir)
    train_df, test_df = _train_test_split(
        read_leads(spark, data_dir).join(store.source("pro_matches_fact"), "match_id"),
        score_from,
    )

    binned_leads = [
        (F.round(F.col(name) / LEAD_STEP) * LEAD_STEP).alias(name)
        for name in ("gold", "xp")
    ]
    bin_counts = (
        _leads_per_minute(train_df.filter(F.isnotnull("radiant_win")))
        .groupBy(
            "game_minute",
            *binned_leads,
            F.col("radiant_win").cast("double").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
    )
    prior_rows = [
        {"game_minute": 0, "gold": 0, "xp": 0, "label": label, "weight": 1}
        for label in (0, 1)
    ]
    prior_df = literal_df(
        spark,
        prior_rows,
        "game_minute int, gold double, xp double, label double, weight bigint",
    )
    with Scratch(spark) as scratch:
        examples = scratch.keep(stack([bin_counts, prior_df])).withColumn(
            "features", _lead_features()
        )
        estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
        model = _save_and_reload(store, "win_in_game", estimator.fit(examples))
    predictions = model.transform(
        _leads_per_minute(test_df).withColumn("features", _lead_features())
    )
    return predictions.select(
        "match_id", "game_minute", "radiant_win", _win_probability()
    )


def predict_duration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Predict match duration in seconds from pre-match features: heroes, patch, region and series type.

    The ridge regression is fit on log duration, so a few hours-long outliers do not skew it.
    """
    store = Store(spark, data_dir, out_dir)
    context_tokens = F.array(
        *[
            F.concat_ws(":", F.lit(name), name)
            for name in ("patch", "region", "series_type")
        ]
    )
    tokens = F.concat(
        context_tokens, _hero_tokens("hero", "radiant"), _hero_tokens("hero", "dire")
    )
    matches = read_lineups(spark, data_dir).join(
        store.source("pro_matches_fact"), "match_id"
    )
    train_df, test_df = _train_test_split(
        matches.withColumn("tokens", tokens), score_from
    )

    examples = train_df.filter("duration > 0").select(
        "tokens", F.log("duration").alias("label")
    )
    prior_labels = [math.log(USUAL_DURATION_SECONDS * factor) for factor in (0.8, 1.25)]
    model = _save_and_reload(
        store,
        "duration",
        _fit_token_model(examples, LinearRegression(), DURATION_PENALTY, prior_labels),
    )
    return model.transform(test_df).select(
        "match_id", "duration", F.exp("prediction").alias("predicted_duration")
    )


def _train_test_split(
    matches: DataFrame, score_from: date
) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("start_time") < timestamp_ntz_literal(score_from)
    return matches.filter(is_train), matches.filter(~is_train)


def _hero_tokens(prefix: str, heroes_col: str) -> Column:
    return F.transform(heroes_col, lambda hero: F.concat_ws(":", F.lit(prefix), hero))


def _fit_token_model(
    examples: DataFrame, estimator: Estimator, penalty: float, prior_labels: list[float]
) -> Model:
    """Fit a linear ``estimator`` on ``tokens``. ``prior_labels`` are added as pseudo-observations to act as a prior."""
    spark = examples.sparkSession
    prior_rows = [{"tokens": ["prior"], "label": label} for label in prior_labels]
    with Scratch(spark) as scratch:
        train_df = scratch.keep(
            stack(
                [
                    examples,
                    literal_df(spark, prior_rows, "tokens array<string>, label double"),
                ]
            )
        )
        # Keep the full vocabulary; regularisation keeps the weights of rare tokens small.
        vectorizer = CountVectorizer(
            inputCol="tokens", outputCol="features", vocabSize=2**31 - 1
        )
        estimator = estimator.setStandardization(False).setRegParam(
            penalty / train_df.count()
        )
        return Pipeline(stages=[vectorizer, estimator]).fit(train_df)


def _save_and_reload(store: Store, name: str, model: Model) -> Model:
    """Save ``model`` as the next version of ``name`` and return the reloaded model."""
    model_dir = store.path(f"models/{name}")
    versions = [
        int(child)
        for child in folders.children(store.spark, model_dir)
        if child.isdigit()
    ]
    path = f"{model_dir}/{max(versions, default=0) + 1:06d}"
    model.save(path)
    return type(model).load(path)


def _leads_per_minute(matches: DataFrame) -> DataFrame:
    """Return scaled leads for each minute that has a gold lead. A null experience lead is imputed from the gold lead."""
    scaled_leads = {
        "gold": F.asinh(F.col("gold") / LEAD_SCALE),
        "xp": F.asinh(F.coalesce("xp", "gold") / LEAD_SCALE),
    }
    return explode_minutes(matches, "match_id", "radiant_win").withColumns(scaled_leads)


def _lead_features() -> Column:
    """Build features from each lead, its signed square and time-decayed versions of both, as early leads matter more."""
    time_decay = 1 / (1 + F.col("game_minute") / 10)
    lead_terms = [
        term
        for name in ("gold", "xp")
        for term in (F.col(name), F.col(name) * F.abs(name))
    ]
    return array_to_vector(
        F.array(*lead_terms, *[term * time_decay for term in lead_terms])
    )


def _win_probability() -> Column:
    return vector_to_array(F.col("probability"))[1].alias("win_probability")
