"""Modelling: the feature frame and its season split, train statistics, scoring rules,
evaluation, and the two fitted classifiers with model selection.

Everything learned -- medians, scaling, model weights -- comes from train rows only.
Validation picks the model; test rows are scored once by the chosen model and never
refit on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from pregame.functions import tenth_bin
from pregame.operators.classification import (
    accuracy,
    classification_report,
    confusion_matrix,
    threshold_predict,
)
from pregame.operators.columns import require_columns
from pregame.operators.logistic import Fit, fit_log_odds
from pregame.operators.prep import FeaturePrep, MeanProbability, fill_columns, scaling_frame
from pregame.operators.quantiles import approx_medians, exact_medians
from pregame.operators.ranking import approx_roc_auc, roc_auc, roc_curve
from pregame.plans import tables as T
from pregame.session import stored

# Season split: train on 2010-2021, pick the model on 2022, report on 2023-2024.
TRAIN_SEASONS = tuple(range(2010, 2022))
VALIDATION_SEASONS = (2022,)
TEST_SEASONS = (2023, 2024)
SPLITS = ("train", "validation", "test")

# Weeks 1-2 feed the history of later games but are not modelled.
MIN_MODEL_WEEK = 3

# The 43 pregame features allowed into the models, in frame order. Final scores, the
# outcome and the winner are excluded.
MODEL_FEATURES = (
    "home_pregame_win_pct",
    "away_pregame_win_pct",
    "home_pregame_points_for_pg",
    "away_pregame_points_for_pg",
    "home_pregame_points_against_pg",
    "away_pregame_points_against_pg",
    "home_pregame_point_diff_pg",
    "away_pregame_point_diff_pg",
    "pregame_win_pct_diff",
    "pregame_points_for_pg_diff",
    "pregame_points_against_pg_diff",
    "pregame_point_diff_pg_diff",
    "home_games_played_before",
    "away_games_played_before",
    "home_cum_wins_before",
    "away_cum_wins_before",
    "home_cum_losses_before",
    "away_cum_losses_before",
    "games_played_before_diff",
    "cum_wins_before_diff",
    "cum_losses_before_diff",
    "home_pregame_last3_win_pct",
    "away_pregame_last3_win_pct",
    "home_pregame_last3_point_diff_pg",
    "away_pregame_last3_point_diff_pg",
    "last3_win_pct_diff",
    "last3_point_diff_pg_diff",
    "home_rest",
    "away_rest",
    "sched_rest_diff",
    "home_days_rest_calc",
    "away_days_rest_calc",
    "calc_rest_diff",
    "spread_line",
    "total_line",
    "home_moneyline",
    "away_moneyline",
    "market_home_implied_prob",
    "market_away_implied_prob",
    "market_implied_prob_diff",
    "div_game",
    "temp",
    "wind",
)

LABEL = "target_home_win"

# Model settings: logistic regression with the L2 penalty of strength C = 1 (the fit
# minimises half the squared weight norm plus the summed log loss, intercept free), and
# a random forest of 600 trees, depth 10, at least 3 rows per leaf, 6 features tried
# per split, seed 42.
LOGISTIC_C = 1.0
LOGISTIC_MAX_STEPS = 50
LOGISTIC_TOL = 1e-8
FOREST_TREES = 600
FOREST_DEPTH = 10
FOREST_MIN_LEAF = 3
FOREST_FEATURES_PER_SPLIT = "6"
FOREST_SEED = 42
THRESHOLD = 0.5

CANDIDATE_SCORES = (("market_home_implied_prob", 1), ("home_pregame_win_pct", 2))


# ---------------------------------------------------------------- the frame


def split_of(season: str = "season") -> F.Column:
    s = F.col(season)
    return (
        F.when(s.isin(list(TRAIN_SEASONS)), F.lit("train"))
        .when(s.isin(list(VALIDATION_SEASONS)), F.lit("validation"))
        .when(s.isin(list(TEST_SEASONS)), F.lit("test"))
    )


def model_frame_of(matchups: DataFrame, features: Sequence[str] = MODEL_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Games from week 3 on with the label, the season split, the features as doubles and the columns to ``keep``."""
    require_columns(matchups, ["season", "week", "game_id", LABEL, *features], "matchups")
    return matchups.where(F.col("week") >= MIN_MODEL_WEEK).select(
        "season",
        "week",
        "game_id",
        LABEL,
        split_of().alias("split"),
        *[F.col(c).cast("double").alias(c) for c in features],
        *keep,
    )


def model_frame_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling frame: weeks 3+, label, season split and the 43 pregame features."""
    return model_frame_of(T.build_matchups(spark, folder))


def materialized_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The model frame written once to the checkpoint folder, so that the statistics
    passes and the iterative fits read it instead of re-running the table build."""
    return stored(model_frame_splits(spark, folder), "model-frame")


def split_sizes_of(frame: DataFrame) -> DataFrame:
    return frame.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(LABEL).cast("double")).alias("home_win_rate")
    )


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and home-win rate in each modelling split."""
    return split_sizes_of(model_frame_splits(spark, folder))


def train_label_rate_of(frame: DataFrame) -> DataFrame:
    is_train = F.col("split") == "train"
    return frame.agg(
        F.count_if(is_train).alias("train_rows"),
        F.avg(F.when(is_train, F.col(LABEL).cast("double"))).alias("home_win_rate"),
    )


def train_label_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of home wins in the training split."""
    return train_label_rate_of(model_frame_splits(spark, folder))


def majority_baseline_of(frame: DataFrame) -> DataFrame:
    """Predict the training majority for every test game; one aggregate pass."""
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    stats = frame.agg(
        F.avg(F.when(is_train, F.col(LABEL).cast("double"))).alias("train_home_win_rate"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & (F.col(LABEL) == 1)).alias("test_pos"),
    )
    predicted = (F.col("train_home_win_rate") >= 0.5).cast("int")
    correct = F.when(predicted == 1, F.col("test_pos")).otherwise(F.col("test_rows") - F.col("test_pos"))
    return stats.select(
        "train_home_win_rate",
        predicted.alias("predicted_class"),
        "test_rows",
        F.when(F.col("test_rows") > 0, correct / F.col("test_rows")).alias("test_accuracy"),
    )


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Majority-class baseline's test accuracy."""
    return majority_baseline_of(model_frame_splits(spark, folder))


# ---------------------------------------------------------------- train statistics


def _train(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("split") == "train")


def train_feature_medians_of(frame: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    return exact_medians(_train(frame), features)


def train_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact train median of each feature (features with no train value absent)."""
    return train_feature_medians_of(materialized_frame(spark, folder))


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate train medians (rank error at most 0.01% of each column)."""
    return approx_medians(_train(model_frame_splits(spark, folder)), MODEL_FEATURES, accuracy=10000)


def train_feature_scaling_of(frame: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    train = _train(frame)
    medians = {r["feature"]: r["median"] for r in exact_medians(train, features).collect()}
    kept = [c for c in features if c in medians]
    return scaling_frame(fill_columns(train, medians), kept)


def train_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Train mean and population deviation (1 when 0) of each median-filled feature."""
    return train_feature_scaling_of(materialized_frame(spark, folder))


def feature_null_profile_of(frame: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    counts = frame.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in features]
    )
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("nulls")) for c in features])
    return counts.select("split", "rows", F.inline(cells)).select(
        "feature", "split", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_share")
    )


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per model feature and split, before filling."""
    return feature_null_profile_of(model_frame_splits(spark, folder))


# ---------------------------------------------------------------- the market as a scorer


def calibration_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Home-win rate per tenth of the market's implied probability in each split, to see
    whether the market drifts into the test seasons. A missing probability is a bin of its own."""
    p = F.col("market_home_implied_prob")
    frame = model_frame_splits(spark, folder)
    return frame.groupBy("split", tenth_bin(p).alias("prob_bin")).agg(
        F.count(F.lit(1)).alias("games_n"),
        F.avg(p).alias("mean_implied_prob"),
        F.avg(F.col(LABEL).cast("double")).alias("home_win_rate"),
    )


def market_threshold_predictions_of(frame: DataFrame) -> DataFrame:
    score = F.col("market_home_implied_prob")
    return frame.where(score.isNotNull()).select(
        "game_id",
        "split",
        F.col(LABEL).alias("label"),
        score.alias("score"),
        threshold_predict(score, THRESHOLD).alias("prediction"),
    )


def market_threshold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every modelling row with a market probability, scored and thresholded at 0.5."""
    return market_threshold_predictions_of(model_frame_splits(spark, folder))


def market_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the market-threshold predictions per split."""
    return accuracy(market_threshold_predictions(spark, folder), ["split"])


def market_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the market probability per split."""
    return roc_auc(market_threshold_predictions(spark, folder), ["split"])


def approx_market_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per split within 0.001 of the exact value, from a score histogram."""
    return approx_roc_auc(market_threshold_predictions(spark, folder), ["split"], tolerance=0.001)


def market_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the market predictions per split, zero cells included."""
    return confusion_matrix(market_threshold_predictions(spark, folder), ["split"])


def market_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of the market predictions per split."""
    return classification_report(market_threshold_predictions(spark, folder), ["split"])


def market_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve points of the market probability per split."""
    return roc_curve(market_threshold_predictions(spark, folder), ["split"])


def candidate_scores(frame: DataFrame, candidates: Sequence[tuple[str, int]] = CANDIDATE_SCORES) -> DataFrame:
    """One row per game and candidate score column where that score is non-null."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("candidate"), F.lit(pos).alias("position"), F.col(name).alias("score"))
            for name, pos in candidates
        ]
    )
    return (
        frame.select("split", F.col(LABEL).alias("label"), F.inline(pairs))
        .where(F.col("score").isNotNull())
        .withColumn("prediction", threshold_predict("score", THRESHOLD))
    )


def pick_best(evaluated: DataFrame, key: str, position: str) -> DataFrame:
    """Mark the row with the highest validation AUC (earlier position on a tie).

    ``evaluated`` holds one row per candidate, so the ordering window is over a handful
    of rows.
    """
    w = Window.orderBy(F.desc_nulls_last("validation_auc"), F.asc(position))
    return evaluated.withColumn("selected", F.row_number().over(w) == 1)


def select_scorer_of(frame: DataFrame) -> DataFrame:
    scored = candidate_scores(frame).where(F.col("split").isin("validation", "test"))
    aucs = roc_auc(scored, ["candidate", "position", "split"])
    accs = accuracy(scored.where(F.col("split") == "test"), ["candidate", "position"])
    wide = aucs.groupBy("candidate", "position").agg(
        F.max(F.when(F.col("split") == "validation", F.col("roc_auc"))).alias("validation_auc"),
        F.max(F.when(F.col("split") == "test", F.col("roc_auc"))).alias("test_auc"),
    )
    evaluated = wide.join(accs.select("candidate", "position", F.col("accuracy").alias("test_accuracy")),
                          ["candidate", "position"], "left")
    return pick_best(evaluated, "candidate", "position").select(
        "candidate", "position", "validation_auc", "test_accuracy", "test_auc", "selected"
    )


def select_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Pick the better of the market probability and the home win rate by validation AUC."""
    return select_scorer_of(model_frame_splits(spark, folder))


# ---------------------------------------------------------------- fitted classifiers


# The forest is grown as several smaller forests whose class probabilities are averaged
# (a forest's probability is the mean over its trees, so this is one forest of
# FOREST_TREES trees). MLlib grows all trees of one fit level by level at once; smaller
# fits keep that state within an executor's heap.
FOREST_TREES_PER_FIT = 100
TRAIN_ROWS_PER_PARTITION = 100_000


def fit_forest(train: DataFrame, features: Sequence[str] = MODEL_FEATURES, trees: int = FOREST_TREES) -> PipelineModel:
    """Fit the median fill once, then sub-forests of at most FOREST_TREES_PER_FIT trees
    with seeds FOREST_SEED, FOREST_SEED + 1, ... The pipeline's last stage averages them."""
    prep = FeaturePrep(features, scale=False).fit(train)
    prepared = prep.transform(train).select("features", "label_d").persist(StorageLevel.MEMORY_AND_DISK)
    forests, grown = [], []
    while sum(grown) < trees:
        k = len(grown)
        grown.append(min(FOREST_TREES_PER_FIT, trees - sum(grown)))
        forest = forest_pipeline(features, grown[-1], FOREST_SEED + k).getStages()[1].fit(prepared)
        forests.append(forest.setProbabilityCol(f"prob_{k}").setRawPredictionCol(f"raw_{k}").setPredictionCol(f"class_{k}"))
    prepared.unpersist()
    return PipelineModel([prep, *forests, MeanProbability(grown)])


def fit_logistics(train: DataFrame, sets: Sequence[Sequence[str]]) -> list[PipelineModel]:
    """Median fill, standardise, then L2 logistic regression on each set of features.

    All models are fitted in the same passes over ``train``, which should be stored. A
    pipeline's middle stage holds the weights and adds ``log_odds``.
    """
    whole = FeaturePrep(list(dict.fromkeys(c for features in sets for c in features)), scale=True).fit(train)
    return fit_prepared(train, [Fit(whole.of(features)) for features in sets])


def fit_prepared(train: DataFrame, fits: Sequence[Fit]) -> list[PipelineModel]:
    """Logistic models on features whose preparation is known, in the same passes over ``train``."""
    lines = fit_log_odds(train, "label_d", fits, LOGISTIC_C, LOGISTIC_MAX_STEPS, LOGISTIC_TOL)
    chance = "SELECT *, 1 / (1 + exp(-log_odds)) AS p_home FROM __THIS__"
    return [PipelineModel([fit.prep, line, SQLTransformer(statement=chance)]) for fit, line in zip(fits, lines, strict=True)]


def fit_logistic(train: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """The logistic model on one set of features."""
    return fit_logistics(train, [features])[0]


def forest_pipeline(features: Sequence[str] = MODEL_FEATURES, trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> Pipeline:
    """Median fill (no scaling), then the random forest."""
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="label_d",
        numTrees=trees,
        maxDepth=FOREST_DEPTH,
        minInstancesPerNode=FOREST_MIN_LEAF,
        featureSubsetStrategy=FOREST_FEATURES_PER_SPLIT,
        seed=seed,
        cacheNodeIds=True,
        # Per-task budget for node statistics: every task slot of an executor may hold
        # this much at once, so a small budget keeps many slots within one heap at the
        # cost of a few more passes. It does not change the tree settings.
        maxMemoryInMB=64,
    )
    return Pipeline(stages=[FeaturePrep(features, scale=False), rf])


def with_label(frame: DataFrame) -> DataFrame:
    return frame.withColumn("label_d", F.col(LABEL).cast("double"))


def training_rows(frame: DataFrame) -> DataFrame:
    """The train split, dealt and ordered by the rows alone.

    MLlib draws its samples partition by partition, so a fit must not depend on how many
    cores or files there are.
    """
    train = with_label(_train(frame))
    parts = 8 + train.count() // TRAIN_ROWS_PER_PARTITION
    return train.repartition(parts, "game_id").sortWithinPartitions("game_id")


MODELS = {"logistic_regression": fit_logistic, "random_forest": fit_forest}
_FITTED: dict[tuple, PipelineModel] = {}


def fitted(frame: DataFrame, name: str) -> PipelineModel:
    """Model ``name`` fitted on the train rows of ``frame``, with its preprocessing.

    The session keeps a fit for later queries under a checksum of its train rows, so
    changed data is never served an old one. ``save`` and ``PipelineModel.load`` store it.
    """
    rows = F.xxhash64(*frame.columns)
    state = _train(frame).agg(F.count("*"), F.bit_xor(rows), F.sum(rows.cast("decimal(38,0)"))).first()
    key = (frame.sparkSession.sparkContext.applicationId, name, *state)
    if key not in _FITTED:
        # Sums do not depend on how rows are dealt, so the logistic fit reads the frame as it is stored.
        train = with_label(_train(frame)) if name == "logistic_regression" else training_rows(frame).persist(StorageLevel.MEMORY_AND_DISK)
        _FITTED[key] = MODELS[name](train)
        train.unpersist()
    return _FITTED[key]


def score_rows(model, frame: DataFrame, name: str) -> DataFrame:
    """Positive-class probability and 0.5-threshold prediction (inclusive) per game."""
    out = model.transform(with_label(frame))
    score = F.col("p_home")
    return out.select(
        "game_id",
        F.lit(name).alias("model"),
        "split",
        F.col(LABEL).alias("label"),
        score.alias("score"),
        threshold_predict(score, THRESHOLD).alias("prediction"),
    )


def held_out(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("split").isin("validation", "test"))


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the fitted logistic model on the standardised scale, plus the intercept."""
    prep, lr, _ = fitted(materialized_frame(spark, folder), "logistic_regression").stages
    rows = [(f, float(w)) for f, w in zip(prep.features, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    schema = T_.StructType(
        [T_.StructField("feature", T_.StringType(), False), T_.StructField("coefficient", T_.DoubleType(), False)]
    )
    return spark.createDataFrame(rows, schema)


def held_out_scores(frame: DataFrame, name: str) -> DataFrame:
    """Scores of model ``name``, fitted on the train rows of ``frame``, for the other splits."""
    return score_rows(fitted(frame, name), held_out(frame), name)


def logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic home-win probabilities and predictions for validation and test games."""
    return held_out_scores(materialized_frame(spark, folder), "logistic_regression").drop("model")


def calibrated(scored: DataFrame) -> DataFrame:
    """Scores with ``calibrated_prob``: the rising function of the score that fits the
    validation labels best, by least squares, and straight lines between validation scores.

    Pools of neighbouring scores are formed within ranges first, so that few are left to
    join. Without validation rows the column is null.
    """
    columns = ["game_id", "split", "label", "score"]
    known = scored.where(F.col("split") == "validation").select("score", F.col("label").cast("double"))
    if known.isEmpty():
        return scored.select(*columns, F.lit(None).cast("double").alias("calibrated_prob"))
    rising = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="calibrated_prob").fit(known)
    return rising.transform(scored.select(*columns))


def calibrated_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic scores corrected so that games forecast at 70 % are won about 70 % of the time."""
    return calibrated(stored(logistic_scores(spark, folder), "scores"))


def forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest home-win probabilities and predictions for validation and test games."""
    return held_out_scores(materialized_frame(spark, folder), "random_forest").drop("model")


def both_models_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' scores, written once: every metric reads them again."""
    frame = materialized_frame(spark, folder)
    logistic, forest = (held_out_scores(frame, name) for name in MODELS)
    return stored(logistic.unionByName(forest), "model-scores")


def evaluated(scored: DataFrame) -> DataFrame:
    """Accuracy and AUC per model and split; the model with the best validation AUC is
    selected, the earlier one in MODELS on a tie."""
    metrics = accuracy(scored, ["model", "split"]).join(roc_auc(scored, ["model", "split"]), ["model", "split"])
    per_model = metrics.where(F.col("split") == "validation").select("model", F.col("roc_auc").alias("validation_auc"))
    position = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model"))
    chosen = pick_best(per_model.withColumn("position", position), "model", "position").select("model", "selected")
    return metrics.join(chosen, "model").select("model", "split", "rows", "accuracy", "roc_auc", "selected")


def train_select_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' accuracy and AUC on validation and test, with the selected one marked."""
    return evaluated(both_models_scores(spark, folder))


def selected_test_scores(scored: DataFrame) -> DataFrame:
    """Test scores of the selected model; its name, one row, is read before the plan is made."""
    winner = evaluated(scored).where("selected").select("model").first()
    return scored.where((F.col("split") == "test") & (F.col("model") == (winner["model"] if winner else None)))


def selected_model_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of the selected model on the test seasons."""
    test = selected_test_scores(both_models_scores(spark, folder)).withColumn("_all", F.lit(1))
    return classification_report(test, ["_all"]).drop("_all")


def selected_model_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve points of the selected model's test scores."""
    return roc_curve(selected_test_scores(both_models_scores(spark, folder)), ["model", "split"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FRAME_SQL = f"""{T.MATCHUPS_SQL},
frame AS (
    SELECT season, week, game_id, target_home_win,
        CASE WHEN season BETWEEN 2010 AND 2021 THEN 'train' WHEN season = 2022 THEN 'validation'
             WHEN season IN (2023, 2024) THEN 'test' END AS split,
        {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_FEATURES)}
    FROM matchups WHERE week >= 3
),
market AS (
    SELECT game_id, split, target_home_win AS label, market_home_implied_prob AS score,
           CASE WHEN market_home_implied_prob >= 0.5 THEN 1 ELSE 0 END AS prediction
    FROM frame WHERE market_home_implied_prob IS NOT NULL
)"""

MODEL_FRAME_SPLITS_SQL = f"WITH {_FRAME_SQL}\nSELECT * FROM frame"

SPLIT_SIZES_SQL = f"""WITH {_FRAME_SQL}
SELECT split, count(*) AS rows, avg(CAST(target_home_win AS DOUBLE)) AS home_win_rate FROM frame GROUP BY split"""

TRAIN_LABEL_RATE_SQL = f"""WITH {_FRAME_SQL}
SELECT count(*) AS train_rows, avg(CAST(target_home_win AS DOUBLE)) AS home_win_rate FROM frame WHERE split = 'train'"""

MAJORITY_BASELINE_SQL = f"""WITH {_FRAME_SQL},
rate AS (SELECT avg(CAST(target_home_win AS DOUBLE)) AS r FROM frame WHERE split = 'train')
SELECT r AS train_home_win_rate, CASE WHEN r >= 0.5 THEN 1 ELSE 0 END AS predicted_class,
       (SELECT count(*) FROM frame WHERE split = 'test') AS test_rows,
       (SELECT avg(CASE WHEN target_home_win = (CASE WHEN r >= 0.5 THEN 1 ELSE 0 END) THEN 1.0 ELSE 0.0 END)
        FROM frame WHERE split = 'test') AS test_accuracy
FROM rate"""

TRAIN_FEATURE_MEDIANS_SQL = f"""WITH {_FRAME_SQL},
long AS (
    SELECT feature, value FROM (UNPIVOT (SELECT {", ".join(MODEL_FEATURES)} FROM frame WHERE split = 'train')
        ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE value)
    WHERE value IS NOT NULL
)
SELECT feature, count(*) AS non_null, median(value) AS median FROM long GROUP BY feature"""

FEATURE_NULL_PROFILE_SQL = f"""WITH {_FRAME_SQL},
wide AS (SELECT split, {", ".join(MODEL_FEATURES)} FROM frame),
long AS (
    SELECT split, feature, value FROM wide
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(MODEL_FEATURES)}))
)
SELECT feature, split, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) / count(*) AS null_share
FROM long GROUP BY feature, split"""

MARKET_THRESHOLD_PREDICTIONS_SQL = f"WITH {_FRAME_SQL}\nSELECT * FROM market"

MARKET_ACCURACY_SQL = f"""WITH {_FRAME_SQL}
SELECT split, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM market GROUP BY split"""

MARKET_CONFUSION_MATRIX_SQL = f"""WITH {_FRAME_SQL},
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS c(actual, predicted)),
splits AS (SELECT DISTINCT split FROM market)
SELECT s.split, c.actual, c.predicted,
       (SELECT count(*) FROM market m WHERE m.split = s.split AND m.label = c.actual AND m.prediction = c.predicted) AS n
FROM splits s CROSS JOIN cells c"""

MARKET_ROC_AUC_SQL = f"""WITH {_FRAME_SQL},
pairs AS (
    SELECT split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM market GROUP BY split, score
),
ranked AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY split ORDER BY score
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM pairs
)
SELECT split, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
FROM ranked GROUP BY split"""
