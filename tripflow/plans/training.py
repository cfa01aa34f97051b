"""Duration-model jobs: timed trips, training table, sampling, training runs and baselines."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions import casts, clock
from tripflow.operators import demand
from tripflow.operators import features as feat
from tripflow.operators import model as M
from tripflow.operators import runs as R
from tripflow.operators import sampling
from tripflow.plans.lake import first_trip_rows, read_lake
from tripflow.session import work_dir
from tripflow.sources import raw_trips
from tripflow.sources.tables import read_named
from tripflow.sources.typed_csv import read_typed_csv

NOTEBOOK_FILE = "yellow_2018-01.csv"
SWEEP_SETTINGS = ((10, 10), (50, 15), (100, 20))


def _zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "raw_trips_zoned")


def timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layout C raw row typed with UTC timestamps."""
    return feat.timed_trips(_zoned(spark, data_dir))


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layout C trip with its wrapped duration and true elapsed seconds."""
    return feat.with_durations(timed_trips(spark, data_dir))


def clock_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layout C trip with the UTC hour, minute and second of pickup and drop-off."""
    return feat.with_clock_parts(timed_trips(spark, data_dir))


def plausible_trips(spark: SparkSession, data_dir: str, low: int = 60, high: int = 3600) -> DataFrame:
    """Trips whose wrapped duration lies strictly between ``low`` and ``high`` seconds."""
    return feat.plausible_trips(trip_durations(spark, data_dir), low, high)


def training_table(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """The duration model's training rows: six features and the label.

    From the raw exports by default (every layout C row, distance read from
    text as a 64-bit number); from a timed lake written by ``lake_with_times``
    when ``lake_path`` is given (covered files only, the lake's 32-bit distance).
    """
    if lake_path:
        return feat.training_rows_from_lake(read_lake(spark, lake_path, timed=True))
    return feat.training_rows(_zoned(spark, data_dir))


def fleet_peak_by_day(spark: SparkSession, data_dir: str, low: int = 60, high: int = 3600) -> DataFrame:
    """Each day's largest number of trips under way at once, of trips that truly took ``low`` to ``high`` seconds."""
    return demand.fleet_peaks(trip_durations(spark, data_dir).filter((F.col("elapsed_seconds") > low) & (F.col("elapsed_seconds") < high)))


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the durations between each two zones, by hour of day and over all hours."""
    return demand.route_durations(training_table(spark, data_dir))


def shared_ride_potential(spark: SparkSession, data_dir: str, wait: int = 600) -> DataFrame:
    """How many trips of each route could have been shared by two parties that set out within ``wait`` seconds."""
    return demand.shared_rides(trip_durations(spark, data_dir), wait)


def bootstrap_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """A seeded with-replacement sample of the training rows (Poisson copies)."""
    return sampling.bootstrap_sample(training_table(spark, data_dir), fraction, seed)


def split_train_test(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 0) -> DataFrame:
    """The training rows, each marked ``train`` or ``test`` by a seeded draw."""
    return sampling.split_train_test(training_table(spark, data_dir), test, seed)


def notebook_training_set(spark: SparkSession, data_dir: str, source_file: str = NOTEBOOK_FILE,
                          n: int = 1_000_000, seed: int = 0) -> DataFrame:
    """First ``n`` rows of one export, plausible trips, a 10% bootstrap, then a 70/30 split."""
    capped = first_trip_rows(spark, data_dir, source_file, n)
    rows = feat.training_rows(capped)
    return sampling.split_train_test(sampling.bootstrap_sample(rows, 0.1, seed), 0.3, seed)


def mean_predictor_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error of predicting every duration by the mean duration."""
    return M.mean_predictor_mae(training_table(spark, data_dir))


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the training label against a fixed stand-in predictor (120 + 150 x distance)."""
    rows = training_table(spark, data_dir).withColumn(
        "prediction", F.lit(120.0) + F.lit(150.0) * F.col("trip_distance")
    )
    return M.mean_absolute_error(rows, schemas.LABEL, "prediction")


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint root and read it back (cuts lineage)."""
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def train_and_record(spark: SparkSession, split: DataFrame, store: str, experiment: str,
                     n_estimators: int, max_depth: int, seed: int = 0, max_bins: int = M.DEFAULT_MAX_BINS,
                     bin_seconds: int = 60) -> dict:
    """Fit on the train side, score the test side, save the model, then record the run.

    ``split`` must be materialized (see ``materialize``) so the fit and the
    evaluation see the same rows.  Returns the run's summary.
    """
    start = dt.datetime.now(dt.timezone.utc)
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    model = M.fit_duration_model(train, n_estimators, max_depth, seed, max_bins)
    run_id = R.new_run_id()
    path = R.model_dir(store, run_id)
    model.write().save(path)

    train_stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(schemas.LABEL).cast("double")).alias("mean")).first()
    scored = M.predict_duration(model, test).cache()
    label = F.col(schemas.LABEL).cast("double")
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(label - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(label - F.lit(train_stats["mean"]))).alias("baseline"),
    ).first()
    M.actual_vs_predicted(scored, bin_seconds).write.parquet(R.grid_dir(store, run_id))
    scored.unpersist()

    metrics = {} if test_stats["mae"] is None else {"mae": float(test_stats["mae"])}
    R.record_run(spark, store, experiment, run_id, start,
                 {"n_estimators": str(n_estimators), "max_depth": str(max_depth)}, metrics,
                 f"models/{run_id}/model")
    return {
        "run_id": run_id, "experiment": experiment, "n_estimators": n_estimators, "max_depth": max_depth,
        "train_rows": int(train_stats["n"]), "test_rows": int(test_stats["n"]),
        "mae": test_stats["mae"], "baseline_mae": test_stats["baseline"],
    }


TRAIN_RESULT = ("run_id string, experiment string, n_estimators int, max_depth int, "
                "train_rows bigint, test_rows bigint, mae double, baseline_mae double")


def train_duration_model(spark: SparkSession, data_dir: str, store: str | None = None,
                         experiment: str = "duration-rf", n_estimators: int = 50, max_depth: int = 12,
                         test_share: float = 0.3, seed: int = 0, max_bins: int = M.DEFAULT_MAX_BINS) -> DataFrame:
    """Train the duration forest on a seeded 70/30 split and record the run in ``store``."""
    store = store or work_dir(spark, "store")
    split = materialize(spark, sampling.split_train_test(training_table(spark, data_dir), test_share, seed), "split")
    summary = train_and_record(spark, split, store, experiment, n_estimators, max_depth, seed, max_bins)
    return spark.createDataFrame([summary], TRAIN_RESULT)


def train_from_csv(spark: SparkSession, csv_path: str, store: str | None = None, experiment: str = "duration-rf", n_estimators: int = 50,
                   max_depth: int = 12, test_share: float = 0.3, seed: int = 0) -> DataFrame:
    """Train the duration forest from a CSV file of trips with the lake's column names in any order, and record the run."""
    store = store or work_dir(spark, "store")
    trips = read_typed_csv(spark, csv_path)
    pickup = F.col("pickup_datetime")
    rows = feat.features_complete(feat.plausible_trips(trips.select(
        casts.text_to_double(F.col("trip_distance").cast("string")).alias("trip_distance"),
        *[casts.text_to_int(F.col(c).cast("string")).alias(c) for c in schemas.ZONE_COLUMNS],
        clock.utc_hour(pickup).alias("pickup_hour"), clock.utc_minute(pickup).alias("pickup_minute"), clock.utc_second(pickup).alias("pickup_second"),
        clock.wrapped_duration(pickup, F.col("dropoff_datetime")).cast("bigint").alias("duration"))))
    split = materialize(spark, sampling.split_train_test(rows, test_share, seed), "split")
    run = train_and_record(spark, split, store, experiment, n_estimators, max_depth, seed)
    return spark.createDataFrame([{**run, "trips": run["train_rows"] + run["test_rows"]}], TRAIN_RESULT.replace("train_rows", "trips bigint, train_rows"))


def model_decay_by_month(spark: SparkSession, data_dir: str, month: str = "2018-01", n_estimators: int = 50, max_depth: int = 12,
                         seed: int = 0) -> DataFrame:
    """Fit the duration forest on the exports before ``month``, and measure its error on each export from then on.

    ``baseline_mae`` is the error of always predicting the mean duration of the fitted trips.
    """
    exports = raw_trips.select_layout_files(_zoned(spark, data_dir), "C")
    rows = feat.training_rows(exports, keep=("source_file",)).withColumn("file_month", raw_trips.file_month("source_file")).drop("source_file")
    earlier = materialize(spark, rows.filter(F.col("file_month") < month), "earlier-trips")
    model = M.fit_duration_model(earlier, n_estimators, max_depth, seed)
    mean = earlier.select(F.avg("duration")).scalar()
    scored = M.predict_duration(model, rows.filter(F.col("file_month") >= month))
    return scored.groupBy("file_month").agg(
        F.count("*").alias("trips"), F.avg("duration").alias("mean_duration"), F.avg(F.abs(F.col("duration") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("duration") - mean)).alias("baseline_mae"))


PROMOTED = "run_id string, n_estimators int, max_depth int, test_rows bigint, mae double, promoted boolean"


def promote_best_model(spark: SparkSession, data_dir: str, store: str, experiment: str = "duration-rf", month: str = "2018-12") -> DataFrame:
    """Score all saved models of an experiment on one month's trips, and make the best its newest run, which serving uses.

    The month is read once for all models.  The best one has the smallest mean error, then the smallest ``run_id``; it is
    recorded as a new run with its parameters and this error.  Earlier runs and models stay.  Without trips nothing is
    promoted.  A model that an earlier promotion recorded again is scored once, under its first run.
    """
    runs: dict[str, Row] = {}
    known = R.read_runs(spark, store).filter(F.col("experiment") == experiment).orderBy("start_time", "run_id").collect()
    for run in known:
        if run["model_path"]:
            runs.setdefault(R.resolve_model_path(store, run["model_path"]), run)
    export = _zoned(spark, data_dir).filter(F.col("source_file") == raw_trips.file_name(month))
    scored = feat.training_rows(export)
    for i, path in enumerate(runs):
        scored = M.predict_duration(PipelineModel.load(path), scored, f"predicted{i}")
    errors = [F.avg(F.abs(F.col("duration") - F.col(f"predicted{i}"))).alias(f"mae{i}") for i in range(len(runs))]
    found = scored.agg(F.count("*").alias("n"), *errors).first()
    maes = {run["run_id"]: found[f"mae{i}"] for i, run in enumerate(runs.values())}
    best = min(runs.values(), key=lambda run: (maes[run["run_id"]], run["run_id"])) if runs and found["n"] else None
    if best:
        newest = max(run["start_time"] for run in known) + dt.timedelta(microseconds=1)
        now = max(newest.astimezone(dt.timezone.utc), dt.datetime.now(dt.timezone.utc))
        R.record_run(spark, store, experiment, R.new_run_id(), now, best["params"], {"mae": maes[best["run_id"]]}, best["model_path"])
    rows = [(run["run_id"], *[int(v) if (v := (run["params"] or {}).get(p)) else None for p in ("n_estimators", "max_depth")],
             found["n"], maes[run["run_id"]], run is best) for run in runs.values()]
    return spark.createDataFrame(rows, PROMOTED)


def actual_vs_predicted(spark: SparkSession, data_dir: str, store: str | None = None,
                        bin_seconds: int = 60, seed: int = 0) -> DataFrame:
    """Train as ``train_duration_model`` does and return its hold-out grid."""
    store = store or work_dir(spark, "store")
    split = materialize(spark, sampling.split_train_test(training_table(spark, data_dir), 0.3, seed), "split")
    summary = train_and_record(spark, split, store, "duration-rf", 50, 12, seed, bin_seconds=bin_seconds)
    return spark.read.parquet(R.grid_dir(store, summary["run_id"]))


SWEEP_RESULT = "position int, run_id string, n_estimators int, max_depth int, mae double"


def forest_sweep(spark: SparkSession, data_dir: str, source_file: str = NOTEBOOK_FILE,
                 settings=SWEEP_SETTINGS, store: str | None = None, experiment: str = "duration-rf",
                 n: int = 1_000_000, seed: int = 0) -> DataFrame:
    """One recorded forest per (trees, depth) pair, all on the same sampled split."""
    store = store or work_dir(spark, "store")
    split = materialize(spark, notebook_training_set(spark, data_dir, source_file, n, seed), "sweep_split")
    rows = []
    for position, (trees, depth) in enumerate(settings):
        s = train_and_record(spark, split, store, experiment, trees, depth, seed)
        rows.append((position, s["run_id"], trees, depth, s["mae"]))
    return spark.createDataFrame(rows, SWEEP_RESULT)


def fit_duration_model(spark: SparkSession, data_dir: str, n_estimators: int = 50, max_depth: int = 12,
                       seed: int = 0, model_path: str | None = None) -> DataFrame:
    """Fit the forest on the whole training table, save it, and report feature importances."""
    fitted = M.fit_duration_model(training_table(spark, data_dir), n_estimators, max_depth, seed)
    path = model_path or f"{work_dir(spark, 'model')}/model"
    fitted.write().save(path)
    forests = M.forests(fitted)
    shares = [(forest.featureImportances, forest.getNumTrees / n_estimators) for forest in forests]
    nodes = sum(forest.totalNumNodes for forest in forests)
    rows = [(name, float(sum(importance[i] * share for importance, share in shares)), n_estimators, nodes, path)
            for i, name in enumerate(schemas.FEATURES)]
    return spark.createDataFrame(
        rows, "feature string, importance double, trees int, total_nodes int, model_path string"
    )


def load_model(path: str) -> PipelineModel:
    """Load a saved duration model."""
    return PipelineModel.load(path)
