"""Run one job from the command line and write its result.

    spark-submit --py-files tripflow.zip tripflow/cli.py daily_areas \\
        --data-dir s3a://bucket/tables --output s3a://bucket/out/daily_areas

``--param name=value`` passes job parameters (values are read as JSON when
they parse, else as text).  Jobs that score take ``--model`` (a saved model
folder) or ``--store`` with ``--experiment`` (a run store).  Without
``--output`` the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tripflow.plans import events, lake, messages, serving, training, zones

JOBS = {
    "scan_trip_months": lake.scan_trip_months,
    "normalize_legacy_trips": lake.normalize_legacy_trips,
    "normalize_positional_trips": lake.normalize_positional_trips,
    "normalize_zoned_trips": lake.normalize_zoned_trips,
    "union_trip_layouts": lake.union_trip_layouts,
    "cast_trip_values": lake.cast_trip_values,
    "load_trip_lake": lake.load_trip_lake,
    "lake_with_times": lake.lake_with_times,
    "trip_cast_failures": lake.trip_cast_failures,
    "lake_load_audit": lake.lake_load_audit,
    "late_trip_rows": lake.late_trip_rows,
    "lake_month_summary": lake.lake_month_summary,
    "reload_trip_month": lake.reload_trip_month,
    "first_trip_rows": lake.first_trip_rows,
    "zoned_trips": lake.zoned_trips,
    "trip_endpoints": zones.trip_endpoints,
    "endpoint_counts": zones.endpoint_counts,
    "zone_hour_profile": zones.zone_hour_profile,
    "daily_areas": zones.daily_areas,
    "daily_areas_upsert": zones.daily_areas_upsert,
    "trip_durations": training.trip_durations,
    "clock_parts": training.clock_parts,
    "plausible_trips": training.plausible_trips,
    "training_table": training.training_table,
    "bootstrap_sample": training.bootstrap_sample,
    "split_train_test": training.split_train_test,
    "notebook_training_set": training.notebook_training_set,
    "mean_predictor_mae": training.mean_predictor_mae,
    "mean_absolute_error": training.mean_absolute_error,
    "train_duration_model": training.train_duration_model,
    "forest_sweep": training.forest_sweep,
    "fit_duration_model": training.fit_duration_model,
    "actual_vs_predicted": training.actual_vs_predicted,
    "latest_run": serving.latest_run,
    "metric_history": serving.metric_history,
    "run_table": serving.run_table,
    "run_settings_summary": serving.run_settings_summary,
    "validate_requests": serving.validate_requests,
    "request_trips": serving.request_trips,
    "request_rejects": serving.request_rejects,
    "predict_duration": serving.predict_duration,
    "score_requests": serving.score_requests,
    "predict_with_latest": serving.predict_with_latest,
    "serve_duration_requests": serving.serve_duration_requests,
    "message_log": messages.message_log,
    "json_numbers": messages.json_numbers,
    "rolling_sum": messages.rolling_sum,
    "rolling_sum_stream": messages.rolling_sum_stream,
    "dedupe_messages": messages.dedupe_messages,
    "committed_offsets": messages.committed_offsets,
    "decode_trip_messages": messages.decode_trip_messages,
    "trip_message_rejects": messages.trip_message_rejects,
    "trip_messages_to_lake": messages.trip_messages_to_lake,
    "zone_day_activity_stream": messages.zone_day_activity_stream,
    "score_trip_messages_stream": messages.score_trip_messages_stream,
    "sync_trip_lake": lake.sync_trip_lake,
    "land_topics": messages.land_topics,
    "fleet_peak_by_day": training.fleet_peak_by_day,
    "route_durations": training.route_durations,
    "shared_ride_potential": training.shared_ride_potential,
    "forecast_zone_pickups": zones.forecast_zone_pickups,
    "load_csv_exports": lake.load_csv_exports,
    "publish_lake_tables": lake.publish_lake_tables,
    "train_from_csv": training.train_from_csv,
    "promote_best_model": training.promote_best_model,
    "model_decay_by_month": training.model_decay_by_month,
    "trips_at_clock": events.trips_at_clock,
    "rebase_trips": events.rebase_trips,
    "trip_events": events.trip_events,
    "trip_event_stream": events.trip_event_stream,
    "trip_replay_hour": events.trip_replay_hour,
    "publish_trip_events": events.publish_trip_events,
    "current_trip_events": events.current_trip_events,
}

NEEDS_MODEL = {"predict_duration", "score_requests", "score_trip_messages_stream"}
NEEDS_STORE = {"predict_with_latest", "promote_best_model", "serve_duration_requests"}


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def parse_args(argv=None) -> argparse.Namespace:
    """Command-line arguments of one job run."""
    p = argparse.ArgumentParser(description="Run one tripflow job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--data-dir", required=True, help="folder holding the tables as <name>.parquet")
    p.add_argument("--output", help="where to write the result; printed when omitted")
    p.add_argument("--format", default="parquet")
    p.add_argument("--mode", default="errorifexists")
    p.add_argument("--model", help="saved model folder, for scoring jobs")
    p.add_argument("--store", help="run store folder, for jobs that use the newest run")
    p.add_argument("--experiment", default="duration-rf")
    p.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    p.add_argument("--show", type=int, default=20)
    return p.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace):
    """Call the chosen job with its parameters, model or run store; returns its DataFrame."""
    kwargs = {}
    for item in args.param:
        name, _, value = item.partition("=")
        kwargs[name] = _value(value)
    if args.job in NEEDS_MODEL:
        if not args.model:
            raise SystemExit(f"{args.job} needs --model")
        kwargs["model"] = PipelineModel.load(args.model)
    if args.job in NEEDS_STORE:
        if not args.store:
            raise SystemExit(f"{args.job} needs --store")
        kwargs["store"] = args.store
        kwargs["experiment"] = args.experiment
    return JOBS[args.job](spark, args.data_dir, **kwargs)


def main(argv=None) -> None:
    """Run one job from the command line and write or show its result."""
    args = parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tripflow-{args.job}").getOrCreate()
    result = run(spark, args)
    if args.output:
        result.write.format(args.format).mode(args.mode).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
