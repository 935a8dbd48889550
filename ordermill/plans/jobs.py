"""Jobs that publish tables into a lake folder.

Lake layout under ``lake``::

    quarantine/process_date=<d>/   rejected orders with reasons, header CSV
    staging/process_date=<d>/      the day's valid orders, parquet
    dim_customer/, dim_product/    dimensions (versioned, replaced whole)
    fact_orders/                   the order fact by month (versioned; a merge rewrites the months it touches)
    withdrawn_files/               days whose orders file was withdrawn
    load_log/process_date=<d>/     outcome and counts of each day's load
    models/model_version=<v>/      segmentation models trained here
    events/, sessions/             the deduplicated event log and its browsing sessions
    daily_sales/, product_performance/, customer_360/,
    customer_features/, scoring_input/, predictions/, customer_segments/

Versioned tables are written to a new directory and become current when the
write commits (:mod:`ordermill.sinks.tables`).
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import marts, quality
from ordermill.operators import segments as seg
from ordermill.operators.features import customer_features
from ordermill.plans import day as day_plans
from ordermill.plans import segmentation
from ordermill.plans.common import LoadFailed, at_once, load_time, run_date, tables_of
from ordermill.plans.events import clickstream_sessions
from ordermill.plans.history import first_loadable_day, load_gate_by_day, violations_by_day
from ordermill.plans.segmentation import available_models
from ordermill.schemas import FACT_COLUMNS
from ordermill.sinks.order_fact import FACT_SCHEMA, OrderFact, Version
from ordermill.sinks.tables import (
    QUARANTINE_OPTIONS,
    by_day,
    list_dir,
    overwrite_partition,
    path_exists,
    publish,
    read_current,
    write_rejects,
)
from ordermill.sources.csv_feeds import read_order_file
from ordermill.sources.feeds import ShopTables, as_date
from ordermill.sources.order_files import order_file_of_day
from ordermill.sources.snapshots import latest_snapshot_date

log = logging.getLogger(__name__)

@dataclass
class LoadReport:
    """What a daily load reports: its outcome, the day's counts and a reject preview."""

    process_date: dt.date
    outcome: str
    total_count: int = 0
    valid_count: int = 0
    rejected_count: int = 0
    reject_sample: list = field(default_factory=list)
    loaded_at: dt.datetime | None = None


def _lake(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{name}"


def wait_for_orders(t: ShopTables, day: dt.date, timeout_s: float = 3600, poll_s: float = 60,
                    sleep: Callable[[float], None] = time.sleep, orders_folder: str | None = None) -> bool:
    """Poll until the day's orders file is present, for at most ``timeout_s`` seconds.

    With ``orders_folder`` the landing folder is polled for ``orders_<day>.csv``;
    otherwise the ``order_files`` table is checked for the day's rows.
    """
    deadline = time.monotonic() + timeout_s
    while True:
        if orders_folder is not None:
            if path_exists(t.spark, f"{orders_folder.rstrip('/')}/orders_{day.isoformat()}.csv"):
                return True
        elif not order_file_of_day(t.order_files, day).isEmpty():
            return True
        if time.monotonic() >= deadline:
            return False
        sleep(min(poll_s, max(0.0, deadline - time.monotonic())))


def _write_load_log(spark: SparkSession, lake: str, report: LoadReport) -> None:
    row = [(report.outcome, report.total_count, report.valid_count, report.rejected_count)]
    df = spark.createDataFrame(row, "outcome string, total_count bigint, valid_count bigint, rejected_count bigint")
    overwrite_partition(df.coalesce(1), _lake(lake, f"load_log/process_date={report.process_date}"))


def run_daily_load(spark: SparkSession, tables, lake: str, d=None, wait_s: float = 3600, poll_s: float = 60,
                   loaded_at: dt.datetime | None = None, orders_folder: str | None = None) -> LoadReport:
    """Load one process date into the lake.

    With ``orders_folder`` the day's orders come from ``orders_<d>.csv`` in
    that landing folder (read once it has arrived) instead of the
    ``order_files`` table.

    Fails (``LoadFailed``) without writing when a snapshot is missing or the
    day's file does not arrive in time.  Otherwise always replaces the day's
    quarantine, then fails if no order is valid, and only then replaces both
    dimensions and the day's staging partition.  A rerun replaces, never adds.
    """
    t = tables_of(spark, tables)
    day = run_date(t, d)
    stamp = loaded_at or load_time()
    if latest_snapshot_date(t.customer_snapshots, day) is None or \
            latest_snapshot_date(t.product_snapshots, day) is None:
        raise LoadFailed(day, "NO_SNAPSHOT")
    if not wait_for_orders(t, day, wait_s, poll_s, orders_folder=orders_folder):
        raise LoadFailed(day, "NO_ORDERS_FILE")
    if orders_folder is not None:
        t = t.with_table("order_files", read_order_file(spark, orders_folder, day))

    tagged = day_plans.order_violations(spark, t, day, stamp).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The pass that writes the rejects counts all rows as well.
        counts = Observation()
        write_rejects(quality.rejected_rows(tagged.observe(counts, *quality.row_counts())), _lake(lake, "quarantine"), day)
        sample = [r.asDict() for r in quality.reject_sample(quality.rejected_rows(tagged)).collect()]
        report = LoadReport(day, "OK", **counts.get, reject_sample=sample, loaded_at=stamp)
        if report.valid_count == 0:
            # An earlier load of the day no longer counts, so that no refresh runs on it.
            report.outcome = "NO_VALID_ORDERS"
            _write_load_log(spark, lake, report)
            raise LoadFailed(day, report.outcome)
        publish(day_plans.dim_customer(spark, t, day), _lake(lake, "dim_customer"))
        publish(day_plans.dim_product(spark, t, day), _lake(lake, "dim_product"))
        overwrite_partition(quality.valid_rows(tagged).select(*FACT_COLUMNS),
                            _lake(lake, f"staging/process_date={day}"))
        _write_load_log(spark, lake, report)
    finally:
        tagged.unpersist()
    log.info("load %s: total %d, valid %d, rejected %d; sample %s", day, report.total_count,
             report.valid_count, report.rejected_count, report.reject_sample)
    return report


def read_staging(spark: SparkSession, lake: str, d) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(_lake(lake, f"staging/process_date={d}"))


def order_fact(spark: SparkSession, lake: str) -> OrderFact:
    return OrderFact(spark, _lake(lake, "fact_orders"))


def read_fact(spark: SparkSession, lake: str) -> DataFrame:
    """The current order fact; empty when none has been published yet."""
    return order_fact(spark, lake).read()


def merge_into_fact(spark: SparkSession, lake: str, source: DataFrame, day: dt.date, rows: int | None = None) -> Version:
    """Upsert a day's rows into the fact on (order_id, customer_id); only the months they touch are rewritten.

    ``rows`` tells how many there are at most, where that is known.  Fails when the source holds a key pair twice.  Readers switch to the
    merged fact when its manifest commits.
    """
    return order_fact(spark, lake).merge(source.select(*FACT_COLUMNS, F.lit(day).alias("process_date")), rows=rows)


def withdrawn_days(spark: SparkSession, lake: str) -> list[dt.date]:
    """Days whose orders file was withdrawn; catch-up runs leave them out."""
    names = list_dir(spark, _lake(lake, "withdrawn_files"))
    return sorted(dt.date.fromisoformat(name.partition("=")[2]) for name in names if name.startswith("process_date="))


def clear_stale_rejects(tagged: DataFrame, quarantine: str) -> None:
    """Empty the quarantine of processed days that have no rejects any more."""
    spark = tagged.sparkSession
    if not path_exists(spark, quarantine):
        return
    held = set(list_dir(spark, quarantine))
    days = quality.quality_counts(tagged, by=["process_date"]).filter("rejected_count = 0").collect()
    none = quality.rejected_rows(tagged).select(*quality.FACT_WITH_REASON).limit(0)
    for row in days:
        if f"process_date={row['process_date']}" in held:
            write_rejects(none, quarantine, row["process_date"])


def run_backfill(spark: SparkSession, tables, lake: str, e=None, loaded_at: dt.datetime | None = None,
                 since=None) -> DataFrame:
    """Catch-up of every daily file through ``e`` into an empty fact, in one pass.

    With ``since`` only files from that day on are loaded, and merged into the
    fact that earlier runs left: a stopped catch-up resumes at its first
    unfinished day.  Withdrawn files are left out.

    Equivalent to running the daily load and merge for each date in order:
    each day's rejects go to its quarantine partition and its valid rows to
    its staging partition (loadable days only), every day's outcome goes to
    the load log, the dimensions are those of the last loaded day, and the
    fact keeps for each key pair the row of the latest loaded day.  Being a
    single idempotent job, a stopped run is restarted by running it again.
    """
    t = tables_of(spark, tables)
    through = run_date(t, e)
    stamp = loaded_at or load_time()
    first = first_loadable_day(t)
    orders = violations_by_day(t, stamp).filter(F.col("file_date") <= F.lit(through))
    if since is not None:
        orders = orders.filter(F.col("file_date") >= F.lit(as_date(since)))
    withdrawn = withdrawn_days(spark, lake)
    if withdrawn:
        orders = orders.filter(~F.col("file_date").isin(withdrawn))
    orders = orders.withColumn("process_date", F.col("file_date")).persist(StorageLevel.MEMORY_AND_DISK)
    tagged = orders.filter(F.lit(False) if first is None else F.col("file_date") >= F.lit(first))
    staged = quality.valid_rows(tagged)

    def quarantine():
        by_day(quality.rejected_rows(tagged).select(*quality.FACT_WITH_REASON, "process_date")).options(
            **QUARANTINE_OPTIONS).csv(_lake(lake, "quarantine"))
        clear_stale_rejects(tagged, _lake(lake, "quarantine"))

    def log_loads():
        valid = quality.valid_rows(orders).groupBy("process_date").agg(F.count("*").alias("valid_count"))
        gate = load_gate_by_day(spark, t, valid).filter(F.col("process_date") <= F.lit(through))
        if since is not None:
            gate = gate.filter(F.col("process_date") >= F.lit(as_date(since)))
        if withdrawn:
            gate = gate.filter(~F.col("process_date").isin(withdrawn))
        by_day(gate.select("process_date", "outcome", "valid_count")).parquet(_lake(lake, "load_log"))

    try:
        last = staged.agg(F.max("file_date").alias("d")).first()["d"]
        steps = [
            quarantine, log_loads,
            lambda: by_day(staged.select(*FACT_COLUMNS, "process_date")).parquet(_lake(lake, "staging")),
            lambda: order_fact(spark, lake).merge(staged.select(*FACT_COLUMNS, "process_date"), fresh=since is None),
        ]
        if last is not None:
            steps += [lambda: publish(day_plans.dim_customer(spark, t, last), _lake(lake, "dim_customer")),
                      lambda: publish(day_plans.dim_product(spark, t, last), _lake(lake, "dim_product"))]
        at_once(spark, *steps)
    finally:
        orders.unpersist()
    return read_fact(spark, lake)


def publish_marts(spark: SparkSession, lake: str) -> None:
    """Replace the three marts by what the current fact and dimensions give."""
    fact = read_fact(spark, lake)
    customers = read_current(spark, _lake(lake, "dim_customer"))
    products = read_current(spark, _lake(lake, "dim_product"))
    at_once(spark,
            lambda: publish(marts.daily_sales(fact), _lake(lake, "daily_sales")),
            lambda: publish(marts.product_performance(fact, products), _lake(lake, "product_performance")),
            lambda: publish(marts.customer_360(customers, fact), _lake(lake, "customer_360")))


def run_daily_refresh(spark: SparkSession, tables, lake: str, d=None, v=None, as_of=None) -> DataFrame:
    """After a successful load of ``d``: merge, rebuild the marts, score and label.

    Does nothing (returns None) when the load log does not show ``d`` as loaded.
    Publishes the merged fact, daily_sales, product_performance, customer_360,
    customer_features, scoring_input, predictions and customer_segments, each
    replaced in full, and returns the customer segments.
    """
    t = tables_of(spark, tables)
    day = run_date(t, d)
    log_path = _lake(lake, f"load_log/process_date={day}")
    entry = spark.read.parquet(log_path).first() if path_exists(spark, log_path) else None
    if entry is None or entry["outcome"] != "OK":
        return None
    merge_into_fact(spark, lake, read_staging(spark, lake, day), day)
    publish_marts(spark, lake)
    ref = as_of or day + dt.timedelta(days=1)
    features = customer_features(read_current(spark, _lake(lake, "customer_360")), ref)
    model = seg.read_model(available_models(spark, t.segment_models, _lake(lake, "models")), v)
    return publish_segments(spark, lake, features, model)


def publish_segments(spark: SparkSession, lake: str, features: DataFrame, model: seg.SegmentModel) -> DataFrame:
    """Score customers with a saved model; replace features, predictions and segments, and return the segments."""
    publish(features, _lake(lake, "customer_features"))
    # The stored features are read back, as computing them may take the whole order history.
    publish(read_current(spark, _lake(lake, "customer_features")), _lake(lake, "scoring_input"))
    scoring_input = read_current(spark, _lake(lake, "scoring_input"))
    publish(seg.score(scoring_input, model), _lake(lake, "predictions"))
    predictions = read_current(spark, _lake(lake, "predictions"))
    counts = seg.scoring_counts(predictions, model.version).first()
    log.info("scoring with model %s: %d rows scored, %d without prediction", model.version,
             counts["scored_rows"], counts["failed_rows"])
    segments_df = seg.customer_segments(predictions, read_current(spark, _lake(lake, "customer_features")),
                                        model.labels)
    publish(segments_df, _lake(lake, "customer_segments"))
    return read_current(spark, _lake(lake, "customer_segments"))


def run_model_release(spark: SparkSession, tables, lake: str, a=None, b=None) -> DataFrame:
    """Train a model on the customers of day ``a``, save it, and segment those of day ``b`` with the saved copy.

    The model becomes the newest version below ``<lake>/models``, which later
    refreshes score with.  Returns its clusters with their number of customers.
    """
    t = tables_of(spark, tables)
    later = run_date(t, b)
    earlier = as_date(a) if a is not None else later - dt.timedelta(days=1)
    if earlier > later:
        raise ValueError(f"the model of {earlier} cannot segment the customers of {later}")
    path = _lake(lake, "models")
    trained, _ = segmentation.train_and_release(spark, t, path, earlier)
    model = segmentation.load_model(spark, path, trained.version)
    publish_segments(spark, lake, segmentation.customer_features(spark, t, later), model)
    held = {row["prediction"]: row["count"] for row in
            read_current(spark, _lake(lake, "predictions")).groupBy("prediction").count().collect()}
    rows = [(model.version, cluster, model.label_of(cluster), centre, model.means, model.scales, model.names,
             held.get(cluster, 0)) for cluster, centre in zip(model.cluster_ids, model.centres)]
    return spark.createDataFrame(rows, (
        "model_version bigint, cluster_id int, segment_label string, centre array<double>, feature_mean array<double>, "
        "feature_scale array<double>, feature_names array<string>, customers bigint"))


EVENT_SCHEMA = (
    "event_id bigint, event_ts timestamp, customer_id bigint, session_id string, event_type string, "
    "product_id bigint, device string, props string, source_file string"
)


def run_event_log_load(spark: SparkSession, tables, lake: str) -> DataFrame:
    """Publish the deduplicated event log; an empty or missing log gives an empty table."""
    from pyspark.errors import AnalysisException

    from ordermill.operators.events import dedup_events

    t = tables_of(spark, tables)
    try:
        events = t.event_log
        events.schema
    except AnalysisException:
        events = spark.createDataFrame([], EVENT_SCHEMA)
    publish(dedup_events(events), _lake(lake, "events"))
    return read_current(spark, _lake(lake, "events"), EVENT_SCHEMA)


def run_clickstream_sessions(spark: SparkSession, tables, lake: str) -> DataFrame:
    """Publish one row per browsing session of the event log, replacing the sessions table."""
    publish(clickstream_sessions(spark, tables), _lake(lake, "sessions"))
    return read_current(spark, _lake(lake, "sessions"))
