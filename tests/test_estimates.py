"""Validate approximate aggregates against exact values and models against holdout days."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyflow.plans.events import recurrence, volumes
from tallyflow.plans.events.sql import DATED_EVENTS
from tallyflow.plans.monitoring import clusters
from tallyflow.plans.monitoring.summaries import (
    distinct_devices_approx,
    heavy_warning_keys,
)
from tallyflow.plans.persons.counts import sliding_distinct_names_approx
from tallyflow.plans.persons.summaries import (
    NameBloomFilter,
    name_count_summary,
    stored_name_prefilter,
)
from tallyflow.plans.topics.reports import arrival_delay_quantiles
from tallyflow.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.awkward_rows import array, at, warning
from tests.comparing import (
    assert_heavy_hitters,
    assert_rows_equal,
    create_df,
    collect_rows,
    query_rows,
)

CUTOFF = date(2024, 12, 24)
WEEK = [CUTOFF + timedelta(days=offset) for offset in range(7)]


@pytest.fixture(params=["tables", "large_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_distinct_counts(estimates: list[tuple], groups: dict[tuple, list]) -> None:
    exact_counts = [(*group, len(values)) for group, values in groups.items()]
    assert_rows_equal([row[:-1] for row in estimates], exact_counts)
    for *group, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(groups[tuple(group)])), rel=0.05, abs=2
        )


def test_distinct_devices(spark, any_tables):
    groups = defaultdict(list)
    for arrived_at, keys in brute_force.warning_messages(any_tables):
        for tid, _, did in keys:
            if did is not None:
                groups[tid, brute_force.get_window_start(arrived_at, 3600)].append(did)
                groups[tid, None].append(did)
    assert_distinct_counts(
        collect_rows(distinct_devices_approx(spark, any_tables)), groups
    )


def test_distinct_names_per_sliding_window(spark, any_tables):
    windows = defaultdict(list)
    for arrived_at, name in brute_force.streamed_names(any_tables):
        for seconds in (20, 40, 60):
            window_end = brute_force.get_window_start(arrived_at, 20) + timedelta(
                seconds=seconds
            )
            windows[(window_end,)].append(name)
    assert_distinct_counts(
        collect_rows(sliding_distinct_names_approx(spark, any_tables)), windows
    )


def test_warning_key_heavy_hitters(spark, any_tables):
    exact_counts = Counter(brute_force.iter_warning_keys(any_tables))
    assert_heavy_hitters(
        collect_rows(heavy_warning_keys(spark, any_tables)), exact_counts, one_in=1000
    )


def test_name_sketch_never_undercounts_and_rarely_exceeds_error_bound(
    spark, any_tables
):
    exact_counts = Counter(name for _, name in brute_force.streamed_names(any_tables))
    stored_names = {
        row["name"] for row in brute_force.table_rows(any_tables, "stored_persons")
    }
    rows = collect_rows(name_count_summary(spark, any_tables))
    assert_rows_equal(
        [row[::2] for row in rows],
        [(name, exact_counts.total()) for name in stored_names],
    )
    errors = [estimate - exact_counts[name] for name, estimate, _ in rows]
    assert min(errors) >= 0
    assert (
        sum(error > math.ceil(exact_counts.total() / 10_000) for error in errors)
        <= len(rows) / 100
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, any_tables):
    exact_counts = Counter(name for _, name in brute_force.streamed_names(any_tables))
    stored_names = {
        row["name"] for row in brute_force.table_rows(any_tables, "stored_persons")
    }
    rows = collect_rows(stored_name_prefilter(spark, any_tables))
    assert_rows_equal([row[:2] for row in rows], exact_counts.items())
    assert all(might_contain for name, _, might_contain in rows if name in stored_names)
    false_positive_flags = [
        might_contain for name, _, might_contain in rows if name not in stored_names
    ]
    assert sum(false_positive_flags) <= max(2, 0.005 * len(false_positive_flags))


def test_bloom_filter_uses_under_three_bytes_per_distinct_name(spark, work):
    names_df = spark.range(500_000).select(
        (F.col("id") % 100_000).cast("string").alias("name")
    )
    NameBloomFilter(work).build(names_df)
    assert work.size() < 3 * 100_000


def test_delay_quantiles_are_within_rank_tolerance(spark, any_tables):
    groups = defaultdict(list)
    for row in brute_force.table_rows(any_tables, "topic_records"):
        if row["sent_at"] is not None:
            hour = brute_force.get_window_start(row["arrived_at"], 3600)
            groups[row["topic"], hour].append(
                (row["arrived_at"] - row["sent_at"]).total_seconds()
            )
    rows = collect_rows(arrival_delay_quantiles(spark, any_tables))
    assert_rows_equal([row[:2] for row in rows], groups.keys())
    for topic, hour, n_records, *quantiles, max_delay in rows:
        delays = sorted(groups[topic, hour])
        assert (n_records, max_delay) == (len(delays), delays[-1])
        tolerance = 0.001 * n_records + 1
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= probability * n_records <= max_rank + tolerance
            )


def squared_distances_to_means(
    result_pdf: pd.DataFrame, tables: str
) -> tuple[pd.DataFrame, float]:
    """Validate counts and distances; return squared distances to each centroid and the total sum of squares."""
    keys = pd.DataFrame(
        brute_force.iter_warning_keys(tables), columns=["tid", "mid", "did"]
    ).dropna()
    counts = keys.groupby(["tid", "did", "mid"]).size().unstack(fill_value=0)
    assert sorted(result_pdf.index) == sorted(counts.index)
    counts = counts.loc[result_pdf.index]
    assert result_pdf.n_warnings.tolist() == counts.sum(axis=1).tolist()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_pdf.cluster_no).mean()
    assigned_distances = (
        (profiles.to_numpy() - centroids.loc[result_pdf.cluster_no].to_numpy()) ** 2
    ).sum(axis=1)
    assert result_pdf.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    distances_by_cluster = {
        cluster_no: ((profiles - centroid) ** 2).sum(axis=1)
        for cluster_no, centroid in centroids.iterrows()
    }
    return (
        pd.DataFrame(distances_by_cluster),
        ((profiles - profiles.mean()) ** 2).to_numpy().sum(),
    )


def assert_tight_clusters(spark, tables: str) -> None:
    clusters_df = clusters.device_behaviour_clusters(spark, tables)
    result_pdf = clusters_df.toArrow().to_pandas().set_index(["tid", "did"])
    distances, total_sum_of_squares = squared_distances_to_means(result_pdf, tables)
    assert set(result_pdf.cluster_no) == set(range(6))
    assert (result_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert result_pdf.distance.sum() <= 0.85 * total_sum_of_squares


def test_devices_are_assigned_to_nearest_centroid(spark, any_tables):
    assert_tight_clusters(spark, any_tables)


def test_rare_monitors_separate_clusters_despite_many_common_monitors(spark, tmp_path):
    candidates_df = spark.range(10_000).selectExpr("concat('rare', id) AS mid")
    colliding_mids = [
        mid for (mid,) in candidates_df.where("pmod(hash(mid), 512) = 0").take(6)
    ]
    records = []
    for device_id in range(60):
        monitors = [
            *map(str, range(520)),
            *[colliding_mids[device_id % 6]] * (400 + device_id),
        ]
        payload = array(*(warning(mid=mid, did=str(device_id)) for mid in monitors))
        records.append(("test", 0, device_id, None, payload, None, at(0)))
    records_df = create_df(spark, SCHEMAS["topic_records"], records)
    records_df.write.parquet(str(tmp_path / "topic_records.parquet"))
    assert_tight_clusters(spark, str(tmp_path))


def count_rows_per_key_and_day(tables: str) -> list[tuple]:
    daily_counts_sql = "SELECT tid, mid, did, day, count(*) FROM events WHERE day NOT NULL GROUP BY ALL"
    return query_rows(f"WITH {DATED_EVENTS} {daily_counts_sql}", tables)


def test_forecast_includes_actual_volume_and_baseline(spark, tables):
    daily_volumes = Counter()
    for tid, _, _, day, n_rows in count_rows_per_key_and_day(tables):
        daily_volumes[tid, day] += n_rows
    baseline_days = [CUTOFF - timedelta(days=lag) for lag in range(1, 29)]
    rows = collect_rows(volumes.warning_volume_forecast(spark, tables))
    assert all(0 <= row[-1] < math.inf for row in rows)
    assert_rows_equal(
        [row[:-1] for row in rows],
        [
            (
                tid,
                day,
                daily_volumes[tid, day],
                sum(daily_volumes[tid, past_day] for past_day in baseline_days) / 28,
            )
            for tid in {tid for tid, day in daily_volumes if day < CUTOFF}
            for day in WEEK
        ],
    )


@pytest.mark.parametrize("start", [CUTOFF, date(2024, 11, 26)])
def test_forecast_outperforms_four_week_mean(spark, large_tables, start):
    result_pdf = (
        volumes.warning_volume_forecast(spark, large_tables, start)
        .toArrow()
        .to_pandas()
    )
    errors = (
        result_pdf[["forecast", "baseline"]].sub(result_pdf.actual, axis=0).abs().sum()
    )
    assert errors.forecast <= 0.9 * errors.baseline


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_recurrence_includes_historical_count_and_actual_outcome(spark, tables):
    daily_counts = count_rows_per_key_and_day(tables)
    counts_before_cutoff = Counter()
    for *key, day, n_rows in daily_counts:
        if day < CUTOFF:
            counts_before_cutoff[tuple(key)] += n_rows
    recurring_keys = {tuple(key) for *key, day, _ in daily_counts if day in WEEK}
    rows = collect_rows(recurrence.warning_recurrence_model(spark, tables))
    assert all(0 <= row[-1] <= 1 for row in rows)
    expected = [
        (*key, n_before, key in recurring_keys)
        for key, n_before in counts_before_cutoff.items()
    ]
    assert_rows_equal([row[:-1] for row in rows], expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recurrence_model_auc_and_brier_score_on_holdout_week(spark, data_dir, scale):
    result_pdf = (
        recurrence.warning_recurrence_model(spark, str(data_dir / scale))
        .toArrow()
        .to_pandas()
    )
    baseline_auc = area_under_curve(result_pdf.n_before, result_pdf.recurred)
    assert (
        area_under_curve(result_pdf.probability, result_pdf.recurred)
        >= baseline_auc - 0.015
    )
    assert np.mean(
        (result_pdf.probability - result_pdf.recurred) ** 2
    ) < result_pdf.recurred.var(ddof=0)


def test_predictions_do_not_leak_holdout_data(spark, tables, work):
    events_df = read_table(spark, tables, "stored_events")
    pre_cutoff_df = events_df.where(F.col("create_at") < str(datetime(2024, 12, 24)))

    def compute_forecasts(history_df):
        return collect_rows(
            volumes.forecast(volumes.compute_daily_volumes(history_df), CUTOFF).drop(
                "actual"
            )
        )

    def train_and_score(history_df, model_dir):
        daily_counts_df = recurrence.count_by_key_and_day(history_df)
        recurrence.train_model(daily_counts_df, CUTOFF, model_dir)
        return collect_rows(
            recurrence.score(daily_counts_df, CUTOFF, model_dir).drop("recurred")
        )

    assert_rows_equal(compute_forecasts(events_df), compute_forecasts(pre_cutoff_df))
    assert_rows_equal(
        train_and_score(events_df, work / "all"),
        train_and_score(pre_cutoff_df, work / "past"),
    )
