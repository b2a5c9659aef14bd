"""Validate sketches against exact counts and models against held-out data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanledger.plans.models import forecast, segments, verification
from spanledger.plans.reports import sketches
from spanledger.sources.catalog import Sources
from tests.comparison import run_sql
from tests.rows import utc_time, make_stored_row, values

IS_PRICED = "amount_usd >= 0 AND amount_usd < 1e15"


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def query_stored_values(source_dir, columns, condition):
    result = run_sql(
        source_dir, f"SELECT {columns} FROM bridge_activity WHERE {condition}"
    )
    return [tuple(row.values()) for row in result.to_pylist()]


def test_active_sender_estimates_are_within_five_percent(spark, source_dir):
    senders = defaultdict(list)
    columns = "platform, block_timestamp::DATE AS day, lower(sender)"
    for platform, day, sender in query_stored_values(
        source_dir, columns, "sender IS NOT NULL AND day IS NOT NULL"
    ):
        senders[platform, day].append(sender)
    estimates = values(sketches.approx_active_senders(spark, source_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(group)) for key, group in senders.items()
    )
    for platform, day, _, daily, monthly in estimates:
        window_senders = (
            group
            for key, group in senders.items()
            if key[0] == platform and 0 <= (day - key[1]).days < 30
        )
        assert daily == pytest.approx(len(set(senders[platform, day])), rel=0.05, abs=2)
        assert monthly == pytest.approx(
            len(set().union(*window_senders)), rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    groups = defaultdict(list)
    for usd, chain in sorted(
        query_stored_values(source_dir, "amount_usd, destination_chain", IS_PRICED)
    ):
        groups[chain].append(usd)
        groups[None].append(usd)
    estimates = values(sketches.approx_usd_quantiles(spark, source_dir))
    assert len(estimates) == len(groups)
    for chain, size, min_usd, *quantiles, max_usd in estimates:
        assert (size, min_usd, max_usd) == (
            len(groups[chain]),
            groups[chain][0],
            groups[chain][-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = (
                rank
                for rank, usd in enumerate(groups[chain], start=1)
                if usd == estimate
            )
            assert (
                min(abs(rank - probability * size) for rank in ranks)
                <= 0.005 * size + 1
            )


def test_heavy_hitters_include_frequent_and_exclude_infrequent_senders(
    spark, source_dir
):
    rows = query_stored_values(
        source_dir, "platform, lower(sender)", "sender IS NOT NULL"
    )
    counts = Counter(rows)
    totals = Counter(platform for platform, _ in rows)
    actual = values(sketches.approx_heavy_senders(spark, source_dir))
    assert {row[:2] for row in actual} >= {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    for platform, sender, estimate, total in actual:
        assert total == totals[platform]
        assert counts[platform, sender] >= 0.004 * total
        assert abs(estimate - counts[platform, sender]) <= 0.001 * total


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "'p' AS platform", "if(id % 200 = 0, 'bot', string(id)) AS sender"
    )
    assert values(sketches.find_frequent_senders(df, 0.005)) == [
        ("p", "bot", pytest.approx(2000, abs=400), 400_000)
    ]


def test_segments_are_compact_and_match_nearest_centroid(spark, source_dir):
    features = "lower(sender), ln(count(*)), ln(1 + avg(amount_usd)), ln(count(DISTINCT destination_chain))"
    expected = query_stored_values(
        source_dir, features, f"sender IS NOT NULL AND {IS_PRICED} GROUP BY 1"
    )
    actual = values(segments.sender_segments(spark, source_dir))
    assert [row[:4] for row in actual] == [
        pytest.approx(row) for row in sorted(expected)
    ]
    assert {row[4] for row in actual} <= {0, 1, 2, 3}
    if len(actual) >= 100:
        points, labels = np.array([row[1:4] for row in actual]), np.array(
            [row[4] for row in actual]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        ).mean() >= 0.95


def test_identical_senders_share_one_segment(spark, sources_with):
    warehouse = sources_with(
        bridge_activity=[make_stored_row(name, sender=name) for name in "abc"]
    )
    assert values(segments.sender_segments(spark, warehouse), "segment") == [(0,)] * 3


def test_verification_model_scores_all_tokens_and_beats_base_rate(spark, source_dir):
    scores_pdf = (
        verification.token_verification_model(spark, source_dir).toArrow().to_pandas()
    )
    assert len(scores_pdf) == run_sql(source_dir, "FROM token_contracts").num_rows
    assert scores_pdf.probability.between(0, 1, inclusive="neither").all()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    if len(test_pdf) >= 500:

        def log_loss(probability):
            return -np.log(
                np.where(test_pdf.label.astype(bool), probability, 1 - probability)
            ).mean()

        assert log_loss(test_pdf.probability) <= 0.95 * log_loss(
            scores_pdf[scores_pdf.split == "train"].label.mean()
        )


def test_held_out_labels_and_verification_flags_do_not_leak_into_model(
    spark, sample_dir
):
    read = Sources(spark, sample_dir).read
    is_verified = F.col("is_verified")
    listings_df = read("asset_metadata")
    prices_df = read("prices_hourly")
    transfers_df = read("bridge_activity")

    def predict_probabilities(listings_df, prices_df, transfers_df):
        tokens_df = verification.label_tokens(read("token_contracts"), listings_df)
        scored_df = verification.with_probability(
            verification.with_features(tokens_df, prices_df, transfers_df)
        )
        return values(scored_df, "contract_address", "probability")

    is_held_out = F.substring("token_address", -1, 1).isin(
        *verification.TEST_SPLIT_SUFFIXES
    )
    assert predict_probabilities(
        listings_df, prices_df, transfers_df
    ) == predict_probabilities(
        listings_df.withColumn(
            "is_verified", F.when(is_held_out, ~is_verified).otherwise(is_verified)
        ),
        prices_df.drop("is_verified"),
        transfers_df.drop("token_is_verified"),
    )


def test_forecasts_beat_mean_baseline(spark, source_dir):
    counts = Counter(
        query_stored_values(
            source_dir,
            "destination_chain, block_timestamp::DATE AS day",
            "day IS NOT NULL",
        )
    )
    history = [
        (chain, day) for chain, day in counts.elements() if day < date(2024, 1, 8)
    ]
    history_days = (
        date(2024, 1, 8) - min((day for _, day in history), default=date.min)
    ).days
    horizon = [date(2024, 1, day) for day in range(8, 15)]
    forecasts = values(forecast.chain_transfer_forecast(spark, source_dir))
    chain_counts = sorted(Counter(chain for chain, _ in history).items())
    assert [row[:4] for row in forecasts] == [
        (c, day, counts[c, day], total / history_days)
        for c, total in chain_counts
        for day in horizon
    ]
    assert all(0 <= row[4] < np.inf for row in forecasts)
    if len(history) >= 10_000:
        actual, baseline, predicted = np.array([row[2:] for row in forecasts]).T
        assert np.abs(predicted - actual).mean() < np.abs(baseline - actual).mean()


def test_future_rows_do_not_leak_into_forecast(spark, sample_dir):
    activity_df = Sources(spark, sample_dir).read("bridge_activity")
    with_future, without_future = (
        values(
            forecast.forecast_transfers(input_df, date(2024, 1, 8), 7),
            "destination_chain",
            "day",
            "forecast",
        )
        for input_df in (
            activity_df,
            activity_df.where(F.col("block_timestamp") < utc_time("08")),
        )
    )
    assert with_future == without_future
