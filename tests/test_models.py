"""Tests for model quality on held-out data and for scoring new rows with saved models."""

import random

import numpy as np
import pytest

from moodgrid.defaults import DAY, HOUR
from moodgrid.functions.time import since
from moodgrid.models import asset_inference, emotions, price_direction, volume_forecast
from moodgrid.models.store import ModelStore
from moodgrid.queries import models
from moodgrid.queries.features_sql import cells, features
from moodgrid.queries.inputs import TRAINING_END, Inputs
from moodgrid.queries.inputs_sql import (
    CUTOFF,
    FRESH_ROLLUP,
    MATCHES,
    VALID_PRICES,
    bucket,
    expand_template,
    price_as_of_sql,
)
from moodgrid.schemas import EMOTION_SCORES, EMOTIONS
from tests.compare import assert_same_rows, run_sql
from tests.rows import NAN, at, make_post, values

SCORE_COLUMNS = list(EMOTION_SCORES)


def create_data_dir(tmp_path, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    return str(tmp_path / "data")


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Return the store where the query under test saves its model."""
    store = ModelStore(spark, str(tmp_path))
    monkeypatch.setattr(models, "_new_store", lambda _: store)
    return store


@pytest.fixture(scope="module")
def scored(medium_dir):
    in_range = expand_template(
        "isfinite(@) AND @ BETWEEN 0 AND 1", SCORE_COLUMNS, " AND "
    )
    return run_sql(
        f"SELECT * FROM posts WHERE __time >= {CUTOFF} AND {in_range}", medium_dir
    ).to_pandas()


def test_sentiment_imputation_beats_mean_baseline(spark, medium_dir, scored, store):
    result = models.impute_missing_sentiment(spark, medium_dir).toPandas()
    train_mask = scored.sentiment.between(-1, 1) & (scored["__time"] < TRAINING_END)
    assert sorted(result.post_id) == sorted(scored.post_id[~train_mask])
    assert result.predicted_sentiment.between(-1, 1).all()
    rmse = np.sqrt(((result.predicted_sentiment - result.sentiment) ** 2).mean())
    assert rmse <= 0.6 * np.sqrt(
        ((scored.sentiment[train_mask].mean() - result.sentiment) ** 2).mean()
    )
    assert store.report == {
        "n_rows": result.sentiment.count(),
        "rmse": pytest.approx(rmse),
    }


def test_imputes_neutral_sentiment_without_training_data(make, store):
    posts = make.posts(
        make_post(sentiment=NAN, **dict.fromkeys(SCORE_COLUMNS, 0.5)),
        make_post(**dict.fromkeys(SCORE_COLUMNS, NAN)),
    )
    emotions.train_sentiment_model(
        emotions.filter_fully_scored(posts), TRAINING_END, store
    )
    assert values(
        emotions.impute_sentiment(emotions.filter_fully_scored(posts), store)
    ) == [(1, at("00:00"), None, 0.0)]
    assert not store.has_model


def test_retraining_on_empty_input_keeps_existing_model(make, store):
    posts = make.posts(
        *(
            make_post(sentiment=i / 4, **dict.fromkeys(SCORE_COLUMNS, i / 4))
            for i in range(3)
        )
    )
    emotions.train_sentiment_model(posts, TRAINING_END, store)
    model_path = store.location
    emotions.train_sentiment_model(make.posts(), TRAINING_END, store)
    assert store.location == model_path


@pytest.mark.parametrize(
    "query",
    [
        models.emotion_profile_clusters,
        models.predict_price_direction,
        models.forecast_asset_volume,
        models.infer_asset_from_keywords,
        models.keyword_themes,
        models.select_predictive_features,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_produce_no_rows_or_model(spark, make, tmp_path, store, query):
    tables = {
        "posts": make.posts(),
        "prices": make.prices(),
        "channel_rules": make.channel_rules(),
    }
    assert (
        query(
            spark, create_data_dir(tmp_path, asset_rules=make.rules(), **tables)
        ).collect()
        == []
    )
    assert not store.has_model


def test_posts_are_assigned_to_nearest_centroid(spark, medium_dir, scored, store):
    result = models.emotion_profile_clusters(spark, medium_dir).toPandas()
    profiles = store.report["profiles"]
    points = scored[SCORE_COLUMNS].to_numpy()
    centroids = np.array([list(profile["centre"].values()) for profile in profiles])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert sorted(zip(result.post_id, result.cluster_id)) == sorted(
        zip(scored.post_id, distances.argmin(axis=1))
    )
    np.testing.assert_allclose(np.sort(result.distance), np.sort(distances.min(axis=1)))
    assert [profile["n_rows"] for profile in profiles] == list(
        result.cluster_id.value_counts().sort_index()
    )
    assert len(profiles) == 6
    assert (result.distance**2).sum() <= 0.45 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_kmeans_fits_all_posts_with_bounded_partition_size(make, store, monkeypatch):
    partition_sizes = []
    original_fit = emotions.KMeans.fit
    monkeypatch.setattr(emotions, "POSTS_PER_TASK", 50, raising=False)
    monkeypatch.setattr(
        emotions.KMeans,
        "fit",
        lambda self, df: partition_sizes.extend(df.rdd.glom().map(len).collect())
        or original_fit(self, df),
    )
    posts = make.posts(
        *(
            make_post(post_id=i, **dict.fromkeys(SCORE_COLUMNS, i % 6 / 6))
            for i in range(600)
        )
    )
    emotions.train_profiles(posts.coalesce(1), store)
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 75
    assert [profile["n_rows"] for profile in store.report["profiles"]] == [100] * 6


def test_principal_components_match_numpy_svd(spark, medium_dir, scored):
    result = (
        models.emotion_principal_components(spark, medium_dir)
        .toPandas()
        .set_index(["component", "emotion"])
    )
    _, singular_values, singular_vectors = np.linalg.svd(
        scored[SCORE_COLUMNS] - scored[SCORE_COLUMNS].mean(), full_matrices=False
    )
    assert len(result) == 72
    for i, vector in enumerate(singular_vectors[:3]):
        component = result.loc[i + 1].loc[list(EMOTIONS)]
        np.testing.assert_allclose(
            component.loading, vector * np.sign(max(vector, key=abs)), atol=1e-9
        )
        np.testing.assert_allclose(
            component.variance_share,
            singular_values[i] ** 2 / (singular_values**2).sum(),
        )


@pytest.mark.parametrize("copies", [0, 1, 7])
def test_zero_variance_emotions_have_no_principal_components(make, copies):
    assert (
        emotions.principal_components(
            make.posts(*[make_post(**dict.fromkeys(SCORE_COLUMNS, 0.1))] * copies)
        ).count()
        == 0
    )


def test_price_direction_model_beats_random_baseline(spark, medium_dir, store):
    predictions = models.predict_price_direction(spark, medium_dir)
    start_price, end_price = (
        price_as_of_sql("h.token", f"h.__time + INTERVAL {hours} HOUR")
        for hours in (1, 5)
    )
    expected_sql = f"""WITH {MATCHES}, {VALID_PRICES},
        hours AS (SELECT DISTINCT asset, token, {bucket("1 hour")} AS __time FROM matches WHERE sentiment IS NOT NULL)
        SELECT asset, __time, {end_price} > {start_price} AS went_up FROM hours h
        WHERE {end_price} <> {start_price} AND __time >= '{TRAINING_END}'"""
    assert_same_rows(
        predictions.drop("up_probability"), run_sql(expected_sql, medium_dir)
    )
    result = predictions.toPandas()
    positive_scores, negative_scores = (
        result.up_probability[result.went_up == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.6
    assert store.report["roc_area"] == pytest.approx(roc_auc, abs=0.005)


def test_volume_forecast_beats_seasonal_naive_and_zero_baselines(
    spark, medium_dir, store
):
    result = models.forecast_asset_volume(spark, medium_dir).toPandas()
    hourly_counts = run_sql(
        f"WITH {MATCHES} SELECT asset, {bucket('1 hour')}, count(*) FROM matches GROUP BY 1, 2",
        medium_dir,
    )
    volumes = {
        (asset, time): count
        for asset, time, count in zip(*hourly_counts.to_pydict().values())
    }
    assert len(result) == 168 * len(
        {asset for asset, time in volumes if time < TRAINING_END}
    )
    for asset, time, volume, naive_forecast, forecast in result.itertuples(index=False):
        assert (volume, naive_forecast) == (
            volumes.get((asset, time), 0),
            volumes.get((asset, time - DAY), 0),
        )
        assert forecast >= 0
    mse = ((result.forecast_volume - result.volume) ** 2).mean()
    assert mse <= 0.7 * ((result.naive_volume - result.volume) ** 2).mean()
    assert mse <= 0.9 * (result.volume**2).mean()
    assert store.report["rmse"] == pytest.approx(np.sqrt(mse))


def test_features_do_not_leak_future_data(spark, awkward_dir):
    tables = Inputs(spark, awkward_dir)
    cutoff = at("10-31 03:00")

    def collect_features_at_cutoff(matches):
        volume_examples = volume_forecast.forecast_examples(
            matches, TRAINING_END, cutoff + DAY
        )
        direction_examples = price_direction.direction_examples(
            matches, tables.asset_rules, tables.usable_prices
        )
        return [
            values(
                examples.where(since(hour) & ~since(hour + HOUR)), "asset", "features"
            )
            for examples, hour in (
                (volume_examples, cutoff),
                (direction_examples, cutoff - HOUR),
            )
        ]

    full_data_features = collect_features_at_cutoff(tables.matches)
    assert all(full_data_features)
    assert (
        collect_features_at_cutoff(tables.matches.where(~since(cutoff)))
        == full_data_features
    )


def test_assets_are_inferred_from_keywords(spark, make, medium_dir, store):
    predictions = models.infer_asset_from_keywords(spark, medium_dir)
    expected_sql = f"""SELECT post_id, __time, assets[1] AS topic_asset FROM (
        SELECT *, (SELECT list(asset) FROM asset_rules WHERE list_has_any(topic_ids, topics)) AS assets FROM posts)
        WHERE __time >= '{TRAINING_END}' AND list_max(top_keywords) > '' AND coalesce(len(assets), 0) < 2"""
    assert_same_rows(
        predictions.select("post_id", "__time", "topic_asset"),
        run_sql(expected_sql, medium_dir),
    )
    result = predictions.toPandas()
    assert (
        result.confidence.between(0, 1).all() and result.predicted_asset.notna().all()
    )
    accuracy = (result.predicted_asset == result.topic_asset)[
        result.topic_asset.notna()
    ].mean()
    assert accuracy >= 0.6
    assert store.report["accuracy"] == pytest.approx(accuracy)

    new_posts = make.posts(
        make_post(post_id=1, top_keywords=["snorflcoin", None]),
        make_post(post_id=2, top_keywords=["never seen"]),
    )
    inferred_df = asset_inference.infer_assets(
        asset_inference.labelled_posts(new_posts, make.rules()), store
    )
    assert values(inferred_df, "post_id", "predicted_asset") == [
        (1, "snorfl"),
        (2, result.topic_asset.mode()[0]),
    ]


@pytest.mark.parametrize("posts_per_hour", [10, 100])
def test_separates_themes_occurring_in_same_hours(
    spark, make, tmp_path, store, posts_per_hour
):
    """Two vocabularies share one keyword and are mixed 80/20, with the proportions swapped each day."""
    rng = random.Random(1)
    legal_terms = ["court", "judge", "ruling", "appeal", "fine"]
    tech_terms = ["launch", "upgrade", "wallet", "release", "beta"]
    posts = [
        make_post(
            at("00:00") + hour * HOUR,
            top_keywords=[
                *rng.sample(
                    [
                        *(legal_terms if (i % 5 > 0) != hour // 24 % 2 else tech_terms),
                        "news",
                    ],
                    3,
                ),
                "own",
                "",
            ],
        )
        for hour in range(96)
        for i in range(posts_per_hour)
    ]
    data_dir = create_data_dir(
        tmp_path, posts=make.posts(*posts), asset_rules=make.rules(a=(["1"], ["own"]))
    )
    shares = models.keyword_themes(spark, data_dir).toPandas().sort_values("post_date")
    assert sorted(sorted(name.split(", ")) for name in set(shares.theme_keywords)) == [
        sorted(legal_terms),
        sorted(tech_terms),
    ]
    assert shares.mentions.sum() == pytest.approx(3 * len(posts))
    assert list(
        shares.theme_share[shares.theme_keywords.str.contains("court")]
    ) == pytest.approx([0.8, 0.2] * 2, abs=0.01)
    shared_keyword_df = spark.read.parquet(store.location).where("keyword = 'news'")
    assert (
        values(shared_keyword_df, "membership") == pytest.approx([0.5, 0.5], abs=0.1)
        and store.report["converged"]
    )


def test_forward_selection_matches_brute_force_refit(spark, awkward_dir):
    start_price, end_price = (
        price_as_of_sql("s.token", f"s.__time + INTERVAL {minutes} MINUTE")
        for minutes in (15, 75)
    )
    sql = f"""WITH {FRESH_ROLLUP}, {features("fresh")}, {cells()}, {VALID_PRICES},
        returns AS (SELECT asset, __time, {end_price} / {start_price} - 1 AS outcome
            FROM (SELECT DISTINCT asset, __time, token FROM features JOIN asset_rules USING (asset)) s)
        SELECT __time, outcome, list(value ORDER BY column_name) AS inputs,
            list(column_name ORDER BY column_name) AS names
        FROM cells JOIN returns USING (asset, __time) WHERE outcome IS NOT NULL GROUP BY asset, __time, outcome"""
    examples = run_sql(sql, awkward_dir).to_pandas()
    design_matrix = np.column_stack([np.stack(examples.inputs), np.ones(len(examples))])
    target = examples.outcome.to_numpy()
    split_masks = [
        examples["__time"] + 1.25 * HOUR <= TRAINING_END,
        examples["__time"] >= TRAINING_END,
    ]
    # The R factor of a QR decomposition preserves sums of squared errors and has only as many rows as columns.
    r_factors = [
        np.linalg.qr(
            np.column_stack([design_matrix, target - target[split_masks[0]].mean()])[
                mask
            ],
            "r",
        )
        for mask in split_masks
    ]

    def compute_r2(columns):
        weights = np.linalg.lstsq(r_factors[0][:, columns], r_factors[0][:, -1])[0]
        return [
            1
            - ((r[:, columns] @ weights - r[:, -1]) ** 2).sum() / (r[:, -1] ** 2).sum()
            for r in r_factors
        ]

    selected, expected = [183], []
    for step in range(1, 11):
        r2_scores = np.array([compute_r2([*selected, column]) for column in range(183)])
        selected.append(np.argmax(r2_scores[:, 0] >= r2_scores[:, 0].max() - 1e-9))
        expected.append(
            (
                step,
                examples.names[0][selected[-1]],
                *map(pytest.approx, r2_scores[selected[-1]]),
            )
        )
    assert values(models.select_predictive_features(spark, awkward_dir)) == expected
