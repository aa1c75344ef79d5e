"""Test the models for holdout accuracy and temporal data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from gridorders.analytics.sql import POSITIONED_ORDERS
from gridorders.config import YEAR_END_2025
from gridorders.learning.category import learn_order_category, suggest_categories
from gridorders.learning.forecast import forecast_district_orders
from gridorders.learning.risk import (
    build_equipment_features,
    learn_equipment_risk,
    score_risk,
)
from gridorders.learning.sites import choose_sites, crew_base_sites
from gridorders.learning.topics import UNSPECIFIC_TOPIC, description_topics
from gridorders.learning.turnaround import learn_order_turnaround, predict_turnaround
from gridorders.plans import sql
from gridorders.plans.impact import qualifying_interruptions
from gridorders.plans.orders import current_orders_with_locality
from gridorders.sources.tables import Tables, parquet_folder_sources
from tests.builders import (
    generate_edge_case_tables,
    make_df,
    make_records,
    sources,
    table,
    collect_tuples,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

HOURS = """CASE WHEN concluded_at >= created_at
    THEN (epoch_us(concluded_at) - epoch_us(created_at)) / 3.6e9 END"""


@pytest.fixture
def folder(data_dir):
    return data_dir / "sf0.01"


def make_modified_sources(spark, folder, name, transform):
    """Return the sample sources with `transform` applied to the named table."""
    return {
        **parquet_folder_sources(folder),
        name: transform(Tables(spark, folder)[name]),
    }


def area_under_curve(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (~labels).sum()


def test_category_model_classifies_without_hashtags(spark, folder, tmp_path):
    scored = learn_order_category(spark, folder, output=f"{tmp_path}/model")
    holdout_sql = f"""
        SELECT DISTINCT order_no, description, {sql.CATEGORY} AS category FROM order_notes
        WHERE description IS NOT NULL AND order_no IN (SELECT order_no FROM service_orders
            GROUP BY order_no HAVING min(created_at) >= DATE '2025-10-01')"""
    assert_same_rows(
        scored.drop("predicted_category", "confidence"), run_sql(folder, holdout_sql)
    )
    pdf = scored.toPandas()
    assert (pdf.category == pdf.predicted_category).groupby(
        pdf.category
    ).mean().mean() >= 0.7
    assert pdf.confidence.between(1 / 3, 1).all()

    texts = make_df(
        spark, "description string", [("poda#GML",), ("#VCQSD2 poda",), (None,), ("",)]
    )
    predictions = suggest_categories(PipelineModel.load(f"{tmp_path}/model"), texts)
    gml, vcqsd, missing, empty = collect_tuples(
        predictions, "predicted_category", "confidence"
    )
    assert gml == vcqsd and missing == empty


def test_category_training_excludes_holdout_descriptions(spark):
    texts = ["#GML poda", "luz fraca"] + ["#VCQSD poda"] * 20
    times = [datetime(2025, 9, 30, 23, 59)] * 2 + [datetime(2025, 10, 1)] * 20
    inputs = sources(
        spark,
        service_orders=[
            {"order_no": n, "created_at": time} for n, time in enumerate(times)
        ],
        order_notes=[
            {"order_no": n, "description": text} for n, text in enumerate(texts)
        ],
    )
    assert (
        collect_tuples(learn_order_category(spark, inputs), "predicted_category")
        == [("#GML",)] * 20
    )


def test_turnaround_model_beats_training_median_baseline(spark, folder, tmp_path):
    predictions = learn_order_turnaround(spark, folder, output=f"{tmp_path}/model")
    orders_sql = f"SELECT order_no, {HOURS} AS actual_hours FROM {sql.CURRENT_ORDERS}"
    holdout = run_sql(folder, f"{orders_sql} WHERE created_at >= DATE '2025-10-01'")
    assert_same_rows(predictions.drop("predicted_hours"), holdout)

    training = run_sql(
        folder, f"{orders_sql} WHERE concluded_at < DATE '2025-10-01'"
    ).to_pandas()
    log_pdf = np.log1p(predictions.toPandas().dropna())
    baseline_mae = (
        (log_pdf.actual_hours - np.log1p(training.actual_hours.median())).abs().mean()
    )
    assert (
        log_pdf.actual_hours - log_pdf.predicted_hours
    ).abs().mean() <= 0.7 * baseline_mae

    edge_cases = [
        {"order_no": 1, "subtype": "new"},
        {"order_no": 2, "subtype": None, "created_at": None},
    ]
    new_orders = current_orders_with_locality(
        Tables(spark, sources(spark, service_orders=edge_cases))
    )
    scored = predict_turnaround(PipelineModel.load(f"{tmp_path}/model"), new_orders)
    assert [
        0 <= hours < math.inf for (hours,) in collect_tuples(scored, "predicted_hours")
    ] == [True, True]


def test_turnaround_training_excludes_orders_concluded_on_or_after_cutoff(spark):
    def predict_hours(concluded_at):
        orders = [
            {"order_no": 1, "concluded_at": datetime(2025, 6, 3)},
            {"order_no": 2, "concluded_at": concluded_at},
            {
                "order_no": 3,
                "created_at": datetime(2025, 10, 1),
                "concluded_at": concluded_at,
            },
        ]
        return learn_order_turnaround(
            spark, sources(spark, service_orders=orders)
        ).first()[2]

    assert predict_hours(datetime(2025, 10, 1)) == pytest.approx(
        predict_hours(datetime(2030, 1, 1))
    )


def test_turnaround_model_handles_high_cardinality_districts(spark):
    hours = {district: 10 if district % 2 else 200 for district in range(1500)}
    train_time = datetime(2025, 6, 2)
    holdout_time = datetime(2025, 10, 6)
    orders = [
        (
            10 * district + n,
            district,
            created_at,
            created_at + timedelta(hours=hours[district]),
        )
        for district in hours
        for n, created_at in enumerate(
            [train_time, train_time, train_time, holdout_time]
        )
    ]
    inputs = sources(
        spark,
        service_orders=make_records(
            "order_no locality_id created_at concluded_at", *orders
        ),
        localities=[
            {"locality_id": district, "district_code": f"D{district}"}
            for district in hours
        ],
    )
    pdf = learn_order_turnaround(spark, inputs).toPandas()
    assert (
        len(pdf) == 1500
        and (pdf.predicted_hours / pdf.actual_hours).between(0.9, 1.1).all()
    )


def test_risk_model_auc_matches_or_beats_recent_count_baseline(spark, folder, tmp_path):
    scored = learn_equipment_risk(spark, folder, output=f"{tmp_path}/model")
    expected_sql = f"""
        SELECT equipment_code,
               count(*) FILTER (reference_at::DATE BETWEEN '2025-09-02' AND '2025-11-30')
               AS recent_count,
               bool_or(date_trunc('month', reference_at) = DATE '2025-12-01') AS failed
        FROM {sql.QUALIFYING_INTERRUPTIONS} GROUP BY ALL HAVING min(reference_at) < DATE '2025-12-01'"""
    assert_same_rows(scored.drop("risk"), run_sql(folder, expected_sql))
    pdf = scored.toPandas()
    assert area_under_curve(pdf.risk, pdf.failed) >= area_under_curve(
        pdf.recent_count, pdf.failed
    )
    assert abs(pdf.risk.mean() - pdf.failed.mean()) <= 0.15

    events = qualifying_interruptions(
        table(spark, "interruptions", [{}]), YEAR_END_2025
    )
    features = build_equipment_features(events, date(2026, 1, 1))
    assert (
        0
        < score_risk(PipelineModel.load(f"{tmp_path}/model"), features).first().risk
        < 1
    )

    is_post_cutoff = col("reference_date").rlike("^(2025.12|2026)")
    train_inputs = make_modified_sources(
        spark, folder, "interruptions", lambda df: df.where(~is_post_cutoff)
    )
    train_only_risk = dict(
        collect_tuples(
            learn_equipment_risk(spark, train_inputs), "equipment_code", "risk"
        )
    )
    assert train_only_risk == pytest.approx(dict(zip(pdf.equipment_code, pdf.risk)))


def test_forecast_beats_mean_baseline_without_leakage(spark, data_dir):
    folder = data_dir / "sf0.1"
    forecast = forecast_district_orders(spark, folder)
    expected_sql = f"""
        SELECT district_code, calendar_day,
               count(*) FILTER (created_at::DATE = calendar_day) AS actual_orders,
               count(*) FILTER (created_at::DATE BETWEEN '2025-11-03' AND '2025-11-30') / 28
               AS baseline_orders
        FROM (SELECT *, DATE '2025-12-01' + unnest(range(28))::INT AS calendar_day
              FROM {sql.LOCATED_ORDERS})
        GROUP BY district_code, calendar_day HAVING min(created_at) < DATE '2025-12-01'"""
    assert_same_rows(forecast.drop("forecast_orders"), run_sql(folder, expected_sql))
    pdf = forecast.toPandas()
    forecast_sse, baseline_sse = (
        ((predicted - pdf.actual_orders) ** 2).sum()
        for predicted in (pdf.forecast_orders, pdf.baseline_orders)
    )
    assert forecast_sse < 0.7 * baseline_sse

    def get_current_orders_before_cutoff(orders):
        tables = Tables(
            spark, {**parquet_folder_sources(folder), "service_orders": orders}
        )
        return current_orders_with_locality(tables).where(
            "date(created_at) < DATE '2025-12-01'"
        )

    train_only = forecast_district_orders(
        spark,
        make_modified_sources(
            spark, folder, "service_orders", get_current_orders_before_cutoff
        ),
    )
    assert_same_rows(
        train_only.drop("actual_orders"), forecast.drop("actual_orders").toArrow()
    )


def best_k_means_cost(points, k, starts):
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dist = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_sq_dist / min_sq_dist.sum())]
            )
        for _ in range(15):
            sq_dist = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_dist.argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        costs.append(sq_dist.min(axis=1).sum())
    return min(costs)


def test_site_cost_is_close_to_best_k_means_restart(spark, folder):
    positions = run_sql(folder, f"SELECT easting, northing FROM {POSITIONED_ORDERS}")
    points = positions.to_pandas().to_numpy()
    rows = np.array(sorted(collect_tuples(crew_base_sites(spark, folder))))
    sites = rows[:, 1:3]
    assert list(rows[:, 0]) == list(range(1, 21)) and sites.tolist() == sorted(
        sites.tolist()
    )

    sq_dist = ((points[:, None] - sites) ** 2).sum(axis=2)
    assert list(np.bincount(sq_dist.argmin(axis=1))) == list(rows[:, 3])
    np.testing.assert_allclose(
        np.bincount(sq_dist.argmin(axis=1), sq_dist.min(axis=1)), rows[:, 4]
    )
    assert rows[:, 4].sum() <= 1.1 * best_k_means_cost(points, 20, starts=20)


@pytest.mark.parametrize("positions", [200, 201, 5000])
def test_site_cost_is_close_to_reference_across_input_sizes(spark, positions):
    rng = np.random.default_rng(positions)
    centroids = rng.uniform(1e5, 9e5, (30, 2))[
        (30 * rng.random(positions) ** 3).astype(int)
    ]
    points = centroids + rng.normal(0, 2000, (positions, 2))
    rows = [(*point, 1) for point in points]
    points_df = make_df(spark, "easting double, northing double, orders bigint", rows)
    sites = np.array(choose_sites(points_df.repartition(2), 20))
    sq_dist = ((points[:, None] - sites) ** 2).sum(axis=2)
    assert len(set(sq_dist.argmin(axis=1))) == 20
    assert sq_dist.min(axis=1).sum() <= 1.1 * best_k_means_cost(points, 20, starts=20)


@pytest.mark.parametrize("positions", [1, 3, 21])
def test_site_count_equals_distinct_positions_capped_at_twenty(spark, positions):
    inputs = sources(
        spark,
        service_orders=[{"order_no": n, "unit_id": n % positions} for n in range(50)],
        consumer_units=[{"unit_id": n, "pole_id": n} for n in range(positions)],
        poles=[
            {"pole_id": n, "easting": 2.0**n, "northing": 0.1} for n in range(positions)
        ],
    )
    pdf = crew_base_sites(spark, inputs).toPandas()
    assert len(pdf) == min(positions, 20) and pdf.order_count.sum() == 50
    assert pdf.squared_metres.sum() == pytest.approx(1.5 if positions == 21 else 0)


def test_topics_group_by_problem_not_caller_or_address(spark):
    # Synthetic requests: each problem type has two phrasings with no words in common.
    problems_by_action = {
        "poda feita": ["galhos encostando", "árvore caída"],
        "medidor trocado": ["visor apagado", "consumo errado"],
        "poste aprumado": ["cruzeta podre", "base rachada"],
    }
    callers = ["cliente informa", "vizinha avisa por telefone", "síndico reclama de"]
    rng, notes, true_labels = random.Random(1), [], {}
    for order_no in range(900):
        action = rng.choice(list(problems_by_action))
        is_vague = order_no % 10 == 0
        problem = (
            "verificar rede" if is_vague else rng.choice(problems_by_action[action])
        )
        street, note = rng.choice(["das Flores", "do Sol"]), rng.choice([action, None])
        text = f"{rng.choice(callers)} {problem} na rua {street}"
        notes.append(
            {"order_no": order_no, "description": text, "execution_note": note}
        )
        true_labels[order_no] = None if is_vague else action
    edge_cases = [
        {"order_no": 1, "description": ""},
        {"order_no": 901},
        {"order_no": 902, "description": "#GML"},
    ]

    topics = collect_tuples(
        description_topics(spark, sources(spark, order_notes=notes + edge_cases))
    )
    assert sorted(order_no for order_no, *_ in topics) == sorted(true_labels)
    pairs = {(true_labels[order_no], topic) for order_no, topic, *_ in topics}
    assert len(pairs) == len({topic for _, topic in pairs}) == 4
    assert (None, UNSPECIFIC_TOPIC) in pairs
    phrases = {
        phrase for _, topic, terms, _ in topics if topic for phrase in terms.split("; ")
    }
    assert all(
        any(phrase in note["description"] for note in notes) for phrase in phrases
    )

    fallback_topics = description_topics(
        spark, sources(spark, order_notes=notes), min_foretold=2
    )
    assert (UNSPECIFIC_TOPIC,) not in collect_tuples(fallback_topics, "topic_id")


@pytest.mark.parametrize(
    "note", ["{action} feita", "Equipe informa: {action} feita", None]
)
def test_recovers_eighty_topics_regardless_of_execution_notes(spark, note):
    # Synthetic vocabulary: each problem type has two unique problem words and one action word.
    rng = random.Random(2)
    vocab = [
        ["".join(rng.choices("abcdefghijlmnop", k=8)) for _ in range(3)]
        for _ in range(80)
    ]
    callers = ["cliente informa", "vizinha avisa por telefone", "síndico reclama de"]
    notes = []
    for order_no in range(4000):
        *problem, action = vocab[order_no % 80]
        street = "".join(rng.choices("aeiou", k=3)).title()
        text = f"{rng.choice(callers)} {' '.join(problem)} na rua {street} {order_no}"
        notes.append((order_no, text, note and note.format(action=action)))
    inputs = sources(
        spark, order_notes=make_records("order_no description execution_note", *notes)
    )
    topics = collect_tuples(description_topics(spark, inputs))
    pairs = {(order_no % 80, topic) for order_no, topic, *_ in topics}
    assert len(topics) == 4000 and len(pairs) == 80
    assert {topic for _, topic in pairs} == set(range(1, 81))
    assert all(
        " ".join(vocab[order_no % 80][:2]) in terms for order_no, _, terms, _ in topics
    )


@pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (learn_order_category, "confidence"),
        (learn_order_turnaround, "predicted_hours"),
        (learn_equipment_risk, "risk"),
        (forecast_district_orders, "forecast_orders"),
        (crew_base_sites, "squared_metres"),
        (description_topics, "confidence"),
    ],
)
def test_estimates_are_finite_for_edge_case_rows(spark, tmp_path, job, estimate):
    values = collect_tuples(
        job(spark, write_tables(tmp_path, generate_edge_case_tables(seed=6))), estimate
    )
    assert values and all(0 <= value < math.inf for (value,) in values)
