"""Tests that validate models against brute-force reference implementations or held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import create_df, ledger_row, make_record, make_reject, make_sale
from tests.comparing import sort_rows, rows
from tillhouse.models import prices, segments
from tillhouse.models.categories import CategoryModel, propose_categories
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.reject_rate import RejectRateModel
from tillhouse.models.unusual_files import unusual_files
from tillhouse.operators.catalog import suggest_matches
from tillhouse.queries import insights
from tillhouse.schemas import CATALOG, LEDGER, RAW_RECORDS, REJECTS, SALES
from tillhouse.sources.dataset import read_table


def test_forecast_matches_numpy_least_squares(spark):
    rng = random.Random(8)
    start_date = date(2025, 1, 1)
    num_days = 45
    daily_revenue = {
        "noisy": [rng.randint(-50, 900) * rng.randint(0, 1) for _ in range(num_days)],
        "": [0] * (num_days - 1) + [7],
        "perfect": [10**7 + 1000 * (day % 7) - 30 * day for day in range(num_days)],
    }
    sales = [
        make_sale(
            "a", str(amount), filial=branch, data_venda=start_date + timedelta(day)
        )
        for branch, amounts in daily_revenue.items()
        for day, amount in enumerate(amounts)
        if amount
    ]
    sales += [
        make_sale("a", filial=branch, data_venda=start_date + timedelta(num_days))
        for branch in ("", "later")
    ]
    actual = rows(
        forecast_revenue(
            create_df(spark, SALES, sales),
            start_date,
            start_date + timedelta(num_days - 1),
        )
    )

    design = np.array([[day, *np.eye(7)[day % 7]] for day in range(num_days + 14)])
    assert [row[:2] for row in actual] == [
        (branch, start_date + timedelta(num_days + day))
        for branch in sorted(daily_revenue)
        for day in range(14)
    ]
    for branch, day, forecast, rmse in actual:
        fitted = design @ np.linalg.lstsq(design[:num_days], daily_revenue[branch])[0]
        assert forecast == pytest.approx(fitted[(day - start_date).days], abs=1e-6)
        assert rmse == pytest.approx(
            np.sqrt(np.mean((fitted[:num_days] - daily_revenue[branch]) ** 2)), abs=1e-6
        )


def test_forecast_matches_reference_on_shared_dataset(spark, data_dir, duck):
    start_date, num_days = date(2025, 1, 1), 151
    daily_revenue = defaultdict(lambda: np.zeros(num_days))
    sales = duck.sql(
        "SELECT filial, data_venda, valor_total::DOUBLE FROM silver_vendas"
    )
    for branch, day, amount in sales.fetchall():
        if 0 <= (day - start_date).days < num_days:
            daily_revenue[branch][(day - start_date).days] += amount
    design = np.array([[day, *np.eye(7)[day % 7]] for day in range(num_days + 14)])
    fits = {
        name: design @ np.linalg.lstsq(design[:num_days], totals)[0]
        for name, totals in daily_revenue.items()
    }

    actual = rows(insights.forecast_branch_revenue(spark, data_dir))
    assert len(actual) == 14 * len(daily_revenue)
    for branch, day, forecast, _ in actual:
        assert forecast == pytest.approx(
            fits[branch][(day - start_date).days], abs=1e-6
        )


def reference_sigma_clip(amounts: list[Decimal]) -> tuple:
    retained, iterations = amounts, 0
    while True:
        mean = Fraction(sum(retained)) / len(retained)
        variance = sum((Fraction(price) - mean) ** 2 for price in retained) / len(
            retained
        )
        inliers = [
            price for price in retained if (Fraction(price) - mean) ** 2 <= 9 * variance
        ]
        if inliers == retained:
            clipped_mean = (sum(retained) / len(retained)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            return (
                len(retained),
                len(amounts) - len(retained),
                iterations,
                min(retained),
                max(retained),
                clipped_mean,
            )
        retained, iterations = inliers, iterations + 1


def test_typical_prices_match_iterative_sigma_clipping(spark):
    rng = random.Random(9)
    cents = {
        "single": [123],
        "on the limit": [100] * 9 + [200],
        "past the limit": [100] * 10 + [200],
        "negative half": [-1, -2],
        "extreme": [999_999_999_999] * 400 + [-999_999_999_999, 999_999_999_998],
        "ladder": [*range(1000, 1040), *(1000 + 4**power for power in range(4, 19))],
        "heavy tails": [int(5000 + 20 / (rng.random() - 0.5)) for _ in range(200)],
    }
    amounts = {
        name: [Decimal(value) / 100 for value in values]
        for name, values in cents.items()
    }
    sales = [
        make_sale("a", str(price), produto=name)
        for name in amounts
        for price in amounts[name]
    ]
    expected = [
        (name, *reference_sigma_clip(values)) for name, values in amounts.items()
    ]
    assert rows(prices.typical_prices(create_df(spark, SALES, sales))) == sort_rows(
        expected
    )


def test_typical_prices_match_reference_on_shared_dataset(spark, data_dir, duck):
    products = duck.sql(
        "SELECT produto, list(valor_unitario) FROM silver_vendas GROUP BY produto"
    )
    expected = [
        (name, *reference_sigma_clip(amounts)) for name, amounts in products.fetchall()
    ]
    assert rows(insights.robust_reference_prices(spark, data_dir)) == sort_rows(
        expected
    )


def assert_fixed_point(
    assignments: list[tuple], origin_categories: list[tuple], num_segments: int
) -> None:
    counts = Counter(origin_categories)
    totals = Counter(origin for origin, _ in origin_categories)
    categories = sorted({category for _, category in origin_categories})
    shares = {
        o: np.array([counts[o, c] / total for c in categories])
        for o, total in totals.items()
    }
    assert {row[0]: row[1] for row in assignments} == totals
    assert {row[2] for row in assignments} == set(range(num_segments))
    centroids = [
        np.mean([shares[row[0]] for row in assignments if row[2] == n], 0)
        for n in range(num_segments)
    ]
    for origin, _, segment, distance in assignments:
        distances = [math.dist(shares[origin], centroid) for centroid in centroids]
        assert distance == pytest.approx(distances[segment], abs=1e-9)
        assert distance <= min(distances) + 1e-9


def test_segments_converge_to_fixed_point(spark, data_dir, duck):
    assignments = rows(insights.segment_branches(spark, data_dir))
    assert_fixed_point(
        assignments,
        duck.sql("SELECT origem, categoria FROM silver_vendas").fetchall(),
        5,
    )
    assert assignments == rows(
        segments.segment_origins(read_table(spark, data_dir, SALES).repartition(3))
    )


def test_segment_count_is_capped_by_distinct_category_mixes(spark):
    origin_categories = [("a", "x"), ("b", "x"), ("b", "x"), ("c", "x"), ("c", "")]
    sales = create_df(
        spark,
        SALES,
        [make_sale("s", origem=origin, categoria=c) for origin, c in origin_categories],
    )
    assert_fixed_point(rows(segments.segment_origins(sales)), origin_categories, 2)
    assert segments.segment_origins(create_df(spark, SALES, [])).isEmpty()


def test_empty_segment_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "_starting_centres", lambda *_: [{"x": 1.0}, {"far": 9.0}, {"x": 1.0}]
    )
    origin_categories = [("a", "x"), ("b", "y"), ("c", "x"), ("c", "y"), ("d", "x")]
    sales = create_df(
        spark,
        SALES,
        [make_sale("s", origem=origin, categoria=c) for origin, c in origin_categories],
    )
    assert_fixed_point(rows(segments.segment_origins(sales)), origin_categories, 3)


def test_reject_rate_model_beats_baseline_on_held_out_files(spark, data_dir):
    large_data_dir = data_dir.removesuffix("sf0.01") + "sf0.1"
    ledger = read_table(spark, large_data_dir, LEDGER)
    baseline_rate = RejectRateModel.fit(
        ledger.where("received_at < '2025-05-01 00:00:00Z'")
    ).overall_rate
    scored = (
        insights.predict_reject_rate(spark, large_data_dir)
        .join(ledger, "file_id")
        .collect()
    )
    assert all(0 <= row.predicted_rate <= 1 for row in scored)
    labelled = [row for row in scored if row.actual_rate is not None]
    model_loss = sum(
        row.linhas_total * (row.actual_rate - row.predicted_rate) ** 2
        for row in labelled
    )
    baseline_loss = sum(
        row.linhas_total * (row.actual_rate - baseline_rate) ** 2 for row in labelled
    )
    assert model_loss < 0.9 * baseline_loss


def test_reject_rate_falls_back_to_overall_rate_for_unseen_origin(spark):
    unseen_files = create_df(spark, LEDGER, [ledger_row("x", origem="new")])
    unlabelled_files = [
        ledger_row("a", linhas_total=0, linhas_rejeitadas=0),
        ledger_row("b", linhas_total=4),
    ]
    for training_files, expected_rate in [
        (unlabelled_files, 0),
        ([ledger_row("c", linhas_total=4, linhas_rejeitadas=1)], 0.25),
    ]:
        model = RejectRateModel.fit(create_df(spark, LEDGER, training_files))
        assert rows(model.predict(unseen_files), "predicted_rate") == [(expected_rate,)]


def test_category_model_accuracy_on_held_out_products(spark, data_dir):
    catalog = read_table(spark, data_dir, CATALOG)
    is_held_out = F.crc32("produto") < 2**30
    predictions = CategoryModel.fit(catalog.where(~is_held_out)).predict(
        catalog.where(is_held_out)
    )
    results = rows(predictions, "produto", "categoria", "predicted_categoria")

    # Some products have an atypical category that cannot be inferred from the name. Estimate the
    # accuracy ceiling from the majority category per first word, including the held-out labels.
    category_counts = defaultdict(Counter)
    for name, category in rows(catalog, "produto", "categoria"):
        category_counts[name.split()[0]][category] += 1
    accuracy_ceiling = np.mean(
        [
            category_counts[name.split()[0]].most_common(1)[0][0] == c
            for name, c, _ in results
        ]
    )
    accuracy = np.mean([label == prediction for _, label, prediction in results])
    assert len(results) > 200 and accuracy > accuracy_ceiling - 0.01 > 0.9


def test_predicted_categories_agree_with_declared_categories(spark, data_dir):
    proposals = insights.infer_product_category(spark, data_dir).dropna().collect()
    assert (
        np.mean(
            [row.declared_categoria == row.predicted_categoria for row in proposals]
        )
        > 0.85
    )


def test_every_unmatched_product_gets_a_catalog_category(spark, catalog):
    raw_products = [
        ("REGADOR X", "Jardim"),
        (" regador x", "Cozinha"),
        ("regador x", "Jardim "),
    ]
    raw_products += [
        ("regador x", "?"),
        ("regador x", "?"),
        ("☃", None),
        (" ", "Jardim"),
        ("Panela\t", "?"),
    ]
    records = [
        make_record("f", n, "a", produto=name, categoria=c)
        for n, (name, c) in enumerate(raw_products)
    ]
    assert rows(
        propose_categories(create_df(spark, RAW_RECORDS, records), catalog)
    ) == [
        ("REGADOR X", 1, "Jardim", "Jardim"),
        ("regador x", 4, "Cozinha", "Jardim"),
        ("☃", 1, None, "Cama, Banho"),
    ]


def test_suggestions_match_brute_force_edit_distance_search(spark):
    rng = random.Random(10)

    def generate_names(count: int) -> set[str]:
        return {
            "".join(rng.choices("abAÉéc😀漢", k=rng.randint(1, 11)))
            for _ in range(count)
        }

    catalog_names = generate_names(40)
    raw_names = generate_names(900) | {"a" * 3000}
    products = [
        {"produto": name, "categoria": name.upper(), "valor_base": 1}
        for name in catalog_names
    ]
    records = [
        make_record("f", i, "a", produto=f" {name}") for i, name in enumerate(raw_names)
    ]
    expected = []
    for name in raw_names - catalog_names:
        distance, best_match = min(
            (by_hand.edit_distance(name.lower(), p.lower()), p) for p in catalog_names
        )
        expected.append(
            (
                name,
                1,
                *(
                    (best_match, best_match.upper(), distance)
                    if distance <= 3
                    else [None] * 3
                ),
            )
        )
    actual = suggest_matches(
        create_df(spark, RAW_RECORDS, records), create_df(spark, CATALOG, products)
    )
    assert rows(actual) == sort_rows(expected)


def test_suggestions_match_reference_on_shared_dataset(spark, data_dir, duck):
    category_by_product = dict(
        duck.sql("SELECT produto, categoria FROM product_catalog").fetchall()
    )
    raw_names = duck.sql("SELECT coalesce(produto, '') FROM raw_records").fetchall()
    name_counts = Counter(name.strip() for (name,) in raw_names)
    expected = []
    for name in name_counts.keys() - category_by_product.keys() - {""}:
        # Each character missing from a product costs an edit, which cheaply prunes most candidates.
        candidates = [
            p
            for p in category_by_product
            if len(set(name.lower()) - set(p.lower())) <= 3
        ]
        distances = [
            (by_hand.edit_distance(name.lower(), p.lower()), p) for p in candidates
        ]
        distance, best_match = min(
            (pair for pair in distances if pair[0] <= 3), default=(None, None)
        )
        expected.append(
            (
                name,
                name_counts[name],
                best_match,
                category_by_product.get(best_match),
                distance,
            )
        )
    assert rows(insights.suggest_catalog_match(spark, data_dir)) == sort_rows(expected)


def test_anomaly_rate_is_low_on_shared_dataset(spark, data_dir, duck):
    scored = insights.detect_unusual_files(spark, data_dir).collect()
    completed = duck.sql(
        "SELECT file_id FROM bronze_arquivos WHERE status = 'concluido'"
    )
    assert sorted((row.file_id,) for row in scored) == sorted(completed.fetchall())
    assert 0 < np.mean([row.unusual for row in scored]) < 0.1


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng, tables = random.Random(11), defaultdict(list)

    def add_file(
        file_id, origin="N1", size=4000, rejects=1, amount="10", categories="aaabbc"
    ):
        tables[LEDGER].append(
            ledger_row(file_id, origem=origin, size_bytes=size + rng.randint(0, 500))
        )
        tables[REJECTS] += [
            make_reject("", "why", file_id=file_id) for _ in range(rejects)
        ]
        tables[SALES] += [
            make_sale(
                "s",
                amount,
                file_id=file_id,
                origem=origin,
                categoria=rng.choice(categories),
            )
            for _ in range(rng.randint(40, 50))
        ]

    for i in range(30):
        add_file(f"usual {i}")
        add_file(f"usual for its origin {i}", "S2", 900_000, 20, "700", "cd")
    add_file("size", size=900_000)
    add_file("reject_rate", rejects=40)
    add_file("revenue", amount="700")
    add_file("product_mix", categories="cd")
    tables[LEDGER].append(ledger_row("resent", size_bytes=4000, linhas_total=46))
    tables[REJECTS] += [make_reject("", "why", file_id="resent") for _ in range(2)]
    tables[SALES].append(make_sale("s", file_id="resent", categoria="a"))
    tables[LEDGER].append(ledger_row("no rows", size_bytes=4000, origem="new"))

    scored = unusual_files(
        *(create_df(spark, table, tables[table]) for table in (LEDGER, SALES, REJECTS))
    )
    assert scored.where("score IS NOT NULL").count() == len(tables[LEDGER])
    flagged = rows(
        scored.where("unusual AND origem != 'new'"), "file_id", "main_aspect"
    )
    assert flagged == [
        (name, name) for name in ("product_mix", "reject_rate", "revenue", "size")
    ]
    weights = dict(rows(scored, "origem", "own_weight"))
    assert weights == {"N1": 35 / 39, "S2": 30 / 34, "new": 1 / 5}
