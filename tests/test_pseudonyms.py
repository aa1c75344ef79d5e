"""Tests for tokenisation, spatial cloaking and the export for external analysts. Secrets are fake."""

import hmac
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from gridorders.functions.tokens import KeyedHash
from gridorders.operators.cloaking import cloak_positions
from gridorders.plans.pseudonyms import SECRET_ENV_VAR, pseudonymised_report
from tests.builders import collect_multiset, make_df, sources


def code(secret, text):
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


def reference_grid_cells(rows, min_units, cell_sizes):
    cell_by_row = {}
    for size in cell_sizes:
        cells = defaultdict(list)
        for row_id, unit, x, y in rows:
            if row_id not in cell_by_row and None not in (x, y):
                cells[(x // size + 0.5) * size, (y // size + 0.5) * size].append(
                    (row_id, unit)
                )
        for centre, cell_rows in cells.items():
            if len({unit for _, unit in cell_rows} - {None}) >= min_units:
                cell_by_row |= {row_id: (size, *centre) for row_id, _ in cell_rows}
    return Counter((*row[:2], *cell_by_row.get(row[0], [None] * 3)) for row in rows)


@pytest.mark.parametrize(
    "secret", ["made-up-sécret", "k" * 64, "long and made up " * 9]
)
def test_tokens_match_hmac_and_query_plans_do_not_leak_key(spark, capsys, secret):
    texts_df = make_df(
        spark, "text string", [("order:-1",), ("",), (None,)]
    ).repartition(1)
    tokens_df = texts_df.select(KeyedHash(spark, secret).of(col("text")))
    assert collect_multiset(tokens_df) == Counter(
        [(code(secret, "order:-1"),), (code(secret, ""),), (None,)]
    )
    for mode in "extended", "formatted", "codegen":
        tokens_df.explain(mode)
    plans = capsys.readouterr().out.lower()
    for pad in 0, 0x36, 0x5C:
        key_prefix = bytes(byte ^ pad for byte in secret.encode()[:7])
        assert (
            key_prefix.hex() not in plans and key_prefix.decode().lower() not in plans
        )


@pytest.mark.parametrize(
    ("min_units", "sides"), [(5, (10, 40, 160)), (3, (25, 15, 70))]
)
def test_cloaking_assigns_remaining_rows_to_cells_with_enough_units(
    spark, min_units, sides
):
    rng = random.Random(5)
    coordinates = [None, *(5.0 * int(rng.expovariate(1 / 12)) for _ in range(400))]
    units = [None] * 20 + [1] * 40 + list(range(60))
    rows = [(n, rng.choice(units), *rng.choices(coordinates, k=2)) for n in range(900)]
    df = make_df(spark, "n bigint, unit bigint, easting double, northing double", rows)
    actual = collect_multiset(cloak_positions(df, "unit", min_units, sides, salt="n"))
    assert actual == reference_grid_cells(rows, min_units, sides)
    assert {sides[0], sides[-1], None} <= {row[2] for row in actual}


def test_export_requires_secret_and_overwrites_previous_output(
    spark, tmp_path, monkeypatch
):
    tables = sources(
        spark, service_orders=[{"order_no": 7, "unit_id": 8}, {"order_no": 9}]
    )
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=SECRET_ENV_VAR):
        pseudonymised_report(spark, tables)
    pseudonymised_report(spark, tables, output=str(tmp_path), secret="first made-up")
    monkeypatch.setenv(SECRET_ENV_VAR, secret := "second made-up")
    pseudonymised_report(spark, tables, output=str(tmp_path))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path)), "order_token", "unit_token"
    ) == Counter(
        [
            (code(secret, "order:7"), code(secret, "unit:8")),
            (code(secret, "order:9"), None),
        ]
    )
