import csv
import io
import json

import pytest

from tallyhouse import cli, schemas
from tallyhouse.plans.extract import read_responses
from tallyhouse.queries.dashboards import MONTH_END_CLOSE_SQL, MONTHLY_STOCK_SQL
from tallyhouse.sources.store import Store
from tests.building import collect_sorted, build_site_list, write_tables
from tests.comparison import assert_matches_sql, fetch
from tests.small_network import (
    CELLS,
    COMBOS,
    ELEMENTS,
    FACILITIES,
    read_stored_items,
    build_value_rows,
)


def test_load_defaults_to_last_months_central_stock_reports():
    args = cli.build_parser().parse_args(["load", "--store", "s", "--data", "d"])
    assert (args.dataset, args.window) == ("D-CDRR", "LAST_MONTH")


@pytest.mark.parametrize("flag", [["--dataset", "X-CDRR"], ["--window", "LAST_WEEK"]])
def test_invalid_choices_are_rejected_before_spark_starts(flag):
    with pytest.raises(SystemExit):
        cli.main(["load", "--store", "s", "--data", "d", *flag])


def test_init_close_and_export_end_to_end(spark, tmp_path, awkward_dir, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    cli.main(["init", *store_args, "--data", awkward_dir])
    with pytest.raises(SystemExit, match="in use"):
        cli.main(["init", *store_args, "--data", awkward_dir])
    with pytest.raises(SystemExit, match="no pull"):
        cli.main(["close", *store_args, "--data", awkward_dir, "--pull", "mistyped"])
    cli.main(["close", *store_args, "--data", awkward_dir, "--as-of", "2024-07-15"])
    assert (
        "central sites, standalone sites, reports, dashboards"
        in capsys.readouterr().out
    )

    def export_table(table: str):
        cli.main(["export", table, *store_args, "--output", str(tmp_path / table)])
        return spark.read.parquet(str(tmp_path / table))

    june_totals = export_table("dashboard_totals").filter(
        "period_year = 2024 AND period_month = 'June'"
    )
    joined = june_totals.join(
        export_table("facility").withColumnRenamed("id", "facility_id"), "facility_id"
    )
    result = joined.select("dashboard", "mflcode", "target_id", "total")
    assert_matches_sql(result, MONTH_END_CLOSE_SQL, awkward_dir)


def test_custom_settings_apply_to_reconciled_load_and_dashboards(
    spark, tmp_path, capsys
):
    cells = [
        *CELLS,
        ("F-TB", "u2", "drug", "BACK", "4"),
        ("F-TB", "u2", "drug", "count", "2"),
    ]
    tables = {
        schemas.FACILITY: FACILITIES,
        schemas.ELEMENT_MAP: ELEMENTS,
        schemas.CATEGORY_MAP: [*COMBOS, ("back", "returned")],
        schemas.DATA_VALUES: build_value_rows(cells),
    }
    (tmp_path / "forms.json").write_text(json.dumps({"families": {"F-TB": "cdrr"}}))
    store_args = ["--store", str(tmp_path / "store")]
    data_args = ["--data", str(tmp_path / "bucketed")]
    cli.main(["bucket", "--data", write_tables(tmp_path, tables), data_args[1]])
    cli.main(["init", *store_args, *data_args])
    cli.main(["dashboards", *store_args])
    cli.main(
        [
            "configure",
            *store_args,
            *data_args,
            "--settings",
            str(tmp_path / "forms.json"),
        ]
    )
    cli.main(["reconcile", *store_args, *data_args, "--as-of", "2020-03-15"])
    cli.main(["dashboards", *store_args])
    assert capsys.readouterr().out.endswith("updated: 2020-02-01\n")

    def export_column(table: str, column: str, **filters: str) -> list[str]:
        cli.main(["export", table, *store_args])
        rows = csv.DictReader(io.StringIO(capsys.readouterr().out))
        return [row[column] for row in rows if filters.items() <= row.items()]

    assert export_column("stock_items", "returned", dataset="F-TB") == ["4.0000"]
    assert export_column("load_account", "loaded", dataset="F-TB") == ["2"]
    assert export_column(
        "dashboard_totals", "total", dashboard="stock", facility_id="2"
    ) == ["42.0000"]


def test_unpack_flattens_saved_responses(spark, tmp_path, capsys):
    (tmp_path / "sites.json").write_text(json.dumps(build_site_list(1)))
    cli.main(["unpack", str(tmp_path / "sites.json"), "--fields", "code", "name"])
    assert capsys.readouterr().out.endswith("sites.json,0,1,Site 1\n")


def test_query_runs_by_name(spark, tmp_path, awkward_dir):
    output_dir = str(tmp_path / "result")
    cli.main(["query", "monthly_stock", "--data", awkward_dir, "--output", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), MONTHLY_STOCK_SQL, awkward_dir)


def test_query_prints_all_rows_unless_preview_is_set(spark, awkward_dir, capsys):
    cli.main(["query", "monthly_stock", "--data", awkward_dir])
    printed_rows = list(csv.DictReader(io.StringIO(capsys.readouterr().out)))
    assert len(printed_rows) == len(fetch(awkward_dir, MONTHLY_STOCK_SQL)) > 100
    cli.main(["query", "monthly_stock", "--data", awkward_dir, "--preview", "3"])
    assert "top 3 rows" in capsys.readouterr().out


def test_pulls_single_dataset_with_custom_paths_and_reloads_by_month(
    spark, tmp_path, monkeypatch
):
    def save_response(period: str, count: str) -> None:
        cell = {"orgUnit": "u2", "dataElement": "drug", "categoryOptionCombo": "count"}
        body = {"dataValues": [{**cell, "period": period, "value": count}]}
        (tmp_path / f"own-{period}&orgUnit=u2").write_text(json.dumps(body))

    # Use dummy credentials, and local files in place of a server.
    monkeypatch.setenv(cli.SOURCE_PASSWORD_ENV_VAR, "made-up")
    (tmp_path / "elsewhere").mkdir()
    (tmp_path / "elsewhere/level-5").write_text(json.dumps(build_site_list(2)))
    ids = dict.fromkeys(["central_group", "standalone_group", "supply_group_set"], "x")
    settings = {
        "url": tmp_path.as_uri(),
        "user": "clerk",
        "attempts": 1,
        "ids": {**ids, "datasets": {"F-CDRR": "own", "D-MAPS": "summed"}},
        "paths": {
            "units_at_level": f"{tmp_path.as_uri()}/elsewhere/level-%s",
            "data_values": "%s-%s",
        },
    }
    (tmp_path / "source.json").write_text(json.dumps(settings))
    lookups = {
        schemas.FACILITY: FACILITIES,
        schemas.ELEMENT_MAP: ELEMENTS,
        schemas.CATEGORY_MAP: COMBOS,
    }
    store = Store(spark, str(tmp_path / "store"))
    data_args = ["--data", write_tables(tmp_path, lookups)]
    source_args = ["--source", str(tmp_path / "source.json"), "--connections", "1"]
    quarter_args = [
        "--store",
        store.root,
        "--window",
        "LAST_3_MONTHS",
        "--as-of",
        "2020-04-15",
    ]
    cli.main(["init", "--store", store.root, *data_args])

    save_response("202003", "3")
    save_response("202002", "2")
    with pytest.raises(SystemExit, match="1 requests"):
        cli.main(
            [
                "pull",
                "--datasets",
                "F-CDRR",
                "--contents",
                "datavalues",
                "--pull",
                "p",
                *source_args,
                *quarter_args,
            ]
        )
    assert set(
        collect_sorted(read_responses(store, "p"), "endpoint", "request_key")
    ) == {
        ("facility", None),
        ("datavalues", "F-CDRR"),
    }
    cli.main(
        ["backfill", "--datasets", "F-CDRR", "--pull", "p", *data_args, *quarter_args]
    )
    assert read_stored_items(store) == {
        "F-CDRR:2:202003": {"count": 3},
        "F-CDRR:2:202002": {"count": 2},
    }

    save_response("202002", "20")
    with pytest.raises(SystemExit, match="withheld 202001 of server 1;"):
        cli.main(
            ["reload", "--dataset", "F-CDRR", *source_args, *data_args, *quarter_args]
        )
    assert read_stored_items(store) == {
        "F-CDRR:2:202003": {"count": 3},
        "F-CDRR:2:202002": {"count": 20},
    }

    save_response("202001", "1")
    all_units_query = "".join(f"&orgUnit=u{facility_id}" for facility_id in range(1, 5))
    (tmp_path / "own-202001&orgUnit=u2").rename(
        tmp_path / f"own-202001{all_units_query}"
    )
    january_args = [
        "--store",
        store.root,
        "--window",
        "LAST_MONTH",
        "--as-of",
        "2020-02-15",
    ]
    cli.main(["extract", *source_args, *january_args])
    cli.main(
        ["backfill", "--extracted", "--datasets", "F-CDRR", *data_args, *january_args]
    )
    assert read_stored_items(store)["F-CDRR:2:202001"] == {"count": 1}
