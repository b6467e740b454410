"""End-to-end CLI tests, from an empty directory to a verified warehouse."""

import json

from airlens.cli import main
from tests.support import hour, item, payload


def test_seed_run_export_and_verify(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    fetched_at = "2025-03-01T02:00:05Z"
    candidates = [{"lat": 58.6, "lon": 16.2}]
    geocode_response = {
        "response_id": 1,
        "query_text": "Aby,SE",
        "fetched_at": fetched_at,
        "candidates": candidates,
    }
    history_response = {
        "response_id": 1,
        "lat": 58.6,
        "lon": 16.2,
        "start_epoch": int(hour(0).timestamp()),
        "end_epoch": int(hour(2).timestamp()),
        "status_code": 200,
        "payload_json": payload(item(0, aqi=1), item(1, aqi=4)),
        "fetched_at": fetched_at,
    }
    (tmp_path / "cities.csv").write_text("city,country_code\nAby,SE\n")
    (tmp_path / "geocoder.json").write_text(json.dumps(geocode_response))
    # The truncated JSON line is synthetic test data.
    (tmp_path / "history.json").write_text(
        '{"response_id": 0, "lat\n' + json.dumps(history_response)
    )
    feed_args = [
        "--geocoder-dir",
        str(tmp_path / "geocoder.json"),
        "--history-dir",
        str(tmp_path / "history.json"),
    ]

    assert main(["seed", root, str(tmp_path / "cities.csv")]) == 0
    assert main(["verify", root]) == 1
    assert main(["plan", root]) == 0
    assert spark.read.json(f"{root}/pending_queries").first().query_text == "Aby,SE"
    assert (
        main(
            [
                "run",
                root,
                *feed_args,
                "--history-hours",
                "2",
                "--end",
                "2025-03-01T03:00:00+01:00",
            ]
        )
        == 0
    )
    assert main(["verify", root]) == 0
    assert main(["export-dashboard", root, str(tmp_path / "site")]) == 0
    summary = spark.read.json(str(tmp_path / "site/summary")).first()
    assert (summary.rowCount, summary.highestRiskCity.aqi_category) == (2, "Poor")
    assert "FAILED  gold_rows" in capsys.readouterr().out

    statement = "SELECT status, count(*) FROM run_ledger r JOIN air_pollution_gold ON run_key = r.id GROUP BY status"
    assert main(["sql", root, statement]) == 0
    assert "|succeeded|2 " in capsys.readouterr().out


def test_query_writes_results_to_output_directory(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "recent_runs",
                f"{data_root}/sf0.001",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
