from __future__ import annotations

import atexit
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from millwright import cli
from millwright.functions.calendar import AS_OF_ENV_VAR, utc_now
from millwright.plans.fleet import Fleet
from millwright.session import get_shared_folder
from millwright.text import dry_run


def test_cli_options_are_derived_from_job_parameters():
    def parse(*args: str):
        return cli.build_parser().parse_args(args)

    training_args = parse("rul_model_training", "raw", "--settings", '{"trees": 50}')
    assert training_args.settings.trees == 50
    assert parse("rul_kpis", "raw", "--as-of", "2030-05-06").as_of == datetime(
        2030, 5, 6
    )
    model_path = "millwright.text.dry_run:echo_draft_model"
    assert (
        parse("batch_text_completion", "raw", "--model", model_path).model
        is dry_run.echo_draft_model
    )
    with pytest.raises(SystemExit):
        parse("batch_text_completion", "raw", "--model", "no.such:model")


def test_as_of_defaults_to_current_time_unless_overridden(spark, monkeypatch):
    monkeypatch.setenv(AS_OF_ENV_VAR, "2030-05-06T02:00+02:00")
    assert Fleet(spark, "raw").as_of == datetime(2030, 5, 6)
    assert Fleet(spark, "raw", datetime(2031, 1, 1)).as_of == datetime(2031, 1, 1)
    monkeypatch.delenv(AS_OF_ENV_VAR)
    assert abs(utc_now() - Fleet(spark, "raw").as_of) < timedelta(minutes=1)


def test_sql_and_dashboard_commands_read_saved_table(spark, small, tmp_path, capsys):
    derived_dir = str(tmp_path / "derived [new]")
    output_dir = str(tmp_path / "panels")
    cli.main(["fleet_health", small, "--destination", derived_dir])
    cli.main(
        ["sql", derived_dir, "--query", "SELECT count(*) AS assets FROM fleet_health"]
    )
    assert "assets" in capsys.readouterr().out

    dashboard_args = [
        "dashboard",
        derived_dir,
        "--table",
        "fleet_health",
        "--definition",
        "health",
    ]
    cli.main([*dashboard_args, "--output", output_dir])
    assert spark.read.parquet(output_dir).where("panel = 'kpi'").count() == 4


def session_without_checkpoints(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoint_dir_is_required_outside_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints("yarn"))
    local_session = session_without_checkpoints("local[2]")
    checkpoint_dir = get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_only_temporary_checkpoint_dir_is_removed_at_exit(tmp_path, monkeypatch):
    monkeypatch.setattr(atexit, "register", mock_register := Mock())
    configured_session = session_without_checkpoints("local[2]")
    configured_session.conf.get.return_value = str(tmp_path)
    assert get_shared_folder(configured_session) == str(tmp_path)
    mock_register.assert_not_called()

    temp_dir = Path(get_shared_folder(session_without_checkpoints("local[2]")))
    assert temp_dir.is_dir()
    (cleanup, *args), kwargs = mock_register.call_args
    cleanup(*args, **kwargs)
    assert not temp_dir.exists()
