import json
from pathlib import Path

import pytest

from docforge.cli import available_jobs, main
from docforge.errors import ConfigError
from docforge.plans.config import BUNDLED_EXPORTS, Config
from docforge.plans.runner import Deployment
from docforge.sources.schemas import TAG_COLUMN
from tests.support import assert_matches_sql, read_stored_files


@pytest.fixture
def settings_file(tmp_path):
    """Return a factory that writes a config file for one flat export, with an optional callback to modify it first."""

    def write_config(alter=lambda job, environment: None) -> str:
        job = {
            "sources": [{"view": "tags", "table": "course_tags", "cache": True}],
            "steps": [
                {
                    "view": "tags",
                    "sql": f"SELECT {TAG_COLUMN}, update_date, int('x') FROM tags",
                }
            ],
            "spark_settings": {"spark.sql.ansi.enabled": "false"},
            "shape": {
                "kind": "flat",
                "view": "tags",
                "fields": ["tag", "lastUsed", "lenient"],
                "id_field": "tag",
                "prefer": ["lastUsed"],
                "on_missing_id": "drop",
            },
            "target": {"name": "tags", "format": "parquet", "mapping": "tags.json"},
        }
        environment = {"source": {"location": "${IN}"}, "target_location": "${OUT}"}
        alter(job, environment)
        fields = {
            "tag": {"type": "keyword"},
            "lastUsed": {"type": "date"},
            "lenient": {"type": "integer"},
        }
        (tmp_path / "tags.json").write_text(
            json.dumps({"mappings": {"properties": fields}})
        )
        config = {"jobs": {"tags": job}, "environments": {"Test": environment}}
        (tmp_path / "config.json").write_text(json.dumps(config))
        return str(tmp_path / "config.json")

    return write_config


def test_export_runs_from_config_alone(
    spark, awkward_dir, root, settings_file, monkeypatch
):
    monkeypatch.setenv("IN", awkward_dir)
    deployment = Deployment.from_config(
        spark, "tags", settings_file(), "TEST", {"OUT": root}
    )
    assert deployment.run().rows_without_id > 0
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    expected_sql = f"""
        SELECT {TAG_COLUMN} AS tag, strftime(max(update_date), '%Y-%m-%dT%H:%M:%SZ') AS lastUsed,
               NULL::INTEGER AS lenient
        FROM course_tags WHERE tag IS NOT NULL GROUP BY tag"""
    assert_matches_sql(deployment.target.read(), expected_sql, awkward_dir)


# The passwords are dummy test values.
@pytest.mark.parametrize(
    ("alter", "message"),
    [
        (lambda job, environment: job.pop("shape"), "lacks 'shape'"),
        (lambda job, environment: job["shape"].update(kind="cube"), "cube"),
        (lambda job, environment: job.update(requierd_views=[]), "requierd_views"),
        (lambda job, environment: job.update(required_views=["absent"]), "absent"),
        (lambda job, environment: job["shape"].update(view="absent"), "absent"),
        (
            lambda job, environment: job["target"].update(mapping="absent.json"),
            "absent.json",
        ),
        (lambda job, environment: job["target"].update(format="csv"), "csv"),
        (
            lambda job, environment: environment.update(target_location="${ELSEWHERE}"),
            "ELSEWHERE",
        ),
        (
            lambda job, environment: environment["source"].update(
                options={"password": "made-up"}
            ),
            "password",
        ),
        (
            lambda job, environment: environment.update(
                writer_options={"fs.s3a.secret.key": "made-up"}
            ),
            "secret.key",
        ),
        (
            lambda job, environment: environment["source"].update(
                options={"url": "jdbc:x://h?pwd=made-up"}
            ),
            "address",
        ),
        (
            lambda job, environment: environment.update(
                search={"url": "https://me:made-up@h.invalid"}
            ),
            "address",
        ),
        (
            lambda job, environment: job["sources"][0].update(
                options={"auth.pass": "made-up"}
            ),
            "auth.pass",
        ),
    ],
)
def test_invalid_config_is_rejected_before_writing(
    spark, root, settings_file, alter, message
):
    with pytest.raises(ConfigError, match=message):
        Deployment.from_config(
            spark, "tags", settings_file(alter), "test", {"IN": "in", "OUT": root}
        )
    assert not Path(root).exists()


def test_credentials_are_resolved_from_variables_and_hidden_from_repr(
    spark, settings_file
):
    config_path = settings_file(
        lambda job, environment: environment["source"].update(
            options={"password": "${SECRET}"}
        )
    )
    # The password is a dummy test value.
    environment = Config(config_path, spark).environment(
        "test", {"IN": "in", "OUT": "out", "SECRET": "made-up"}
    )
    assert environment.source.options["password"] == "made-up"
    assert "made-up" not in repr(environment)


@pytest.fixture
def command(spark, awkward_dir, root, capsys):
    def run_command(
        name: str, environment: str = "PROD", config: str = BUNDLED_EXPORTS
    ):
        variable_args = [
            "--set",
            f"SOURCE_DIR={awkward_dir}",
            "--set",
            f"TARGET_DIR={root}",
        ]
        exit_code = main(
            [
                name,
                "--job",
                "catalog",
                "--config",
                config,
                "--environment",
                environment,
                *variable_args,
            ]
        )
        output = capsys.readouterr()
        return exit_code, json.loads(output.out) if exit_code == 0 else output.err

    return run_command


def test_export_writes_only_to_selected_environment_with_its_options(command, root):
    exit_code, report = command("export")
    assert (exit_code, report["status"], report["target"]) == (
        0,
        "published",
        f"{root}/prod/catalog",
    )
    assert [directory.name for directory in Path(root).iterdir()] == ["prod"]
    assert {path.suffix for path in read_stored_files(f"{root}/prod/catalog/data")} == {
        ".gz"
    }


def test_cli_rollback_restores_previous_snapshot(command):
    first_run_id, second_run_id = (command("export")[1]["run_id"] for _ in range(2))
    assert command("status")[1]["current"]["run_id"] == second_run_id
    _, report = command("rollback")
    assert (
        report["current"]["run_id"],
        report["previous"],
        len(report["unused_folders"]),
    ) == (first_run_id, None, 1)
    assert command("rollback")[0] == 1


def test_unknown_environment_or_unreadable_config_fails(command, root, tmp_path):
    # Simulate a truncated config file.
    (tmp_path / "broken.json").write_text("{")
    for kwargs, message in [
        ({"environment": "staging"}, "staging"),
        ({"config": str(tmp_path / "absent.json")}, "absent.json"),
        ({"config": str(tmp_path / "broken.json")}, "broken.json"),
    ]:
        exit_code, error = command("export", **kwargs)
        assert exit_code == 1 and message in error
    assert not Path(root).exists()


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in available_jobs() if f"`{name}`" not in readme] == []


def test_cli_lists_and_runs_builtin_jobs(spark, tiny_dir, root, capsys):
    assert main(["list"]) == 0
    assert "largest_documents: List the largest" in capsys.readouterr().out
    assert main(["run", "largest_documents", "--data", tiny_dir, "--output", root]) == 0
    assert (
        json.loads(capsys.readouterr().out)["rows"]
        == spark.read.parquet(root).count()
        == 100
    )
