"""Tests for loading a search service, using a file-backed fake. No network port is opened."""

import io
import json
from dataclasses import dataclass, replace
from pathlib import Path
from urllib.error import HTTPError, URLError

import pytest
from pyspark import TaskContext

from docforge.errors import ConfigError, FieldError, PublishError
from docforge.indexes.roles import ROLES
from docforge.jobs.catalog_sql import PUBLISHED_CATALOG
from docforge.jobs.catalog_updates import merge_catalog_changes
from docforge.jobs.deployment import export_through_connectors, load_search_service
from docforge.jobs.deployment_sql import EXPORT_REPORT
from docforge.jobs.role_updates import sync_search_service
from docforge.jobs.roles_sql import ROLE_DOCUMENTS
from docforge.operators.batching import BatchLimits
from docforge.plans.config import BUNDLED_PREFIX, BUNDLED_EXPORTS, read_json
from docforge.plans.runner import Deployment
from docforge.sinks import recorder, search
from docforge.sinks.connector import SearchConnector
from docforge.sinks.loads import send_full_load, store_delta
from docforge.sinks.mapping import NESTED_LIMIT_SETTING, with_nested_objects_limit
from docforge.sinks.search import IndexSwitch, SearchService, build_index, serve_index
from tests.support import assert_matches_sql, to_multiset, run_sql


@dataclass(frozen=True)
class FileBackedSearchService(SearchService):
    """Stores each index as a folder under ``url``. Each task's first attempt fails after its first bulk request."""

    def aliases(self) -> dict[str, str]:
        path = Path(self.url, "aliases")
        return json.loads(path.read_text()) if path.exists() else {}

    def documents(self, alias: str) -> list[dict]:
        return [
            json.loads(path.read_bytes())
            for path in Path(self.url, self.aliases()[alias]).iterdir()
        ]

    def exchange(self, method, path, body):
        aliases = self.aliases()
        match method, *path.split("/")[1:]:
            case "PUT", index:
                assert "mappings" in json.loads(body)
                Path(self.url, index).mkdir(parents=True)
            case "POST", index, "_bulk":
                folder = Path(self.url, aliases.get(index, index))
                lines = iter(body.encode().splitlines())
                for header in map(json.loads, lines):
                    if "index" in header:
                        (folder / header["index"]["_id"]).write_bytes(next(lines))
                    else:
                        (folder / header["delete"]["_id"]).unlink(missing_ok=True)
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("made to fail")
            case "GET", index:
                return (
                    (200, json.dumps({index: {}}))
                    if Path(self.url, index).exists()
                    else (404, "{}")
                )
            case "GET", index, "_count":
                return 200, json.dumps(
                    {"count": len(list(Path(self.url, index).iterdir()))}
                )
            case "GET", "_alias", alias:
                return (
                    (200, json.dumps({aliases[alias]: {}}))
                    if alias in aliases
                    else (404, "{}")
                )
            case "POST", "_aliases":
                for action in json.loads(body)["actions"]:
                    if removed := action.get("remove"):
                        assert aliases.pop(removed["alias"]) == removed["index"]
                    else:
                        assert action["add"]["alias"] not in aliases
                        aliases[action["add"]["alias"]] = action["add"]["index"]
                Path(self.url, "aliases").write_text(json.dumps(aliases))
        return 200, "{}"


def publish_and_load(deployment: Deployment, documents: int) -> IndexSwitch:
    deployment.target.publish(deployment.target.read().limit(documents))
    return deployment.load_search_service()


@pytest.fixture
def service(tmp_path):
    return FileBackedSearchService(str(tmp_path / "service"))


@pytest.fixture
def deploy(spark, awkward_dir, root, service):
    def build_deployment(job: str, **overrides) -> Deployment:
        variables = {"SOURCE_DIR": awkward_dir, "TARGET_DIR": root}
        deployment = Deployment.from_config(
            spark, job, BUNDLED_EXPORTS, "dev", variables
        )
        return replace(
            deployment,
            environment=replace(deployment.environment, search=service, **overrides),
        )

    return build_deployment


def test_each_load_creates_new_index_and_retains_previous(deploy, service):
    deployment = deploy("catalog")
    deployment.run()
    first_index = service.aliases()["catalog"]
    assert to_multiset(service.documents("catalog")) == to_multiset(
        deployment.target.read()
    )
    second_switch, third_switch = (
        publish_and_load(deployment, documents) for documents in (3, 2)
    )
    assert service.aliases() == {
        "catalog": third_switch.live,
        "catalog_previous": second_switch.live,
    }
    assert (second_switch.previous, third_switch.retired) == (
        (first_index,),
        (first_index,),
    )
    assert deployment.load_search_service() == IndexSwitch(
        third_switch.live, (second_switch.live,), ()
    )


def test_rollback_restores_alias_without_reloading(deploy, service):
    deployment = deploy("roles")
    deployment.run()
    original_index = service.aliases()["roles"]
    publish_and_load(deployment, documents=1)
    deployment.rollback()
    assert service.aliases()["roles"] == original_index


def test_load_includes_merged_changes(spark, deploy, service, awkward_dir):
    deployment = deploy("catalog")
    merged = to_multiset(
        merge_catalog_changes(spark, awkward_dir, deployment.target.root)
    )
    deployment.load_search_service()
    assert to_multiset(service.documents("catalog")) == merged


def test_alias_is_not_assigned_to_incomplete_index(deploy, service):
    with pytest.raises(PublishError, match="holds 0 documents"):
        deploy("roles", search_connector=SearchConnector("noop")).run()
    assert service.aliases() == {}


def test_full_load_without_service_is_stored_and_can_be_sent_later(
    spark, awkward_dir, root, deploy, service
):
    deploy("roles").run()
    previous_index = service.aliases()["roles"]
    requests_df = load_search_service(spark, awkward_dir, root)
    expected = run_sql(
        f"SELECT target, 'stored', documents FROM ({EXPORT_REPORT})", awkward_dir
    )
    assert to_multiset(
        requests_df.groupBy("alias", "status").sum("documents")
    ) == to_multiset(expected)
    for alias, sql in {"catalog": PUBLISHED_CATALOG, "roles": ROLE_DOCUMENTS}.items():
        (folder,) = Path(root, "dev", alias, "loads").iterdir()
        assert (
            send_full_load(spark, str(folder), service).live
            == send_full_load(spark, str(folder), service).live
        )
        assert to_multiset(service.documents(alias)) == to_multiset(
            run_sql(sql, awkward_dir)
        )
    assert service.aliases()["roles_previous"] == previous_index


def test_receipts_match_indexed_document_count(deploy, service):
    deployment, receipts = deploy("roles"), []
    deployment.publish()
    deployment.load_search_service(receipts.append)
    assert (
        sum(row.documents for row in receipts[0].collect())
        == len(service.documents("roles"))
        > 0
    )


def test_sync_applies_snapshot_delta_idempotently(spark, awkward_dir, deploy, service):
    deploy("roles").run()
    target = ROLES.target(spark)
    for _ in range(2):
        actions_df = sync_search_service(
            spark, awkward_dir, target.root, service, BatchLimits(documents=4)
        )
        assert (
            to_multiset(service.documents("roles"))
            == to_multiset(target.read())
            != to_multiset(target.read_previous())
        )
    assert set(to_multiset(actions_df.select("action"))) == {("index",), ("delete",)}
    for i, new_df in enumerate([target.read(), target.read().limit(0)]):
        assert store_delta(
            target.read(), new_df, "jobRolePathId", f"{target.root}/{i}"
        ).isEmpty()


def test_connector_receives_per_job_options_and_complete_documents(
    spark, awkward_dir, root
):
    export_through_connectors(spark, awkward_dir, root)
    folder = f"{root}/recorded"
    common_options = {
        "folder": folder,
        "opensearch.batch.size.entries": "1000",
        "opensearch.spark.dataframe.write.null": "true",
    }
    role_options = {
        "opensearch.mapping.id": "jobRolePathId",
        "opensearch.batch.size.bytes": "5242880",
    }
    for index, job_options, sql in (
        ("catalog", {}, PUBLISHED_CATALOG),
        ("roles", role_options, ROLE_DOCUMENTS),
    ):
        ((options, documents),) = recorder.read_recorded_writes(spark, folder, index)
        assert options == {"path": index, **common_options, **job_options}
        assert_matches_sql(documents, sql, awkward_dir)


@pytest.mark.parametrize(
    ("part", "changed", "message"),
    [
        (
            "source",
            {"format": "orc", "no_pushdown_options": {}},
            "cannot switch pushdown off",
        ),
        (
            "search_connector",
            {"options": {"opensearch.mapping.id": "jobRolePathId"}},
            "belong to a job",
        ),
    ],
)
def test_rejects_invalid_connector_config(
    spark, awkward_dir, tmp_path, root, part, changed, message
):
    settings = read_json(BUNDLED_EXPORTS)
    settings["environments"]["connectors"][part] |= changed
    (tmp_path / "exports.json").write_text(
        json.dumps(settings).replace("mappings/", f"{BUNDLED_PREFIX}mappings/")
    )
    with pytest.raises(ConfigError, match=message):
        export_through_connectors(
            spark, awkward_dir, root, str(tmp_path / "exports.json")
        )
    assert not Path(root).exists()


def test_nested_objects_limit_covers_max_count_per_document(spark):
    inner_mapping = {"type": "nested", "properties": {"n": {"type": "long"}}}
    index = {
        "mappings": {
            "properties": {
                "outer": {"type": "nested", "properties": {"inner": inner_mapping}}
            }
        }
    }
    nested_expr = "array_repeat(struct(array_repeat(struct(id AS n), 2) AS inner), int(nullif(id, 0) * 2000))"
    documents = spark.range(3).selectExpr(f"{nested_expr} AS outer")
    assert with_nested_objects_limit(documents.limit(2), index) == index
    assert with_nested_objects_limit(documents, index)["settings"] == {
        NESTED_LIMIT_SETTING: 12_000
    }
    with pytest.raises(FieldError, match="12000 nested objects"):
        with_nested_objects_limit(
            documents, index | {"settings": {NESTED_LIMIT_SETTING: 11_999}}
        )


class LostResponseService(FileBackedSearchService):
    """Applies index creation and alias updates, then times out to simulate a lost response."""

    def exchange(self, method, path, body):
        response = super().exchange(method, path, body)
        if method == "PUT" or path == "/_aliases":
            raise TimeoutError("made to fail")
        return response


def test_applied_request_is_not_retried_after_lost_response(tmp_path):
    service = LostResponseService(str(tmp_path), first_pause_seconds=0)
    for index in ("first", "second"):
        build_index(service, {"mappings": {}}, lambda _: None, 0, index)
        serve_index(service, "roles", index)
    assert service.aliases() == {"roles": "second", "roles_previous": "first"}


@pytest.fixture
def answering(monkeypatch):
    """Provide a helper that stubs ``urlopen`` with a sequence of responses and returns the captured request list."""

    def stub_responses(*responses):
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            outcome = responses[len(requests) - 1]
            if isinstance(outcome, int):
                raise HTTPError(
                    request.full_url, outcome, "refused", None, io.BytesIO(b"refused")
                )
            if isinstance(outcome, Exception):
                raise outcome
            response = io.BytesIO(json.dumps(outcome).encode())
            response.status = 200
            return response

        monkeypatch.setattr(search, "urlopen", fake_urlopen)
        return requests

    return stub_responses


# Dummy URL and credentials for testing.
CLIENT = SearchService(
    "https://search.invalid/", "user", "made-up", attempts=4, first_pause_seconds=0
)


def rejected(*statuses: int) -> dict:
    return {
        "items": [
            {"index": {"status": status, "error": f"reason {status}"}}
            for status in statuses
        ]
    }


def test_retries_when_service_is_overloaded_or_unreachable(answering):
    requests = answering(
        503,
        URLError("unreachable"),
        rejected(429),
        {"items": [{"index": {"status": 201}}]},
    )
    CLIENT.call("POST", "/roles/_bulk", "é\n")
    assert len(requests) == 4
    assert (requests[-1].full_url, requests[-1].data) == (
        "https://search.invalid/roles/_bulk",
        "é\n".encode(),
    )
    assert requests[-1].get_header("Content-type") == "application/x-ndjson"
    assert requests[-1].get_header("Authorization").startswith("Basic ")


def test_retries_only_rejected_bulk_entries(answering):
    entries = [
        '{"index":{"_id":"1"}}\n{"index":1}\n',
        '{"delete":{"_id":"2"}}\n',
        '{"index":{"_id":"3"}}\n{}\n',
    ]
    accepted, (throttled,) = {"index": {"status": 201}}, rejected(429)["items"]
    requests = answering(
        {"items": [accepted, throttled, throttled]},
        {"items": [accepted, throttled]},
        {"items": [accepted]},
    )
    CLIENT.call("POST", "/roles/_bulk", "".join(entries))
    assert [request.data.decode() for request in requests] == [
        "".join(entries[start:]) for start in range(3)
    ]


@pytest.mark.parametrize(
    ("answers", "message"),
    [([401], "401"), ([rejected(429, 400)], "reason 400"), ([429] * 4, "429")],
)
def test_load_fails_on_non_retryable_error_or_exhausted_retries(
    answering, answers, message
):
    requests = answering(*answers)
    with pytest.raises(PublishError, match=message):
        CLIENT.call("POST", "/roles/_bulk", "\n")
    assert len(requests) == len(answers)
