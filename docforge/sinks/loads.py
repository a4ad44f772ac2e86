"""Stage search service loads in storage, to be sent immediately or later from a host that can reach the service.

::

    <folder>/bulk/       the bulk request bodies
    <folder>/load.json   for a full load, the requests to send before and after the bulk requests; written last
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docforge.operators.batching import BatchLimits
from docforge.operators.compare import compare_documents
from docforge.sinks.bulk import (
    REQUEST_LIMITS,
    build_delete_entries,
    build_index_entries,
    pack_requests,
    store_requests,
)
from docforge.sinks.search import (
    IndexSwitch,
    SearchService,
    build_index,
    send_requests,
    serve_index,
)
from docforge.storage import ControlFileStore, materialize


def store_full_load(
    folder: str,
    alias: str,
    index: str,
    definition: Mapping[str, Any],
    requests: DataFrame,
    expected_count: int,
) -> DataFrame:
    """Stage all requests needed to create, load, validate and alias a new ``index``, and return the bulk requests."""
    stored_requests = store_requests(requests, f"{folder}/bulk")
    add_alias = {"add": {"index": index, "alias": alias}}
    steps = {
        "create": {"method": "PUT", "path": f"/{index}", "body": definition},
        "fill": {"method": "POST", "path": f"/{index}/_bulk", "bodies": "bulk"},
        "refresh": {"method": "POST", "path": f"/{index}/_refresh"},
        "count": {
            "method": "GET",
            "path": f"/{index}/_count",
            "expected": expected_count,
        },
        "serve": {
            "method": "POST",
            "path": "/_aliases",
            "body": {"actions": [add_alias]},
        },
    }
    ControlFileStore(requests.sparkSession).create_text(
        f"{folder}/load.json", json.dumps(steps, indent=2)
    )
    return stored_requests


def send_full_load(
    spark: SparkSession, folder: str, service: SearchService
) -> IndexSwitch:
    """Send a staged full load. Safe to retry after a failure.

    Only the service knows which index is live, so the actions that move it to the previous alias are added to
    the staged alias request at send time.
    """
    steps = json.loads(ControlFileStore(spark).read_text(f"{folder}/load.json"))
    requests = spark.read.parquet(f"{folder}/{steps['fill']['bodies']}")
    ((target,),) = (action.values() for action in steps["serve"]["body"]["actions"])

    def populate_index(index: str) -> None:
        send_requests(requests, service, index)

    build_index(
        service,
        steps["create"]["body"],
        populate_index,
        steps["count"]["expected"],
        target["index"],
    )
    return serve_index(service, target["alias"], target["index"])


def store_delta(
    old_df: DataFrame,
    new_df: DataFrame,
    id_field: str,
    folder: str,
    limits: BatchLimits = REQUEST_LIMITS,
) -> DataFrame:
    """Stage the minimal upserts and deletes that turn ``old_df`` into ``new_df``, and return the stored requests.

    Each id gets at most one action, so the requests are idempotent and order-independent. An empty ``new_df`` is
    treated as a failed extract and produces no requests. Documents are compared by hash only.
    """
    changes = compare_documents(
        old_df, new_df, id_field, {"differs": new_df.columns}, {}
    )
    changes = materialize(changes.limit(0) if new_df.isEmpty() else changes)
    upserts = new_df.join(
        changes.filter("change <> 'removed'"), id_field, "left_semi"
    ).select(*new_df.columns)
    entries = build_index_entries(upserts, id_field).union(
        build_delete_entries(changes.filter("change = 'removed'"), id_field)
    )
    return store_requests(pack_requests(entries, limits), f"{folder}/bulk")
