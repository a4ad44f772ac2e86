"""Test jobs on small inputs against hand-computed results. All test data is synthetic."""

import pytest

from docforge.jobs import audits, catalog, role_updates, roles, sizing, taxonomy
from docforge.sources.schemas import TAG_COLUMN
from tests.awkward import write_empty_tables, write_table
from tests.support import at, to_multiset, day

OLD = at("2023-01-01 00:00:00")
NEW = at("2024-07-01 12:00:00.9")
OLD_TEXT = "2023-01-01T00:00:00Z"
NEW_TEXT = "2024-07-01T12:00:00Z"


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    def run_job(job, **tables):
        write_empty_tables(tmp_path, tiny_dir)
        for table, rows in tables.items():
            write_table(tmp_path, table, rows, tiny_dir)
        return job(spark, str(tmp_path))

    return run_job


def course(course_id, title=None, updated_at=None, is_latest=None, **columns) -> dict:
    version_columns = {
        "update_date": updated_at,
        "is_latest_training_version": is_latest,
    }
    return {
        "training_object_id": course_id,
        "training_title": title,
        **version_columns,
        **columns,
    }


def tag(course_id, value, updated_at=None) -> dict:
    return {
        "training_object_id": course_id,
        TAG_COLUMN: value,
        "update_date": updated_at,
    }


def january(day_of_month: int | None):
    return day_of_month and day(f"2024-01-{day_of_month:02}")


def period(start_day, end_day) -> dict:
    return {"from_date": january(start_day), "to_date": january(end_day)}


def category(category_id, start_day=None, end_day=None) -> dict:
    return {"job_role_category_id": category_id, **period(start_day, end_day)}


def sub_category(sub_category_id, parent_id=None, start_day=None, end_day=None) -> dict:
    return {
        "job_role_sub_category_id": sub_category_id,
        **category(parent_id, start_day, end_day),
    }


def path(path_id, parent_id=None, start_day=None, end_day=None, **columns) -> dict:
    prefixed = {f"job_role_path_{name}": value for name, value in columns.items()}
    return {
        "job_role_path_id": path_id,
        "job_role_sub_category_id": parent_id,
        **period(start_day, end_day),
        **prefixed,
    }


def change(change_id: int, hour: int, row: dict, change_type: str = "upsert") -> dict:
    return {
        "change_id": change_id,
        "changed_at": at(f"2025-01-01 {hour:02}:00+00:00"),
        "change_type": change_type,
        **row,
    }


def test_latest_version_is_ranked_by_flag_then_timestamp_then_values(run):
    courses = [
        *[course("a", "flagged", OLD, True), course("a", "newer", NEW, False)],
        *[course("b", "timeless", None, False), course("b", "dated", OLD, None)],
        *[
            course("a ", "Z"),
            course("a ", "a"),
            course("a ", None),
            course(None, "no id"),
        ],
    ]
    tags = [tag("b", "x", NEW), tag("b", None), tag("b", "x"), tag("A", "y", NEW)]
    result_df = run(
        catalog.keyed_catalog_latest_version, courses=courses, course_tags=tags
    )
    assert to_multiset(
        result_df.select(
            "trainingObjectId", "trainingTitle", "trainingTaxonomies", "lastUpdateDate"
        )
    ) == to_multiset(
        [
            ("a", "flagged", None, NEW_TEXT),
            ("b", "dated", [[None], ["x"], ["x"]], NEW_TEXT),
            ("a ", "a", None, None),
        ]
    )


def test_versions_sort_by_converted_values_and_tags_keep_latest_timestamp(run):
    same_second = at("2024-07-01 12:00:00.1")
    courses = [
        course("a", "z", same_second),
        *[course("a", "b", NEW, event_number=2**63)] * 2,
    ]
    courses += [course("a"), course("b")]
    tags = [
        tag("a", "x", OLD),
        tag("a", "x", NEW),
        tag("a", "X"),
        tag("a", None, NEW),
        tag("b", None),
    ]
    null_version = [None] * 5
    duplicate_version = [NEW_TEXT, "b", None, None, None]
    last_version = [NEW_TEXT, "z", None, None, None]
    assert to_multiset(
        run(catalog.course_version_documents, courses=courses, course_tags=tags)
    ) == to_multiset(
        [
            (
                "a",
                [null_version, duplicate_version, duplicate_version, last_version],
                [["X", None], ["x", NEW_TEXT]],
            ),
            ("b", [null_version], None),
        ]
    )


def test_version_conflicts_ignore_duplicates_and_use_full_timestamp_precision(run):
    courses = [
        *[course("repeated", "x", NEW, True)] * 2,
        *[course("tied", "x", NEW, True), course("tied", "y", NEW)],
        *[course("none", "x"), course("none", "y", NEW, False), course(None)],
        *[course("two", "x", OLD, True), course("two", "y", OLD, True)],
        *[
            course("barely", "x", OLD, True),
            course("barely", "y", at("2023-01-01 00:00:00.000001")),
        ],
        *[course("timeless", "x", None, True), course("timeless", "y", OLD)],
    ]
    assert to_multiset(
        run(audits.course_version_conflicts, courses=courses)
    ) == to_multiset(
        [
            ("none", "no_latest", 2, 0),
            ("two", "several_latest", 2, 2),
            ("barely", "outdated_latest", 2, 1),
            ("timeless", "outdated_latest", 2, 1),
        ]
    )


def test_adjacent_periods_do_not_overlap_or_jointly_cover_child_period(run):
    sub_categories = [
        sub_category(1),
        sub_category(2, None, 1, 10),
        sub_category(2, None, 11, 20),
    ]
    paths = [
        *[path(1, 1, 1, 5), path(1, 1, 1, 5), path(1, 1, 6, None), path(1, 2, 30, 2)],
        *[path(2, 1, None, 5), path(2, 9, 5, 8)],
        *[path(3, 2, 5, 15), path(4, 2, 11, 20), path(None, 2, 30, 2)],
    ]
    assert to_multiset(
        run(
            audits.role_validity_conflicts,
            role_sub_categories=sub_categories,
            role_paths=paths,
        )
    ) == to_multiset(
        [
            (1, 2, january(30), january(2), "reversed"),
            (2, 1, None, january(5), "overlap"),
            (2, 9, january(5), january(8), "overlap"),
            (3, 2, january(5), january(15), "outside_parent"),
        ]
    )


def test_role_family_uses_most_frequent_name_and_only_known_categories(run):
    paths = [
        *[path(2, 1, family_id=10**30, family_name="b")] * 2,
        path(1, 9, family_id=10**30, family_name="a"),
        *[
            path(None, 2, family_id=5, family_name=name)
            for name in ("a", "B", None, None)
        ],
        *[path(3, 1, family_id=6), path(4, 1)],
    ]
    sub_categories = [sub_category(1, 8), sub_category(1, 7), sub_category(2, 99)]
    parent_tables = {
        "role_categories": [category(7), category(8)],
        "role_sub_categories": sub_categories,
    }
    assert to_multiset(
        run(roles.role_family_documents, role_paths=paths, **parent_tables)
    ) == to_multiset(
        [
            (str(10**30), "b", [1, 2], [7, 8]),
            ("5", "B", None, None),
            ("6", None, [3], [7, 8]),
        ]
    )


def test_field_diff_compares_highest_ranked_old_row_with_latest_change(run):
    paths = [
        path(1, 5, name="Clerk", desc="same"),
        path(1, 4, name="lower"),
        path(2, 1),
        path(3, 1),
    ]
    changes = [
        change(1, 9, path(1, 5, 2, name="Clerk ", desc="same", family_id=10**20)),
        change(2, 8, path(1, 5, name="late but older")),
        *[change(3, 9, path(2, 7)), change(4, 9, path(2), "delete")],
        *[change(5, 9, path(3, 1)), change(6, 9, path(4, 1))],
    ]
    assert to_multiset(
        run(role_updates.role_field_diff, role_paths=paths, role_path_changes=changes)
    ) == to_multiset(
        [
            (1, "job_role_path_name", "Clerk", "Clerk "),
            (1, "from_date", None, "2024-01-02T00:00:00Z"),
            (1, "job_role_path_family_id", None, str(10**20)),
        ]
    )


def test_null_and_padded_join_keys_are_reported_as_unmatched(run):
    unmatched_df = run(
        audits.rows_lost_by_joins,
        courses=[course("a"), course("b"), course(None)],
        course_tags=[tag("a", "x"), tag("b ", "x"), tag("b ", "x"), tag(None, "x")],
        role_categories=[category(1), category(2**40)],
        role_sub_categories=[sub_category(1, 1), sub_category(None, None)],
        role_paths=[path(1, 1), path(2, None), path(3, None)],
    )
    assert to_multiset(unmatched_df) == to_multiset(
        [
            *[("tag_without_course", "b ", 2), ("tag_without_course", None, 1)],
            *[("course_without_tag", "b", 1), ("course_without_tag", None, 1)],
            *[
                ("category_without_sub_category", "1099511627776", 1),
                ("sub_category_without_category", None, 1),
            ],
            *[
                ("path_without_sub_category", None, 2),
                ("sub_category_without_path", None, 1),
            ],
        ]
    )


def test_course_is_counted_once_per_taxonomy_node_including_ancestors(run):
    tags = [tag("a", "S > T > U"), tag("a", " S>>T "), tag("a", "S > T")]
    tags += [tag("b", "S>t"), tag("b", " > "), tag("B", "S")]
    result_df = run(
        taxonomy.taxonomy_node_documents,
        courses=[course("a"), course("a"), course("b")],
        course_tags=tags,
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("S", None, 1, 0, 2),
            ("S > T", "S", 2, 1, 1),
            ("S > t", "S", 2, 1, 1),
            ("S > T > U", "S > T", 3, 1, 1),
        ]
    )


def test_prefers_most_frequent_spelling_and_breaks_ties_lexicographically(run):
    spellings = ["a > é", "a > é", "A>É", "a > e", "b", "B", "b\t", ">", " ", None]
    assert to_multiset(
        run(
            taxonomy.tag_spelling_variants,
            course_tags=[tag(None, value) for value in spellings],
        )
    ) == to_multiset(
        [
            ("a > é", "a > é", 2, "a > é"),
            ("A>É", "a > é", 1, "a > é"),
            ("b", "b", 1, "B"),
            ("B", "b", 1, "B"),
        ]
    )


def test_column_profile_reports_byte_lengths_blank_counts_and_integer_widths(run):
    paths = [
        path(2**31, -(2**31), name="éé", family_id=2**63),
        path(1, name="  "),
        path(1, name="\t"),
        path(None),
    ]
    profile = {
        row[1]: row[2:]
        for row in to_multiset(run(sizing.profile_source_columns, role_paths=paths))
        if row[2]
    }
    assert profile["job_role_path_id"] == (4, 1, None, None, 64)
    assert profile["job_role_sub_category_id"] == (4, 3, None, None, 32)
    assert profile["job_role_path_family_id"] == (4, 3, None, None, 128)
    assert profile["job_role_path_name"] == (4, 1, 1, 4, None)
    assert profile["job_role_path_desc"] == (4, 4, 0, None, None)
    assert profile["from_date"] == (4, 4, None, None, None)


def test_size_percentiles_include_course_tags(run):
    courses = [course(None, "x" * size) for size in range(1, 101)] + [
        course("é", source_system="s")
    ]
    tags = [tag("é", "abc"), tag("é", "abc"), tag("é", None), tag(None, "unmatched")]
    assert to_multiset(
        run(sizing.approx_document_size_quantiles, courses=courses, course_tags=tags)
    ) == to_multiset(
        [(None, percentile, 100, percentile) for percentile in (50, 90, 99)]
        + [("s", percentile, 1, 9) for percentile in (50, 90, 99)]
    )


def test_effective_periods_use_highest_valid_parent_id_and_merge_adjacent_periods(run):
    result_df = run(
        roles.role_effective_periods,
        role_categories=[
            category(1, None, 3),
            category(1, 4, 20),
            category(2, 12, 12),
            category(3, 9, 1),
        ],
        role_sub_categories=[
            *(sub_category(10, parent_id) for parent_id in (1, 2, 3)),
            sub_category(11, None, 6, 9),
        ],
        role_paths=[
            *[
                path(1, 10, 2, 4),
                path(1, 10, 5, None),
                path(1, 11, 1, 7),
                path(1, 99),
                path(None, 10),
            ],
            *[path(2, 11, None, 6), path(2, 11, 8, 8), path(3, 10, 9, 8)],
        ],
    )
    expected = [
        (1, 2, 5, 10, 1),
        (1, 6, 7, 11, None),
        (1, 8, 11, 10, 1),
        (1, 12, 12, 10, 2),
        (1, 13, 20, 10, 1),
    ]
    expected += [(1, 21, None, 10, None), (2, 6, 6, 11, None), (2, 8, 8, 11, None)]
    iso_dates = {
        day_of_month: f"{january(day_of_month) or '9999-12-31'}T00:00:00Z"
        for day_of_month in (None, *range(1, 32))
    }
    assert to_multiset(result_df) == to_multiset(
        [
            (path_id, iso_dates[start], iso_dates[end], *ancestor_ids)
            for path_id, start, end, *ancestor_ids in expected
        ]
    )
