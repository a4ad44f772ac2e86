"""Schemas of the warehouse views and their change logs. Streaming reads require them before any data arrives."""

import json
from importlib import resources

# Names of the tag column in the warehouse and the corresponding field in the index.
_NAMES = json.loads(
    resources.files("docforge").joinpath("conf/names.json").read_text(encoding="utf-8")
)
TAG_COLUMN = _NAMES["tag_column"]
TAG_FIELD = _NAMES["tag_field"]

COURSES = """
    training_object_id STRING, training_type STRING, active_inactive_flag STRING, event_number DECIMAL(38, 0),
    training_title STRING, training_hours DECIMAL(10, 2), training_price DECIMAL(12, 2),
    training_provider STRING, firm_or_local STRING, delivery_method STRING,
    course_owner_firmwide_learning STRING, course_owner_local_office STRING, klp_framework STRING,
    course_priority STRING, course_level STRING, target_audience STRING, training_description1 STRING,
    training_description2 STRING, source_system STRING, training_availability STRING, source_deeplink STRING,
    marketing_description STRING, creation_date DATE, update_date TIMESTAMP_NTZ,
    is_latest_training_version BOOLEAN, register_and_launch_deeplink STRING,
    training_version_relationship STRING"""

COURSE_TAGS = (
    f"training_object_id STRING, {TAG_COLUMN} STRING, update_date TIMESTAMP_NTZ"
)

ROLE_CATEGORIES = """
    job_role_category_id BIGINT, job_role_category_name STRING, job_role_category_desc STRING,
    job_role_category_code STRING, from_date DATE, to_date DATE, active_inactive_flag STRING"""

ROLE_SUB_CATEGORIES = """
    job_role_sub_category_id BIGINT, job_role_sub_category_name STRING, job_role_sub_category_desc STRING,
    job_role_category_id BIGINT, from_date DATE, to_date DATE, active_inactive_flag STRING"""

ROLE_PATHS = """
    job_role_path_id BIGINT, job_role_path_name STRING, job_role_path_desc STRING,
    job_role_sub_category_id BIGINT, from_date DATE, to_date DATE, active_inactive_flag STRING,
    job_role_path_family_id DECIMAL(38, 0), job_role_path_family_name STRING"""

CHANGE_HEADER = "change_id BIGINT, changed_at TIMESTAMP_LTZ, change_type STRING"

SCHEMAS = {
    "courses": COURSES,
    "course_tags": COURSE_TAGS,
    "course_changes": f"{CHANGE_HEADER}, {COURSES}",
    "tag_changes": f"{CHANGE_HEADER}, {COURSE_TAGS}",
    "role_category_changes": f"{CHANGE_HEADER}, {ROLE_CATEGORIES}",
    "role_sub_category_changes": f"{CHANGE_HEADER}, {ROLE_SUB_CATEGORIES}",
    "role_path_changes": f"{CHANGE_HEADER}, {ROLE_PATHS}",
}
