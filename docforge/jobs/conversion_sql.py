"""DuckDB reference queries for the ``conversion`` jobs."""

from docforge.jobs.common_sql import iso, iso_instant

NORMALIZED_COURSE_CHANGES = f"""
    SELECT * REPLACE (
        {iso_instant("changed_at")} AS changed_at, try_cast(event_number AS BIGINT) AS event_number,
        training_hours::DOUBLE AS training_hours, training_price::DOUBLE AS training_price,
        {iso("creation_date")} AS creation_date, {iso("update_date")} AS update_date)
    FROM course_changes"""

NARROWED_EVENT_NUMBERS = """
    SELECT training_object_id, event_number,
           try_cast(event_number AS INTEGER) AS as_int, try_cast(event_number AS BIGINT) AS as_bigint,
           CASE WHEN event_number NOT BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'over_64'
                WHEN event_number NOT BETWEEN -2147483648 AND 2147483647 THEN 'over_32'
                ELSE 'none' END AS overflow
    FROM courses"""

CONFORMED_PATHS = f"""
    SELECT job_role_path_id::VARCHAR AS jobRolePathId, job_role_sub_category_id::VARCHAR AS jobRoleSubCategoryId,
           job_role_path_family_id::VARCHAR AS jobRolePathFamilyId, job_role_path_name AS jobRolePathName,
           job_role_path_family_name AS jobRolePathFamilyName, job_role_path_desc AS jobRolePathDesc,
           active_inactive_flag AS jrpActiveInactiveFlag,
           {iso("from_date")} AS jrpFromDate, {iso("to_date")} AS jrpToDate
    FROM role_paths"""
