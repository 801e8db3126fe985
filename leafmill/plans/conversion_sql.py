"""The conversion plan in DuckDB SQL."""

from leafmill.plans.site import OFFICE_ROOT, PDF_ROOT

WITH_SOURCES = rf"""
    WITH sources AS (
        SELECT *, substr(path, {len(OFFICE_ROOT) + 1}) AS relative_path,
               '{PDF_ROOT}' || regexp_replace(relative_path, '\.[^.]*$', '.pdf') AS target_path
        FROM stored_files
        WHERE starts_with(path, '{OFFICE_ROOT}') AND regexp_matches(path, '(?i)\.docx?$')
    )
"""

PENDING_CONVERSIONS = f"""{WITH_SOURCES}
    SELECT target_path, min(path) AS source_path, arg_min(length, path) AS source_length,
           count(*) AS sources
    FROM sources WHERE target_path NOT IN (SELECT path FROM stored_files) GROUP BY target_path
"""

STALE_CONVERSIONS = f"""{WITH_SOURCES}
    SELECT target_path, s.path AS source_path, s.modification_time AS source_time,
           t.modification_time AS target_time, if(t.length = 0, 'empty', 'outdated') AS reason
    FROM sources s JOIN stored_files t ON t.path = target_path
    WHERE t.length = 0 OR t.modification_time < s.modification_time
"""

PDF_FOLDER_PREVIEW = f"""
    WITH inside AS (
        SELECT substr(path, {len(PDF_ROOT) + 1}) AS rest, length
        FROM stored_files WHERE starts_with(path, '{PDF_ROOT}')
    ),
    entries AS (
        SELECT rest AS name, false AS is_folder, length FROM inside WHERE rest NOT LIKE '%/%'
        UNION
        SELECT split_part(rest, '/', 1) || '/', true, 0 FROM inside WHERE rest LIKE '%/%'
    )
    SELECT (row_number() OVER (ORDER BY name) - 1)::INT AS position, *
    FROM entries QUALIFY position < 25
"""
