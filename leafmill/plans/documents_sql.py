"""The document layers in DuckDB SQL."""

from leafmill.plans.shared_sql import WHITE_SPACE, clean_line_sql, file_name, windows

_ABFSS = r"(?s)^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$"
_EXTENSION = r"nullif(lower(regexp_extract(image_name, '\.([A-Za-z0-9]+)$', 1)), '')"

CHUNK_ID = "sha256(concat_ws('||', doc_id, page_num, 'text', window_index))"

WITH_LAYERS = rf"""
    WITH files AS (
        SELECT sha256(path) AS doc_id, path, {file_name("path")} AS file_name,
               CASE WHEN regexp_matches(path, '{_ABFSS}')
                    THEN regexp_replace(path, '{_ABFSS}', 'https://\2.blob.example.net/\1/\3')
               END AS pdf_url
        FROM stored_files
    ),
    linked_pages AS (SELECT * FROM pdf_pages LEFT JOIN files USING (doc_id)),
    linked_images AS (
        SELECT *, doc_id || CASE
            WHEN image_kind = 'page_render' THEN printf('/page_%04d.png', page_num)
            ELSE printf('/embedded/p%04d_%s.%s', page_num, image_id, coalesce({_EXTENSION}, 'png'))
        END AS relative_path
        FROM pdf_images LEFT JOIN files USING (doc_id)
    ),
    current_pages AS (
        SELECT * FROM pdf_pages QUALIFY row_number() OVER (
            PARTITION BY doc_id, page_num ORDER BY loaded_at DESC, page_text_raw DESC NULLS LAST
        ) = 1
    ),
    images AS (SELECT *, count(*) AS copies FROM pdf_images GROUP BY ALL),
    text_items AS (
        SELECT {CHUNK_ID} AS id, doc_id, page_num, file_name, pdf_url,
               window_index AS chunk_index, window_text AS content, loaded_at
        FROM ({windows("linked_pages", "page_text_raw", 1200, 150)})
    ),
    image_items AS (
        SELECT sha256(concat_ws('||', doc_id, page_num, 'image', image_id)) AS id,
               doc_id, page_num, image_id, image_kind, image_name, image_mime,
               'https://kbstore.blob.example.net/images/' || relative_path AS image_url, pdf_url
        FROM linked_images
    )
"""

SILVER_PAGES = rf"""{WITH_LAYERS}
    SELECT doc_id, page_num, page_text_raw, page_text_len, path, file_name, pdf_url,
           trim(regexp_replace(page_text_raw, '[\x09-\x0d ]+', ' ', 'g'), ' ') AS page_text_clean
    FROM linked_pages
"""

SILVER_IMAGES = f"""{WITH_LAYERS}
    SELECT doc_id, page_num, image_id, image_kind, image_name, image_mime,
           octet_length(image_bytes) AS n_bytes, width, height, path, pdf_url,
           'abfss://images@kbstore.dfs.example.net/' || relative_path AS image_abfss_path,
           'https://kbstore.blob.example.net/images/' || relative_path AS image_url
    FROM linked_images
"""

GOLD_TEXT_CHUNKS = f"{WITH_LAYERS} SELECT * EXCLUDE (loaded_at) FROM text_items"

GOLD_IMAGE_ITEMS = f"{WITH_LAYERS} SELECT * FROM image_items"

GOLD_UNIFIED_ITEMS = f"""{WITH_LAYERS}
    SELECT id, doc_id, page_num, 'text' AS item_type, content, NULL AS image_url, pdf_url
    FROM text_items
    UNION ALL
    SELECT id, doc_id, page_num, 'image', NULL, image_url, pdf_url FROM image_items
"""

LAYERS_FROM_BRONZE = f"""{WITH_LAYERS},
    counted AS (
        SELECT doc_id, pdf_url, 1 AS page FROM linked_pages
        UNION ALL BY NAME SELECT doc_id, pdf_url, 1 AS image FROM linked_images
        UNION ALL BY NAME SELECT doc_id, pdf_url, length(window_text) AS chunk
        FROM ({windows("linked_pages", "page_text_raw", 2000, 200)})
    )
    SELECT doc_id, pdf_url, count(page) AS silver_pages, count(image) AS silver_images,
           count(chunk) AS text_chunks, coalesce(sum(chunk), 0)::BIGINT AS chunk_length,
           count(image) AS image_items, count(chunk) + count(image) AS unified_items
    FROM counted GROUP BY ALL
"""

UNIFIED_ITEMS_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY id, content) - 1 AS position, *
    FROM ({GOLD_UNIFIED_ITEMS}) QUALIFY position < 20
"""

GOLD_CHUNK_MERGE = f"""{WITH_LAYERS}
    SELECT {CHUNK_ID} AS id, doc_id, page_num, window_index AS chunk_index,
           window_text AS content, loaded_at
    FROM ({windows("current_pages", "page_text_raw", 1200, 150)})
"""

TABLE_OVERWRITE_NEW_COLUMNS = """
    SELECT doc_id, page_num, page_text_raw, NULL::INT AS page_text_len, loaded_at FROM pdf_pages
"""

PAGE_TEXT_HASHES = """
    SELECT doc_id, page_num, loaded_at, sha256(coalesce(page_text_raw, '')) AS text_sha256,
           sha256(concat(doc_id, '||', page_num, '||', page_text_raw)) AS version_id
    FROM pdf_pages
"""

DOCUMENT_PASSAGES = f"""{WITH_LAYERS},
    texts AS (
        SELECT doc_id, string_agg(page_text_raw, ' ' ORDER BY page_num) AS whole
        FROM current_pages GROUP BY doc_id
    )
    SELECT doc_id, window_index AS passage_index, window_text AS content_text
    FROM ({windows("texts", "whole", 2000, 200)})
"""

DOCUMENT_TOP_WORDS = rf"""{WITH_LAYERS},
    lines AS (
        SELECT doc_id, unnest(regexp_split_to_array(page_text_raw, '[\n\r]')) AS line
        FROM current_pages
    ),
    pieces AS (SELECT doc_id, unnest(string_split({clean_line_sql("line")}, ' ')) AS word FROM lines),
    counts AS (
        SELECT doc_id, word, count(*) AS frequency
        FROM pieces ANTI JOIN stop_words USING (word) WHERE word <> '' GROUP BY ALL
    )
    SELECT doc_id, file_name,
           (row_number() OVER (PARTITION BY doc_id ORDER BY frequency DESC, word))::INT AS rank,
           word, frequency
    FROM counts LEFT JOIN files USING (doc_id) QUALIFY rank <= 10
"""

DOCUMENT_INVENTORY = f"""{WITH_LAYERS},
    page_list AS (
        SELECT doc_id, page_num,
               bool_and(regexp_full_match(coalesce(page_text_raw, ''), '[{WHITE_SPACE}]*')) AS blank
        FROM pdf_pages GROUP BY ALL
    ),
    embedded AS (SELECT * FROM images WHERE image_kind = 'embedded'),
    scans AS (SELECT * FROM page_list SEMI JOIN embedded USING (doc_id, page_num) WHERE blank)
    SELECT doc_id, path,
           (SELECT count(*) FROM page_list WHERE doc_id = d.doc_id) AS pages,
           (SELECT count(*) FROM page_list WHERE doc_id = d.doc_id AND blank) AS blank_pages,
           (SELECT count(*) FROM scans WHERE doc_id = d.doc_id) AS scanned_pages,
           (SELECT count(*) FROM images
            WHERE doc_id = d.doc_id AND image_kind = 'page_render') AS renders,
           (SELECT count(*) FROM embedded WHERE doc_id = d.doc_id) AS embedded_images,
           (SELECT coalesce(sum(octet_length(image_bytes)), 0) FROM images
            WHERE doc_id = d.doc_id)::BIGINT AS image_bytes_total
    FROM (SELECT doc_id FROM pdf_pages UNION SELECT doc_id FROM pdf_images) d
    LEFT JOIN files USING (doc_id)
"""

LAYER_INTEGRITY_AUDIT = f"""{WITH_LAYERS},
    page_list AS (
        SELECT doc_id, page_num, count(*) AS copies,
               bool_or(coalesce(page_text_len, 0) <> coalesce(length(page_text_raw), 0)) AS wrong,
               (SELECT count(*) FROM images i
                WHERE i.doc_id = p.doc_id AND i.page_num = p.page_num
                  AND image_kind = 'page_render') AS renders
        FROM pdf_pages p GROUP BY doc_id, page_num
    ),
    findings AS (
        SELECT doc_id, 'repeated_page' AS problem FROM page_list WHERE copies > 1
        UNION ALL SELECT doc_id, 'wrong_length' FROM page_list WHERE wrong
        UNION ALL SELECT doc_id, 'page_without_file' FROM page_list ANTI JOIN files USING (doc_id)
        UNION ALL SELECT doc_id, 'page_without_render' FROM page_list WHERE renders = 0
        UNION ALL SELECT doc_id, 'several_renders' FROM page_list WHERE renders > 1
        UNION ALL SELECT doc_id, 'repeated_image' FROM images WHERE copies > 1
        UNION ALL SELECT doc_id, 'image_without_page'
                  FROM images ANTI JOIN page_list USING (doc_id, page_num)
        UNION ALL SELECT doc_id, 'image_without_bytes'
                  FROM images WHERE coalesce(octet_length(image_bytes), 0) = 0
    )
    SELECT doc_id, problem, count(*) AS cases FROM findings GROUP BY ALL
"""

IMAGE_FILE_EXPORT = f"""{WITH_LAYERS}
    SELECT relative_path, count(*) AS source_rows,
           arg_max(octet_length(image_bytes), image_id) AS n_bytes,
           arg_max(sha256(image_bytes), image_id) AS bytes_sha256
    FROM linked_images WHERE image_bytes IS NOT NULL AND page_num IS NOT NULL
    GROUP BY relative_path
"""

IMAGE_BLOB_UPLOAD = """
    SELECT doc_id, page_num, image_id, image_kind, image_name, image_mime,
           coalesce(width, 0) AS width, coalesce(height, 0) AS height,
           CASE WHEN image_bytes IS NOT NULL THEN concat_ws(
               '/', 'https://kbstore.blob.example.net/images/pdf_extracted_images',
               doc_id, coalesce(image_kind, 'None'), coalesce(image_name, 'None')
           ) END AS image_url,
           image_bytes IS NOT NULL AS upload_ok,
           CASE WHEN image_bytes IS NULL THEN 'image_bytes is null' END AS error
    FROM pdf_images
"""

IMAGE_SIZE_BOUNDS = """
    SELECT image_id, width, height,
           if(known, greatest(width::BIGINT * 2000 // divisor, 1), NULL)::INT AS fit_width,
           if(known, greatest(height::BIGINT * 2000 // divisor, 1), NULL)::INT AS fit_height,
           if(known, divisor > 2000, NULL) AS resized
    FROM (
        SELECT DISTINCT image_id, width, height, width >= 1 AND height >= 1 AS known,
               greatest(width, height, 2000) AS divisor
        FROM pdf_images
    )
"""

IMAGE_FORMAT_REPORT = f"""
    SELECT extension, mime, count(*) AS images,
           count(*) FILTER (image_bytes IS NULL) AS without_bytes,
           count(*) FILTER (image_mime IS DISTINCT FROM mime) AS mime_mismatches,
           coalesce(sum(octet_length(image_bytes)), 0)::BIGINT AS total_bytes
    FROM (
        SELECT DISTINCT *, coalesce({_EXTENSION}, 'bin') AS extension,
               CASE WHEN extension = 'png' THEN 'image/png'
                    WHEN extension IN ('jpg', 'jpeg') THEN 'image/jpeg'
                    ELSE 'application/octet-stream' END AS mime
        FROM pdf_images
    )
    GROUP BY extension, mime
"""
