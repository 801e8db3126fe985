"""DuckDB SQL fragments shared by multiple queries."""

WHITE_SPACE = r"\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def clean_line_sql(line: str) -> str:
    """Build SQL that removes punctuation from a line, lowercases it and trims whitespace."""
    normalized = f"lower(regexp_replace({line}, '[^A-Za-z0-9{WHITE_SPACE}]', '', 'g'))"
    return (
        f"regexp_replace({normalized}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
    )


def explode_terms_sql(text: str) -> str:
    """Build SQL that tokenizes the text into one row per search term."""
    return rf"lower(unnest(regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+')))"


def windows(table: str, text: str, length: int, overlap: int) -> str:
    """Build SQL that explodes text into sliding windows (``window_index``, ``window_text``)."""
    step = length - overlap
    return f"""
        SELECT * EXCLUDE (flat, start), (start // {step})::INT AS window_index,
               trim(substr(flat, start + 1, {length}), ' ') AS window_text
        FROM (
            SELECT *, unnest(range(0, greatest(length(flat) - {overlap}, 1), {step})) AS start
            FROM (
                SELECT *, trim(regexp_replace({text}, '[{WHITE_SPACE}]+', ' ', 'g'), ' ') AS flat
                FROM {table}
            )
            WHERE flat <> ''
        )
    """


def file_name(path: str) -> str:
    """Build SQL that extracts the last segment of the path."""
    return f"regexp_extract({path}, '[^/]*$')"
