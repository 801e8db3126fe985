"""The word statistics queries in DuckDB SQL."""

from leafmill.plans.shared_sql import clean_line_sql

WITH_WORDS = f"""
    WITH pieces AS (
        SELECT corpus, chapter_id, unnest(string_split({clean_line_sql("line")}, ' ')) AS word
        FROM corpus_lines
    ),
    all_words AS (SELECT * FROM pieces WHERE word <> ''),
    words AS (SELECT * FROM all_words ANTI JOIN stop_words USING (word)),
    counts AS (SELECT corpus, word, count(*) AS frequency FROM words GROUP BY ALL)
"""


def _with_weights(document_col: str) -> str:
    return f"""{WITH_WORDS},
        shares AS (
            SELECT {document_col}, word, count(*) AS occurrences,
                   (sum(count(*)) OVER (PARTITION BY {document_col}))::BIGINT AS total,
                   count(*) OVER (PARTITION BY word) AS holders
            FROM words GROUP BY {document_col}, word
        ),
        weights AS (
            SELECT *, occurrences / total AS tf,
                   ln((SELECT count(DISTINCT {document_col}) FROM words) / holders) AS idf
            FROM shares
        )
    """


CLEAN_LINES = f"""
    SELECT corpus, chapter_id, line_no, {clean_line_sql("line")} AS clean_line FROM corpus_lines
"""

LINE_SLICE = f"""
    SELECT corpus,
           row_number() OVER (PARTITION BY corpus ORDER BY chapter_id, line_no) - 1 AS position,
           chapter_id, line_no, {clean_line_sql("line")} AS clean_line
    FROM corpus_lines QUALIFY position BETWEEN 41 AND 59
"""

WORD_COUNTS = f"""{WITH_WORDS}
    SELECT corpus, word, count(*) AS frequency,
           word IN (SELECT word FROM stop_words) AS is_stop_word
    FROM all_words GROUP BY corpus, word
"""

TOP_WORDS_PER_CORPUS = f"""{WITH_WORDS}
    SELECT corpus,
           (row_number() OVER (PARTITION BY corpus ORDER BY frequency DESC, word))::INT AS rank,
           word, frequency
    FROM counts QUALIFY rank <= 10
"""

TOP_WORDS_OVERALL = f"""{WITH_WORDS}
    SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word,
           count(*) AS frequency, count(DISTINCT corpus) AS corpora
    FROM all_words GROUP BY word QUALIFY rank <= 10
"""

CORPUS_COMPARISON = f"""{WITH_WORDS}
    SELECT corpus, line_count, count(DISTINCT word) AS vocabulary_size, count(word) AS total_words,
           total_words / nullif(vocabulary_size, 0) AS mean_frequency
    FROM (SELECT corpus, count(*) AS line_count FROM corpus_lines GROUP BY corpus)
    LEFT JOIN words USING (corpus) GROUP BY corpus, line_count
"""

LOG_FREQUENCY_HISTOGRAM = f"""{WITH_WORDS},
    ranges AS (
        SELECT corpus, if(min(frequency) = max(frequency), 0.5, 0) AS margin,
               log10(min(frequency)) - margin AS low, log10(max(frequency)) + margin AS high
        FROM counts GROUP BY corpus
    ),
    placed AS (
        SELECT corpus, word,
               least(floor(10 * (log10(frequency) - low) / (high - low) + 1e-9), 9)::INT AS bin
        FROM counts JOIN ranges USING (corpus)
    ),
    bins AS (SELECT *, unnest(range(10))::INT AS bin FROM ranges)
    SELECT corpus, bin, low + (high - low) * bin / 10 AS bin_low,
           low + (high - low) * (bin + 1) / 10 AS bin_high, count(word) AS words
    FROM bins LEFT JOIN placed USING (corpus, bin) GROUP BY ALL
"""

RARE_WORD_SHARE = f"""{WITH_WORDS}
    SELECT corpus, count(word) AS vocabulary_size,
           count(word) FILTER (frequency < 5) AS rare_words,
           rare_words / nullif(vocabulary_size, 0) AS rare_share
    FROM (SELECT DISTINCT corpus FROM corpus_lines) LEFT JOIN counts USING (corpus)
    GROUP BY corpus
"""

TERM_FREQUENCY = f"""{_with_weights("chapter_id")}
    SELECT chapter_id, word, occurrences, total AS chapter_words, tf FROM weights
"""

INVERSE_DOCUMENT_FREQUENCY = f"""{_with_weights("chapter_id")}
    SELECT DISTINCT word, holders AS chapters, idf FROM weights
"""

TF_IDF = f"""{_with_weights("chapter_id")}
    SELECT chapter_id, word, occurrences, tf * idf AS tf_idf FROM weights
"""

CHAPTER_KEYWORDS = f"""{_with_weights("chapter_id")}
    SELECT chapter_id,
           (row_number() OVER (
               PARTITION BY chapter_id ORDER BY round(tf * idf, 9) DESC, word
           ))::INT AS rank,
           word, tf * idf AS tf_idf
    FROM weights QUALIFY rank <= 5
"""

CORPUS_DISTINCTIVE_WORDS = f"""{_with_weights("corpus")}
    SELECT corpus,
           (row_number() OVER (
               PARTITION BY corpus ORDER BY round(tf * idf, 9) DESC, word
           ))::INT AS rank,
           word, occurrences AS frequency, holders AS corpora, tf * idf AS score
    FROM weights QUALIFY rank <= 10
"""

CORPUS_VOCABULARY_OVERLAP = f"""{WITH_WORDS},
    sizes AS (
        SELECT corpus, count(*) AS size, sqrt(sum(frequency * frequency)) AS norm
        FROM counts GROUP BY corpus
    ),
    common AS (
        SELECT a.corpus AS first, b.corpus AS second, count(*) AS size,
               sum(a.frequency * b.frequency) AS dot
        FROM counts a JOIN counts b ON a.word = b.word AND a.corpus < b.corpus GROUP BY ALL
    )
    SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, coalesce(common.size, 0) AS shared_words,
           a.size - shared_words AS only_a, b.size - shared_words AS only_b,
           shared_words / (shared_words + only_a + only_b) AS jaccard,
           coalesce(dot, 0) / (a.norm * b.norm) AS cosine
    FROM sizes a JOIN sizes b ON a.corpus < b.corpus
    LEFT JOIN common ON common.first = a.corpus AND common.second = b.corpus
"""
