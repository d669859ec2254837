"""Word jobs over lines of plain-text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators import etl
from eddy.tables import read_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each line, split on single spaces with Java rules."""
    lines = read_table(spark, data_dir, "text_lines")
    return etl.tokenize(lines, "line", ["line_id"])


# Java split(" ") rules in DuckDB: "" -> [""], only spaces -> [], else split the right-trimmed line.
TOKENS_SQL = """
WITH t AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS words FROM text_lines)
SELECT line_id, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word FROM t
"""
TOKENIZE_LINES_SQL = TOKENS_SQL


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all lines, case-sensitive."""
    return etl.word_count(tokenize_lines(spark, data_dir))


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word"


def word_count_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each token in file order (line_id, pos), that word's running count."""
    tokens = tokenize_lines(spark, data_dir)
    return etl.word_count_trace(tokens, ["line_id", "pos"]).select("line_id", "pos", "word", "n")


WORD_COUNT_TRACE_SQL = f"""
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM ({TOKENS_SQL})
"""
