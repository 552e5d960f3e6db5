"""Note text: line counts, keyword lines and word frequencies over raw lines.

Input is ``note_lines`` (``line_id, source, line_no, value``).  Tokens are the pieces
of a Java-style ``split(" ")`` (see :func:`tablewise.functions.strings.space_tokens`):
case, punctuation and empty tokens are kept, and no Unicode normalisation happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.strings import space_tokens
from tablewise.operators.groups import join_back
from tablewise.operators.lines import first_value
from tablewise.operators.ordering import top_k
from tablewise.sources.sinks import stored


def line_count(lines: DataFrame) -> DataFrame:
    """One row, ``n_lines``: every line, blank and repeated ones included."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def first_line(lines: DataFrame) -> DataFrame:
    """One row, ``value``: the line with the smallest ``line_id``; none if empty."""
    return first_value(lines, "line_id")


def lines_containing(lines: DataFrame, needle: str = "Java") -> DataFrame:
    """Every line holding ``needle`` as a case-sensitive substring, unchanged."""
    return lines.filter(F.col("value").contains(needle)).select("value")


def keyword_line_counts(lines: DataFrame, needles: Sequence[str] = ("Java", "the")) -> DataFrame:
    """Per needle, the number of lines containing it (lines, not occurrences).

    All needles are counted in one pass over the lines; a needle found nowhere
    gives 0.
    """
    counts = lines.agg(
        *[F.count_if(F.col("value").contains(n)).alias(f"_c{i}") for i, n in enumerate(needles)]
    )
    return keyword_counts_from_figures(counts, needles)


def max_tokens_per_line(lines: DataFrame) -> DataFrame:
    """One row, ``max_tokens``: the largest token count of any line (null if none)."""
    return lines.agg(F.max(F.size(space_tokens("value"))).alias("max_tokens"))


def line_figures(lines: DataFrame, needles: Sequence[str] = ("Java", "the")) -> DataFrame:
    """One row with every whole-text figure, computed in a single pass: ``n_lines``,
    ``max_tokens`` and ``_c<i>`` (lines containing ``needles[i]``)."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.size(space_tokens("value"))).alias("max_tokens"),
        *[F.count_if(F.col("value").contains(n)).alias(f"_c{i}") for i, n in enumerate(needles)],
    )


def keyword_counts_from_figures(
    figures: DataFrame, needles: Sequence[str] = ("Java", "the")
) -> DataFrame:
    """:func:`keyword_line_counts` from the row of :func:`line_figures`."""
    return figures.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("keyword"), F.col(f"_c{i}").alias("n_lines"))
                    for i, n in enumerate(needles)
                ]
            )
        )
    )


def _tokens(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(space_tokens("value")).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return _tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def file_word_scores(lines: DataFrame) -> DataFrame:
    """How strongly each word marks out each file: frequent in it, rare in the others.

    Per file (``source``) and word in it: ``n`` occurrences, ``n_files`` that hold the word and
    ``score = n * ln(files / n_files)``.  Files without any word count as files; the empty
    token is no word.
    """
    words = lines.select("source", F.explode(space_tokens("value")).alias("word"))
    counts = stored(
        words.filter("word <> ''").groupBy("source", "word").agg(F.count(F.lit(1)).alias("n")),
        "word_counts",
    )
    files = lines.agg(F.count_distinct("source")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    return join_back(counts, spread, ["word"]).select(
        "source", "word", "n", "n_files", (F.col("n") * F.log(files / F.col("n_files"))).alias("score")
    )


def word_lookup(lines: DataFrame, word: str = "Java") -> DataFrame:
    """The count of one exact token; no row when it does not occur.

    Tokens are filtered before counting, so only matching tokens are aggregated.
    """
    return (
        _tokens(lines)
        .filter(F.col("word") == word)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def words_with_count(lines: DataFrame, n: int = 3) -> DataFrame:
    """Every token occurring exactly ``n`` times."""
    return word_counts(lines).filter(F.col("n") == n)


def word_or_count(lines: DataFrame, word: str = "Java", n: int = 2) -> DataFrame:
    """The given token together with every token occurring exactly ``n`` times."""
    return word_counts(lines).filter((F.col("word") == word) | (F.col("n") == n))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in code-point order."""
    return top_k(word_counts(lines), [F.col("n").desc(), F.col("word").asc()], k)


# --- DuckDB statements of the same results, over the raw table ``note_lines`` ---

_TOKENS = """
WITH tok AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM note_lines
),
wc AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
"""

LINE_COUNT_SQL = "SELECT count(*) AS n_lines FROM note_lines"

FIRST_LINE_SQL = "SELECT value FROM note_lines ORDER BY line_id LIMIT 1"

LINES_CONTAINING_SQL = "SELECT value FROM note_lines WHERE contains(value, 'Java')"

KEYWORD_LINE_COUNTS_SQL = """
SELECT 'Java' AS keyword, count(*) FILTER (WHERE contains(value, 'Java')) AS n_lines FROM note_lines
UNION ALL
SELECT 'the', count(*) FILTER (WHERE contains(value, 'the')) FROM note_lines
"""

MAX_TOKENS_PER_LINE_SQL = """
SELECT CAST(max(CASE WHEN value = '' THEN 1
                     WHEN regexp_full_match(value, ' +') THEN 0
                     ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS INTEGER) AS max_tokens
FROM note_lines
"""

WORD_COUNTS_SQL = _TOKENS + "SELECT word, n FROM wc"

WORD_LOOKUP_SQL = _TOKENS + "SELECT word, n FROM wc WHERE word = 'Java'"

WORDS_WITH_COUNT_SQL = _TOKENS + "SELECT word, n FROM wc WHERE n = 3"

WORD_OR_COUNT_SQL = _TOKENS + "SELECT word, n FROM wc WHERE word = 'Java' OR n = 2"

TOP_WORDS_SQL = _TOKENS + "SELECT word, n FROM wc ORDER BY n DESC, word ASC LIMIT 20"

TEXT_ROUNDTRIP_SQL = "SELECT value FROM note_lines"

NOTES_RUN_SQL = _TOKENS + """
SELECT * FROM (VALUES
  ('line_count', 1),
  ('first_line', (SELECT least(1, count(*)) FROM note_lines)),
  ('lines_containing', (SELECT count(*) FROM note_lines WHERE contains(value, 'Java'))),
  ('keyword_line_counts', 2),
  ('max_tokens', 1),
  ('word_counts', (SELECT count(*) FROM wc)),
  ('word_lookup', (SELECT count(*) FROM wc WHERE word = 'Java')),
  ('words_with_count', (SELECT count(*) FROM wc WHERE n = 3)),
  ('word_or_count', (SELECT count(*) FROM wc WHERE word = 'Java' OR n = 2))
) AS t(output, n_rows)
"""

FILE_WORD_SCORES_SQL = """
WITH tokens AS (
  SELECT source, unnest(string_split(value, ' ')) AS word FROM note_lines
),
counts AS (SELECT source, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY source, word)
SELECT source, word, n, count(*) OVER (PARTITION BY word) AS n_files,
       n * ln((SELECT count(DISTINCT source) FROM note_lines)::DOUBLE
              / count(*) OVER (PARTITION BY word)) AS score
FROM counts
"""
