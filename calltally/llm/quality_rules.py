"""Keeps or rejects documents by a table of thresholds on simple text measures.

All measures are Spark expressions over one row, and the table of rules is compiled into the same projection: no
shuffle and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.llm.common import table

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent words of English, French, German and Spanish running text.
STOP_WORDS = ("the be to of and that have with in is it for on as was are by this from a "
              "le la les de et un une des en que est pour dans du au "
              "der die das und ist ein eine mit den von zu im nicht auf "
              "el los las y es una con por para del no se lo").split()

#: Each rule: its name, the measure as SQL over the columns of ``text_measures``, the least and the greatest value
#: that pass (None: no limit).
RULES: list[tuple[str, str, float | None, float | None]] = [
    ("few_words", "n_words", 50, None),
    ("repeated_words", "100 * n_repeat_words / n_words", None, 50),
    ("word_length", "word_chars / n_words", 2, 15),
    ("symbols", "n_symbols / n_words", None, 0.3),
    ("stop_words", "n_stop_words", 2, None),
    ("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
]


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the measures of the column ``text`` to ``docs``; a null text counts as empty, with every measure 0.

    n_words; word_chars (code points in words); n_symbols; n_lines (lines with a word); n_dup_lines (of those, lines
    equal to an earlier one); n_repeat_words (words in three-word windows that occur twice or more, the first
    included); n_stop_words (different frequent words that occur).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = docs.withColumns({
        "_words": F.filter(F.split(text, BLANK), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, "\t\x0b\x0c\r ", "")) > 0),
        "word_chars": F.length(F.translate(text, "\t\n\x0b\x0c\r ", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    })
    windows = whole.withColumn("_windows", F.expr(
        "if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"))
    # Equal windows stand side by side once sorted. Most texts repeat none and skip this.
    ordered = windows.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) < size(_windows), sort_array(transform(_windows, (w, i) -> struct(w, i))), array())"))
    places = ordered.withColumn("_places", F.expr("""
        sort_array(transform(filter(transform(_sorted, (x, i) -> struct(x.i AS i,
            (i > 0 AND x.w = _sorted[greatest(i - 1, 0)].w)
            OR (i < size(_sorted) - 1 AND x.w = _sorted[least(i + 1, size(_sorted) - 1)].w) AS again)), x -> x.again), x -> x.i))"""))
    covered = F.expr("""aggregate(_places, struct(0L AS n, -3 AS last),
        (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n)""")
    return places.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered,
        "n_stop_words": F.size(F.array_intersect("_words", F.array(*map(F.lit, STOP_WORDS)))).cast("long"),
    }).drop("_words", "_lines", "_windows", "_sorted", "_places")


def failed_rules(rules: list[tuple[str, str, float | None, float | None]]) -> Column:
    """The names of the rules that a row breaks. A measure that has no value, such as a share of nothing, breaks none."""
    def broken(sql: str, least: float | None, most: float | None) -> Column:
        value = F.try_divide(*map(F.expr, sql.split(" / "))) if " / " in sql else F.expr(sql)
        return F.coalesce((value < least if least is not None else F.lit(False)) | (value > most if most is not None else F.lit(False)), F.lit(False))
    return F.filter(F.array(*(F.when(broken(*rule), F.lit(name)) for name, *rule in rules)), lambda x: x.isNotNull())


def judge_quality(docs: DataFrame, rules: list[tuple[str, str, float | None, float | None]] = RULES) -> DataFrame:
    """Add the measures, ``failed`` (names of broken rules) and ``kept`` to ``docs``; repeated rows are judged alike.

    Columns of ``docs`` with these names are replaced.
    """
    return text_measures(docs).withColumn("failed", failed_rules(rules)).withColumn("kept", F.size("failed") == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    judged = judge_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("failed", F.array(F.lit("few_words"), F.lit("repeated_words"))).alias("base_failed"), "kept", "failed")
