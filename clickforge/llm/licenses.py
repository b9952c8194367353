"""License statements in texts, found by votes for diagonals.

Templates are short license statements. All neighbouring word pairs of a text
are joined to the places of the same pair in the templates. A match votes for
its diagonal: the text's word number minus the template's. A verbatim statement
gathers all its votes on one diagonal; a statement with a word more or less
spreads them over neighbouring diagonals, which are merged. Where enough
different pairs of a template were found, the words there are compared with the
template's in order. A few may be changed; short statements, which often differ
from each other in one word only, may just have a word put in.

Words are runs of ASCII digits, letters (case ignored) and non-ASCII
characters. Null and empty texts have no words and no labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.tables import table

#: Phrases that must stand word for word.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Statements that may differ in a few words.
STATEMENTS = [
    ("agpl", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "subject to the terms of the mozilla public license"),
]
#: A statement may have one change for every so many words, one at least. Below ``LONG`` words a change is a word put in.
WORDS_A_CHANGE, LONG = 6, 8
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession, phrases: list[tuple[str, str]] = PHRASES, statements: list[tuple[str, str]] = STATEMENTS) -> DataFrame:
    """Every word pair of every template with its place: one small row each."""
    rows = []
    for number, (label, template) in enumerate([*phrases, *statements]):
        words = template.split()
        exact = number < len(phrases)
        changes = 0 if exact else max(1, len(words) // WORDS_A_CHANGE)
        rows += [(number, label, exact, len(words) - 1, changes, words, at, *pair) for at, pair in enumerate(zip(words, words[1:]))]
    pairs = spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, changes int, wording array<string>, at int, word string, following string")
    return pairs.withColumn("pair", F.xxhash64("word", "following")).withColumn("sought", _letters(F.col("wording"), F.col("wording")))


def _letters(words: Column, wording: Column) -> Column:
    """A letter for each word: its first place in the template, or ``@`` if it isn't there."""
    return F.array_join(F.transform(words, lambda w: F.char(F.lit(64) + F.coalesce(F.array_position(wording, w), F.lit(0)))), "")


def _changed_words(near: Column) -> Column:
    """The fewest changes that lead from the template to a stretch of ``near``; null if they are too many."""
    size, most = F.col("pairs") + 1, F.col("changes")

    def changes(start: Column, length: Column) -> Column:
        found = F.levenshtein(F.substr(near, start, length), F.col("sought"))
        return F.when((found <= most) & ((size >= LONG) | (found == length - size)), found)

    return F.array_min(F.flatten(F.transform(F.sequence(F.lit(1), 2 * most + 1), lambda start: F.transform(
        F.sequence(size - most, size + most), lambda length: changes(start, length)))))


def scan_licenses(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``n_words``, the phrases' places and all labels found, with the best span's score."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BREAKS), "")
    split = docs.select(F.col(key).alias("doc"), words.alias("words"))
    pairs = split.select("doc", "words", F.posexplode_outer(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))).alias("place", "pair"))
    same = ((F.col("p.pair") == F.col("t.pair")) & (F.get("words", F.col("place")) == F.col("t.word"))
            & (F.get("words", F.col("place") + 1) == F.col("t.following")))
    # The templates are a fixed list of a few hundred word pairs. A text's first pair stays so that no text is lost.
    start = F.col("place") - F.col("at")
    around = F.transform(F.sequence(start - F.col("changes"), start + F.col("pairs") + 2 * F.col("changes")), lambda i: F.get("words", i))
    template = ["template", "label", "exact", "pairs", "changes", "sought"]
    votes = (pairs.alias("p").join(F.broadcast(templates).alias("t"), same, "left")
             .where(F.col("template").isNotNull() | (F.coalesce("place", F.lit(0)) == 0))
             .select("doc", F.size("words").cast("long").alias("n_words"), *template, "at", start.cast("long").alias("diagonal"),
                     F.when(~F.col("exact"), _letters(around, F.col("wording"))).alias("near")))
    diagonals = (votes.groupBy("doc", "n_words", *template, "diagonal")
                 .agg(F.collect_set("at").alias("places"), F.first("near").alias("near")))
    order = Window.partitionBy("doc", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > F.col("changes"))
    spans = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("_new").over(order))
             .groupBy("doc", "n_words", *template, "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"), F.min("diagonal").alias("start"),
                  F.collect_set("near").alias("near")))
    place = F.col("exact") & (F.col("votes") == F.col("pairs"))
    # A changed word breaks two pairs at most.
    likely = ~F.col("exact") & (F.col("votes") >= F.col("pairs") - 2 * F.col("changes"))
    spans = spans.withColumn("changed", F.when(place, 0).when(likely, F.array_min(F.transform("near", _changed_words))))
    share = 1 - F.col("changed") / (F.col("pairs") + 1)
    label = F.when(F.col("changed").isNotNull(), F.col("label"))
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return (spans.groupBy("doc").agg(
        F.max("n_words").alias("n_words"), F.count_if(place).alias("n_base"), F.min(F.when(place, F.col("start"))).alias("first_word"),
        F.max(F.when(place, F.col("start"))).alias("last_word"), joined(F.when(place, F.col("label"))).alias("base_labels"), joined(label).alias("labels"),
        F.coalesce(F.max(F.when(label.isNotNull(), share)), F.lit(0.0)).alias("score")).withColumnRenamed("doc", key))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license statements of every document."""
    return scan_licenses(table(spark, tables_dir, "documents", "doc_id", "text"), template_pairs(spark))
