"""License mentions in documents, found by diagonal voting.

All rolling 3-word grams of the documents are joined to the places where license templates have them. Grams
that agree on the offset between document and template lie on one diagonal; votes are counted per
diagonal, neighbouring diagonals are merged, since a word more or less only shifts the rest, and spans with
enough of the template's grams are matches. Where several notices read the same span, the closest one has it. Only joined grams are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
MIN_SHARE = 0.6  # of a template's grams, for a match that isn't word for word
SHIFT = 2  # offsets that far apart still belong together
RIVALS = 8  # notices that begin within so many words of each other are readings of the same span

# Phrases whose places are counted, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Wordings of license notices, by label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "licensed under the apache license version 2 0": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
}


def _templates(docs: DataFrame) -> DataFrame:
    """One row for each gram of each template: a table of fixed size."""
    rows = [(-1, "", False, 0, 1, None)]  # joins the one row that each document has besides its grams
    for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        rows += [(i, label, i < len(PHRASES), k, len(words) - GRAM + 1, " ".join(words[k : k + GRAM])) for k in range(len(words) - GRAM + 1)]
    table = docs.sparkSession.createDataFrame(rows, "template int, label string, phrase boolean, place int, grams int, words string")
    return table.withColumn("gram", F.when(F.col("template") >= 0, F.xxhash64(*[F.split("words", " ")[k] for k in range(GRAM)])).otherwise(0)).drop("words")


def license_mentions(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans)`` per row of ``docs``.

    ``n_base`` counts the places where one of ``PHRASES`` stands word for word, ``first_word`` and
    ``last_word`` are the first and last of their starts. ``labels`` adds the notices found; ``score`` is the
    largest share of a template's grams in a match. ``spans`` lists ``(label, from, to, share)`` in words.
    Null and empty texts have no words and no labels. Every row is judged on its own, repeated or not.
    """
    lower = F.translate(F.coalesce(F.col(text_column), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(lower, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    gram = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(GRAM)])
    grams = F.when(F.size("words") < GRAM, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), F.size("words") - GRAM), gram))
    rolling = texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(F.array(F.lit(0).cast("long")), grams)).alias("at", "gram"))
    found = (
        rolling.join(F.broadcast(_templates(docs)), "gram")
        .filter("(at = 0) = (template = -1)")
        .withColumn("at", F.col("at") - 1)
        .repartition("row")
    )

    diagonals = (
        found.withColumn("diagonal", F.col("at") - F.col("place"))
        .groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "grams", "diagonal")
        .agg(F.count("*").alias("votes"), F.min("at").alias("low"), F.max("at").alias("high"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    joins = F.when(F.col("phrase") | (F.col("template") < 0), False).otherwise(F.col("diagonal") - F.lag("diagonal").over(along) <= SHIFT)
    merged = (
        diagonals.withColumn("joins", F.coalesce(joins, F.lit(False)))
        .withColumn("match", F.sum(F.when(F.col("joins"), 0).otherwise(1)).over(along))
        .groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "grams", "match")
        .agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("grams")))
    )
    base = F.col("phrase") & (F.col("votes") == F.col("grams"))
    close = ~F.col("phrase") & (F.col("template") >= 0) & (F.col("share") >= MIN_SHARE) & (F.col("high") - F.col("low") <= 2 * F.col("grams"))
    around = Window.partitionBy("row").orderBy("low").rangeBetween(-RIVALS, RIVALS)
    merged = merged.withColumn("best", F.max(F.when(close, F.struct("share", "votes", "template"))).over(around))
    match = (F.col("template") >= 0) & (base | (close & (F.col("best.template") == F.col("template"))))
    span = F.struct("label", F.col("low").alias("from"), (F.col("high") + GRAM).alias("to"), "share")
    listed = lambda which: F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))
    return merged.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(match & base, 1)).alias("n_base"),
        F.min(F.when(match & base, F.col("low"))).cast("long").alias("first_word"),
        F.max(F.when(match & base, F.col("low"))).cast("long").alias("last_word"),
        listed(match & base).alias("base_labels"), listed(match).alias("labels"),
        F.coalesce(F.max(F.when(match, F.col("share"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(match, span))).alias("spans"),
    ).drop("row")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """License mentions in all ``documents``."""
    return license_mentions(spark.read.parquet(f"{sf_dir}/documents.parquet"))
