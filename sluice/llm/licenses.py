"""Licence notices in text, found by diagonals of matching word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Openings of common licence notices, and their labels.
NOTICES = {
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit-text",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2.0",
    "this work is licensed under the gnu general public license version 2": "gpl-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "gnu general public license as published by the free software foundation either version 2 of the license": "gpl-2.0",
    "gnu general public license as published by the free software foundation either version 3 of the license": "gpl-3.0",
    "gnu lesser general public license as published by the free software foundation": "lgpl",
    "gnu affero general public license as published by the free software foundation": "agpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights": "cc0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl-text",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution": "cc",
    "all rights reserved": "all-rights-reserved",
}


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, least: float = 0.8, drift: int = 3) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Each pair of consecutive words is hashed and joined to the places where the
    templates hold that pair; the words themselves confirm a hit.  Hits of one
    template on one diagonal (place in the text minus place in the template)
    belong to one copy of it.  Unbroken runs of hits on diagonals at most
    ``drift`` words apart are merged while each goes on in the template where
    the one before it in the text stopped, since a few words may be added or
    missing.
    A notice counts if the hits cover ``least`` of its pairs, among them all
    that tell licences apart: pairs with a number and the one after "gnu".  A
    phrase counts only if its words stand there exactly.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with ASCII letters in lower case.

    Returns for each row ``doc_id, n_words, n_base`` (places of phrases),
    ``first_word, last_word`` (the first and last of these, in words from 0,
    or null), ``base_labels, labels`` (sorted, joined by commas; ``labels`` has
    those of the notices too) and ``score``, the best cover of a notice or
    phrase.  A null text counts as empty; repeated rows each get theirs.
    """
    spark = docs.sparkSession
    templates = [(i, phrase.split(), label, i < len(PHRASES)) for i, (phrase, label) in enumerate([*PHRASES.items(), *notices.items()])]
    decides = lambda pair: int(pair[0] == "gnu" or any(word.isdigit() for word in pair))
    pairs = spark.createDataFrame([(i, at, *pair, decides(pair)) for i, words, _, _ in templates for at, pair in enumerate(zip(words, words[1:]))],
                                  "template int, at int, one string, two string, decides int")
    pairs = pairs.withColumn("key", F.xxhash64("one", "two"))
    about = spark.createDataFrame([(i, len(words) - 1, sum(map(decides, zip(words, words[1:]))), label, base) for i, words, label, base in templates],
                                  "template int, pairs int, deciding int, label string, base boolean")

    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "").alias("words"))
    rolling = words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(F.col("words").alias("one"), F.expr("slice(words, 2, size(words))").alias("two"))).alias("pos", "pair"))
    # The templates are constants of this module or an argument: a few hundred pairs. One row stays for each text.
    hits = (rolling.select("doc_id", "row", "n_words", "pos", F.col("pair.one").alias("w1"), F.col("pair.two").alias("w2"))
            .withColumn("hash", F.xxhash64("w1", "w2"))
            .join(F.broadcast(pairs), (F.col("hash") == F.col("key")) & (F.col("w1") == F.col("one")) & (F.col("w2") == F.col("two")), "left")
            .where("template is not null or coalesce(pos, 0) = 0"))
    # Diagonals close to each other form a band; in it, each unbroken run of hits is one row.
    order = Window.partitionBy("row", "template").orderBy("diagonal", "at")
    step = F.col("diagonal") - F.lag("diagonal").over(order)
    follows = (step == 0) & (F.col("at") == F.lag("at").over(order) + 1)
    runs = (hits.withColumn("diagonal", F.col("pos") - F.col("at"))
            .withColumn("new_band", F.coalesce(step > drift, F.lit(True)).cast("int"))
            .withColumn("new_run", F.coalesce(~follows, F.lit(True)).cast("int"))
            .withColumn("band", F.sum("new_band").over(order)).withColumn("run", F.sum("new_run").over(order))
            .groupBy("row", "template", "band", "run")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("diagonal").alias("diagonal"),
                 F.count("at").alias("votes"), F.min("at").alias("from"), F.max("at").alias("to"),
                 F.sum("decides").alias("decided"))
            .join(F.broadcast(about), "template", "left"))
    # The runs of a band are one copy of a notice while each goes on where the one before it stopped.
    order = Window.partitionBy("row", "template").orderBy("band", F.col("diagonal") + F.col("from"), "from")
    new = F.coalesce(F.col("base") | (F.col("band") != F.lag("band").over(order)) | (F.col("from") <= F.lag("to").over(order)), F.lit(True))
    copies = (runs.withColumn("new", new.cast("int")).withColumn("copy", F.sum("new").over(order))
              .groupBy("row", "template", "copy")
              .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
                   F.first("base").alias("base"), (F.sum("decided") == F.first("deciding")).alias("decided"), F.min("diagonal").alias("start"), (F.sum("votes") / F.first("pairs")).alias("cover")))
    phrase = F.col("base") & (F.col("cover") == 1)
    sure = phrase | ~F.col("base") & F.col("decided") & (F.col("cover") >= least)
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (copies.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(phrase).alias("base_labels"), joined(sure).alias("labels"), F.coalesce(F.max(F.when(sure, F.col("cover"))), F.lit(0.0)).alias("score"))
        .drop("row"))
