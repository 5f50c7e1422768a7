"""Licence notices in documents, by Dice coefficient over word bigrams.

Every line and paragraph is normalised and compared with the templates whose
size allows the wanted similarity, found by a join on the number of bigrams.
Only DataFrame functions are used, and only matches are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.common import read_documents, text_or_empty

#: Short notices by which texts and pages state their licence, by SPDX identifier where there is one.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related rights to this work.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "all-rights-reserved": ("All rights reserved.",),
}


def template_bigrams(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words, letters in lower case and everything but letters and digits a space."""
    plain = F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " "))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit("(?<![^ ])(?=([^ ]+ [^ ]+))"), F.lit(1)))


def licence_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, similarity: float = 0.8) -> DataFrame:
    """The licence notices of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per distinct line or paragraph that reaches ``similarity`` with a template:
    ``doc_id``, ``licence`` (the most similar template's, on ties the last by
    name), ``dice`` and the ``notice`` itself.  Documents without a notice,
    null and empty texts give no rows.  Templates need two words or more.
    """
    spread = (2 - similarity) / similarity  # 2 * min(a, b) / (a + b) >= similarity bounds the ratio of sizes
    templates = [(name, template_bigrams(text)) for name, texts in notices.items() for text in texts]
    constant = F.array(*(F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, bigrams)).alias("template")) for name, bigrams in templates))
    known = docs.sparkSession.range(1).select(F.inline(constant)).withColumn("t", F.size("template"))
    # One to spare on both sides, since the bounds are rounded; the exact test follows the join.
    sizes = F.sequence(F.greatest(F.ceil(F.col("t") / spread).cast("int") - 1, F.lit(1)), F.floor(F.col("t") * spread).cast("int") + 1)
    known = known.withColumn("size", F.explode(sizes))

    text = text_or_empty()
    parts = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, "\n\\s*\n")))
    lines = docs.select("doc_id", F.explode(parts).alias("notice")).withColumn("bigrams", _bigrams(F.col("notice")))
    pairs = lines.withColumn("size", F.size("bigrams")).join(F.broadcast(known), "size")
    dice = 2 * F.size(F.array_intersect("bigrams", "template")) / (F.col("size") + F.col("t"))
    alike = pairs.select("doc_id", "notice", "licence", dice.alias("dice")).where(F.col("dice") >= similarity)
    best = alike.groupBy("doc_id", "notice").agg(F.max(F.struct("dice", "licence")).alias("best"))
    return best.select("doc_id", "best.licence", "best.dice", "notice")


def documents_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return licence_notices(read_documents(spark, tables_dir))
