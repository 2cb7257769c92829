"""Reference licences for the scanner, either built in or loaded from a user-supplied folder."""

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    regexp_replace,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifiers mapped to the aliases used in licence notices.
_LICENCE_ALIASES = {
    "MIT": [],
    "ISC": [],
    "Unlicense": [],
    "Zlib": [],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}

# Versioned licences as (SPDX identifier prefix, full name, versions).
_LICENCE_FAMILIES = [
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("CC-BY", "Creative Commons Attribution", ["3.0", "4.0"]),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
]

# One-line notices follow the template "<subject> <verb> <article> <licence name> <ending>".
_SUBJECTS = ["", "This work is", "This project is", "This software is", "This file is"]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "the", "a", "the terms of the"]
_ENDINGS = ["", "License", "International License"]


def builtin_licences(spark: SparkSession) -> DataFrame:
    """Return short licence texts and standard headers (titled or not), plus one-line notices."""
    names = [
        (licence, name)
        for licence, aliases in _LICENCE_ALIASES.items()
        for name in (licence, *aliases)
    ]
    for prefix, family, versions in _LICENCE_FAMILIES:
        names += [
            (f"{prefix}-{version}", f"{name} {version_label} {version_number}")
            for version in versions
            for version_number in {version, version.removesuffix(".0")}
            for name in (prefix, family)
            for version_label in ("", "version")
        ]
    texts = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for file in files("skyledger.llm").joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        titles = ("", f"{licence} License", f"The {licence} License ({licence})")
        texts += [(licence, f"{title}\n{text}") for title in titles]
    identifiers = sorted({licence for licence, _ in names + texts})
    texts += [
        (licence, f"SPDX-License-Identifier: {licence}") for licence in identifiers
    ]

    openings = [f"{s} {v} {a}" for s in _SUBJECTS for v in _VERBS for a in _ARTICLES]
    notices = (
        _table(spark, names)
        .withColumn("opening", explode(lit(openings)))
        .withColumn("ending", explode(lit(_ENDINGS)))
        .select("licence", concat_ws(" ", "opening", "text", "ending").alias("text"))
    )
    return _table(spark, texts).union(notices)


def long_licence_digests(spark: SparkSession) -> DataFrame:
    """Return ``licence, digest`` for long licences, such as the GPL, whose text is not bundled."""
    lines = (
        files("skyledger.llm")
        .joinpath("long_licences.sha256")
        .read_text("utf-8")
        .splitlines()
    )
    rows = [tuple(line.split()[:2]) for line in lines if not line.startswith("#")]
    return _table(spark, rows).toDF("licence", "digest")


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files named ``<licence>.txt``, such as the texts of the SPDX licence list."""
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt").select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence"),
        col("value").alias("text"),
    )


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    pairs = from_json(lit(json.dumps(rows)), "array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    return exploded.selectExpr("pair[0] AS licence", "pair[1] AS text")
