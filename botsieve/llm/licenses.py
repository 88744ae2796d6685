"""License detection using built-in Spark functions.

Each text is split into overlapping windows of word shingles, and MinHash LSH bands are computed per window. Matching
bands identify candidate templates, which are then verified by exact shingle containment. Bands are generated and
looked up within a single stage, so only the few hits are shuffled.
"""

import math
import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.frames import column, document_key
from botsieve.llm.text import joined, shingles, words
from botsieve.operators.joins import LookupTable

WORD_PATTERN = r"[\p{L}\p{N}]+"
LOW_32_BITS = 0xFFFFFFFF

# Phrases that name or grant common licenses, keyed by short license identifier.
LICENSE_NOTICES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "LGPL": ("GNU Lesser General Public License",),
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
    "Proprietary": ("All rights reserved",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters: a window of ``window`` shingles every ``stride`` shingles, and ``rows`` MinHash values per band.

    Every run of up to ``window`` consecutive template shingles is indexed. A window containing such a run of n
    shingles has Jaccard similarity n / window with it, so at least one of b bands matches with probability
    1 - (1 - (n / window) ** rows) ** b. The band count keeps the false negative rate below ``miss_probability``.
    """

    window: int = 8
    stride: int = 6
    rows: int = 1
    miss_probability: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.stride < self.window
            and self.rows > 0
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "need 0 < stride < window, rows > 0 and 0 < miss_probability < 1"
            )

    def bands_for(self, shared_run: int) -> int:
        """Return the number of bands needed to detect ``shared_run`` consecutive template shingles at any offset."""
        min_overlap = min(shared_run, self.window - self.stride + 1, self.window - 1)
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((min_overlap / self.window) ** self.rows))
        )


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return ``LICENSE_NOTICES`` as a DataFrame of templates."""
    rows = [
        F.struct(F.lit(name), F.lit(text))
        for name, texts in LICENSE_NOTICES.items()
        for text in texts
    ]
    return spark.tvf.inline(F.array(*rows)).toDF("license", "text")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    banding: BandingConfig = BandingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row of ``doc_id``, ``license`` and ``containment`` for each license detected in a document.

    ``templates`` has ``license`` and ``text`` columns. Containment is the fraction of a template's distinct shingles
    present in the document; a license is reported if its best template reaches ``min_containment``. Words are
    case-insensitive runs of letters and digits. There are no false positives, and a document that quotes a template,
    or one window overlap of it, is missed with probability at most ``banding.miss_probability``.

    Documents and templates with null, empty or too-short text never match. Duplicate rows are reported once,
    null ids are preserved, and other columns are ignored. Either input may be empty.
    """

    def to_shingles(text: Column, combine: Callable[..., Column] = joined) -> Column:
        return shingles(words(F.lower(text), WORD_PATTERN), shingle_words, combine)

    template_lookup = LookupTable(
        templates.select("license", "text")
        .distinct()
        .select(
            F.monotonically_increasing_id().alias("template"),
            "license",
            F.array_distinct(to_shingles(F.col("text"))).alias("wanted"),
            to_shingles(F.col("text"), F.hash).alias("hashes"),
        )
        .filter("size(wanted) > 0"),
        "template",
    )
    n_bands = banding.bands_for(
        template_lookup.rows.selectExpr("coalesce(min(size(wanted)), 1)").first()[0]
    )
    template_bands = _explode_lsh_bands(
        _build_template_windows(template_lookup.rows, banding), banding, n_bands
    )
    lsh_index = LookupTable(
        template_bands.select("band", "template").distinct(), "band"
    )

    texts = docs.select(
        document_key(id_col, text_col).alias("document"), column(text_col).alias("text")
    )
    windows = _build_text_windows(
        texts.select("document", to_shingles(F.col("text"), F.hash).alias("hashes")),
        banding,
    )
    hits = (
        lsh_index.join_to(_explode_lsh_bands(windows, banding, n_bands), "inner")
        .select("document", "template")
        .distinct()
    )
    candidates = LookupTable(
        hits.groupBy("document").agg(F.collect_list("template").alias("templates")),
        "document",
    )

    candidate_pairs = (
        candidates.join_to(texts, "inner")
        .select("document", "templates", to_shingles(F.col("text")).alias("present"))
        .select("document", "present", F.explode("templates").alias("template"))
    )
    return (
        template_lookup.join_to(candidate_pairs, "inner")
        .groupBy("document", "license")
        .agg(
            F.expr(
                "max(size(array_intersect(present, wanted)) / size(wanted)) AS containment"
            )
        )
        .filter(F.col("containment") >= min_containment)
        .selectExpr("document.id AS doc_id", "license", "containment")
    )


def _build_text_windows(hashed_docs: DataFrame, banding: BandingConfig) -> DataFrame:
    # explode_outer stops Spark from inferring an empty-array filter, which would shingle every text twice.
    starts = F.expr(
        f"explode_outer(sequence(1, greatest(size(hashes), 1), {banding.stride})) AS start"
    )
    return hashed_docs.select("*", starts).selectExpr(
        "document", f"slice(hashes, start, {banding.window}) AS run"
    )


def _build_template_windows(templates: DataFrame, banding: BandingConfig) -> DataFrame:
    return (
        templates.selectExpr(
            "template", "hashes", "explode(sequence(1, size(hashes))) AS start"
        )
        .selectExpr("*", f"explode(sequence(1, {banding.window})) AS length")
        .selectExpr("template", "slice(hashes, start, length) AS run")
    )


def _explode_lsh_bands(
    windows: DataFrame, banding: BandingConfig, n_bands: int
) -> DataFrame:
    """Explode each ``run`` of shingle hashes into one row per ``band``. Odd multipliers permute the 32-bit hashes."""
    rng = random.Random(banding.seed)
    odd_factors = iter(rng.sample(range(1, 2**31, 2), n_bands * banding.rows))
    structs = (
        ", ".join(f"{next(odd_factors)}L" for _ in range(banding.rows))
        for _ in range(n_bands)
    )
    factor_cols = [f"factor_{row}" for row in range(banding.rows)]
    band_factors = F.expr(
        f"inline(array({', '.join(f'struct({struct})' for struct in structs)}))"
    ).alias(*factor_cols)

    # One column per hash lets the minimums use codegen instead of interpreted array functions.
    hash_cols = {
        f"member_{i}": F.get("run", i).cast("long").bitwiseAND(LOW_32_BITS)
        for i in range(banding.window)
    }
    minhashes = (
        f"least({', '.join(f'({name} * {factor}) & {LOW_32_BITS}' for name in hash_cols)})"
        for factor in factor_cols
    )
    band = F.expr(f"shiftleft({factor_cols[0]}, 32) | ({' ^ '.join(minhashes)})")
    exploded = windows.withColumns(hash_cols).drop("run").select("*", band_factors)
    return exploded.withColumn("band", band).drop(*hash_cols, *factor_cols)
