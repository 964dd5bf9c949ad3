"""Upsert of certificate and score deliveries into a stored fact.

A later delivery only carries larger ``line_no`` values, so for every number the
first row ever delivered keeps winning. Three lasting tables hold what that takes:

* ``fatos_cdas``      the fact;
* ``seen_numbers``    every certificate number already delivered, including
                      those whose first row was negative and never became a fact;
* ``probabilidades``  the staged first score per number (a NULL score counts).

New numbers go into new files. A fact row without any earlier score gains the
first new score of its number; only the files that hold such rows are written
again, all others stay. The three tables change in one commit, so the fact always
equals a full build over the deliveries merged so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.plans import staging
from arrears.plans.load import conform
from arrears.plans.warehouse import build_fact
from arrears.schemas import STAGING, WAREHOUSE
from arrears.session import stored
from arrears.sources.lasting import LastingTables, Snapshot

FACT, SEEN, SCORES = "fatos_cdas", "seen_numbers", "probabilidades"
SEEN_SCHEMA = T.StructType([T.StructField("numCDA", T.LongType())])


def read_fact(tables: LastingTables, snapshot: Snapshot | None = None) -> DataFrame:
    return tables.read(snapshot or tables.current(), FACT, WAREHOUSE[FACT])


def _files_that_gain(fact: DataFrame, gained: DataFrame) -> set[str]:
    """Names of the fact's files that hold rows without a score for which one came. At most all file names are collected."""
    lacking = fact.where("prob_recuperacao IS NULL").select("num_cda", F.col("_metadata.file_path").alias("path"))
    paths = lacking.join(gained, "num_cda", "left_semi").select("path").distinct().collect()
    return {"/".join(r.path.rsplit("/", 2)[-2:]) for r in paths}


def merge_delivery(tables: LastingTables, certificate_feed: DataFrame, score_feed: DataFrame, crosswalk: DataFrame) -> Snapshot:
    """Merges a delivery whose lines follow all earlier ones; the first one builds the tables.

    Merging the same delivery again changes no row.
    """
    seen = tables.current()
    fact, numbers = read_fact(tables, seen), tables.read(seen, SEEN, SEEN_SCHEMA)
    scores = tables.read(seen, SCORES, STAGING[SCORES])
    certificates = stored(staging.stage_certificates(certificate_feed, crosswalk).join(numbers, "numCDA", "left_anti"), "new-certificates")
    score_files = tables.write(conform(staging.stage_scores(score_feed).join(scores.select("numCDA"), "numCDA", "left_anti"), STAGING[SCORES]))
    new_scores = tables.open(score_files, STAGING[SCORES])

    gained = new_scores.where("probRecuperacao IS NOT NULL").select(F.col("numCDA").alias("num_cda"), F.col("probRecuperacao").alias("gained"))
    changed = _files_that_gain(fact, gained) if seen.files.get(FACT) else set()
    rewritten = tables.open([name for name in seen.files.get(FACT, []) if name in changed], WAREHOUSE[FACT]).join(gained, "num_cda", "left")
    # Scores that came earlier, NULL ones included, are left out of the new ones, so no known score changes.
    rewritten = rewritten.withColumn("prob_recuperacao", F.coalesce("prob_recuperacao", "gained")).drop("gained")
    rows = rewritten.unionByName(build_fact(certificates, scores.unionByName(new_scores)))
    # Narrow ranges of numbers, so that lookups and later merges touch few files.
    files = tables.write(conform(rows, WAREHOUSE[FACT]).repartitionByRange("num_cda").sortWithinPartitions("num_cda"))
    return tables.commit(seen, {
        FACT: [*(name for name in seen.files.get(FACT, []) if name not in changed), *files],
        SEEN: [*seen.files.get(SEEN, []), *tables.write(certificates.select("numCDA"))],
        SCORES: [*seen.files.get(SCORES, []), *score_files],
    })
