"""The lasting history of certificates: the state of each one in every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.operators.quality import check_not_null, check_unique
from arrears.plans.load import LoadError, conform
from arrears.schemas import REQUIRED, STAGING
from arrears.sources.lasting import LastingTables, Snapshot

TABLE = "certificate_history"
SCHEMA = T.StructType([T.StructField("delivery", T.IntegerType()), *STAGING["cda"].fields])


def append_delivery(tables: LastingTables, delivery: int, staged: DataFrame) -> Snapshot:
    """Appends the staged certificates of one delivery to the history, columns matched by name.

    Fails, and leaves the history as it was, if a certificate occurs twice in the delivery or is already stored for it, or
    if a required value is missing. A balance with more than 13 integer digits counts as missing. Rows are checked as
    they were written, so a check never sees other rows than the table gets.
    """
    seen = tables.current()
    files = tables.write(conform(staged.withColumn("delivery", F.lit(delivery)), SCHEMA))
    written = tables.open(files, SCHEMA)
    # Files of other deliveries are skipped by their statistics.
    stored = tables.read(seen, TABLE, SCHEMA).where(F.col("delivery") == delivery).select("numCDA")
    again = written.join(stored, "numCDA", "left_semi").agg(F.count(F.lit(1)).alias("rows"), F.min("numCDA").cast("string").alias("value"))
    found = (
        check_unique(written, ["delivery", "numCDA"], TABLE)
        .unionByName(check_not_null(written, REQUIRED["cda"], TABLE))
        .unionByName(again.where("rows > 0").select(F.lit(TABLE).alias("table_name"), F.lit("already stored").alias("rule"), "value", "rows"))
        .limit(20)
        .collect()
    )
    if found:
        raise LoadError(f"delivery {delivery} was not appended: {'; '.join(f'{r.rule} {r.value} x{r.rows}' for r in found)}")
    return tables.commit(seen, {TABLE: [*seen.files.get(TABLE, []), *files]})


def read_history(tables: LastingTables) -> DataFrame:
    return tables.read(tables.current(), TABLE, SCHEMA)
