"""Both change feeds applied continuously to the operational tables.

Requests count in (requested_at, request_id) order across both feeds, whatever order they arrive in. Every micro-batch ends
with a state: the tables after all requests so far, and the last of these. The next batch goes on from the newest state that
is older than its own first request, and decides again what came after that state. So late requests cost more, but the
result is that of one run over everything. Requests are kept in a log for this; the last few states are remembered, and
before these there are always the original tables.

A state counts once its entry is written, which is the last step of a batch. A batch that was stopped is decided anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.change_feed import ENTITIES, apply_settled, settle_feed
from larder.schemas import RAW
from larder.session import cut_lineage
from larder.sources.raw import stream_raw
from larder.sources.store import complete_versions, new_version, write_table

STATES_KEPT = 8
STATE = "batch_id long, last struct<at: timestamp_ntz, id: bigint>, tables map<string, string>, results array<string>"
LOGGED = T.StructType([*RAW["change_requests"], T.StructField("batch_id", T.LongType())])
FEEDS = ("change_requests", "backoffice_requests")


def _states(spark: SparkSession, store: str) -> list[Row]:
    """The remembered states, oldest first."""
    versions = complete_versions(spark, f"{store}/states")
    return spark.read.schema(STATE).parquet(versions[0]).orderBy("last").collect() if versions else []


def _affected(requests: DataFrame) -> set[str]:
    """The tables that requests may change; deletes of users and restaurants reach all below them."""
    kinds = requests.select("entity", "action").distinct().filter(F.col("entity").isin(*ENTITIES.values())).collect()
    if any(r["action"] == "delete" and r["entity"] in ("user", "restaurant") for r in kinds):
        return {*ENTITIES}
    return {name for name, entity in ENTITIES.items() if entity in {r["entity"] for r in kinds}}


def apply_requests_batch(spark: SparkSession, batch: DataFrame, batch_id: int, originals: dict[str, DataFrame], store: str) -> None:
    """Log the requests of one micro-batch and bring the tables up to date."""
    write_table(batch.withColumn("batch_id", F.lit(batch_id)), f"{store}/requests", partition_by=("batch_id",), dynamic=True)
    log = spark.read.schema(LOGGED).parquet(f"{store}/requests").filter(F.col("batch_id") <= batch_id)
    log = log.withColumn("k", F.struct(F.col("requested_at").alias("at"), F.col("request_id").alias("id")))
    first, last = log.agg(F.min(F.when(F.col("batch_id") == batch_id, F.col("k"))), F.max("k")).first()
    if first is None:
        return
    states = [s for s in _states(spark, store) if s["batch_id"] < batch_id and s["last"] < first]
    start = states[-1] if states else None
    later = log if start is None else log.filter(F.col("k") > F.struct(F.lit(start["last"]["at"]).cast("timestamp_ntz").alias("at"),
                                                                       F.lit(start["last"]["id"]).alias("id")))
    requests = cut_lineage(later.drop("k", "batch_id").dropDuplicates(["request_id"]))
    tables = originals if start is None else {name: spark.read.parquet(path) for name, path in start["tables"].items()}
    settled, folder = settle_feed(requests, tables), new_version(f"{store}/tables")
    write_table(settled.results, f"{folder}/results")
    paths = dict(start["tables"]) if start else {}
    changed = _affected(requests) if start else {*ENTITIES}
    for name, table in apply_settled(settled, tables).items():
        if name in changed:
            paths[name] = f"{folder}/{name}"
            write_table(table, paths[name])
    state = (batch_id, last, paths, [*(start["results"] if start else []), f"{folder}/results"])
    kept = [tuple(s) for s in states[-STATES_KEPT + 1:]] + [state]
    write_table(spark.createDataFrame(kept, STATE).coalesce(1), new_version(f"{store}/states"))


def current_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables after all requests read so far; none before the first."""
    states = _states(spark, store)
    return {name: spark.read.parquet(path) for name, path in states[-1]["tables"].items()} if states else {}


def run_change_feed(spark: SparkSession, source_dir: str, originals: dict[str, DataFrame], store: str) -> DataFrame:
    """Apply what has arrived in both feeds to the ``originals``; return ``(request_id, applied, reason)`` of all requests."""
    arriving = stream_raw(spark, source_dir, FEEDS[0]).unionByName(stream_raw(spark, source_dir, FEEDS[1]))
    query = (arriving.writeStream.foreachBatch(lambda df, batch_id: apply_requests_batch(spark, df, batch_id, originals, store))
             .option("checkpointLocation", f"{store}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    states = _states(spark, store)
    schema = "request_id bigint, applied boolean, reason string"
    return spark.read.schema(schema).parquet(*states[-1]["results"]) if states else spark.createDataFrame([], schema)
