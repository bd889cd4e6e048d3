"""Streaming jobs for FRED responses and macro observations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketloom import schemas
from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.operators.keys import Lookup
from marketloom.plans import ingest
from marketloom.schemas import AMOUNT, BIGINT, DATE, TIMESTAMP_NTZ, TEXT
from marketloom.session import run_in_parallel, get_parallelism
from marketloom.sources.feeds import FRED, REQUEST_PRECEDENCE
from marketloom.sources.tables import Table
from marketloom.streaming.running import StreamJob

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_OBSERVATIONS_SCHEMA = schemas.struct(
    series_id=TEXT, observation_date=DATE, value=AMOUNT
)
_LOADED_REQUESTS_SCHEMA = schemas.struct(
    series_id=TEXT, requested_at=TIMESTAMP_NTZ, request_id=BIGINT
)


class FredIngest(StreamJob):
    """Replaces each series with its latest valid response, regardless of arrival order.

    The latest loaded request per series is tracked in a separate table, because an empty response
    writes no row that could prevent a stale response from being loaded later.
    """

    inputs = (FRED.landed_table,)

    def target(self) -> Table:
        schema = schemas.extend(_OBSERVATIONS_SCHEMA, request_id=BIGINT)
        return self.table("observations", schema, self.bucketed_by("series_id"))

    def quarantine(self) -> Table:
        """Return the table of rejected responses and their rejection reasons."""
        return self.table(
            "quarantine", schemas.extend(schemas.FRED_PAYLOADS, reason=TEXT)
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        decoded_df = ingest.decode_once(FRED, batch)
        requests = ingest.good_responses(FRED, decoded_df).drop("rows")
        loaded_requests = self.table(
            "loaded_requests", _LOADED_REQUESTS_SCHEMA, self.bucketed_by("series_id")
        )

        def get_latest_requests(existing_df: DataFrame) -> DataFrame:
            return deduplicate_by_key(
                existing_df.union(requests), ["series_id"], REQUEST_PRECEDENCE
            )

        def replace_series() -> None:
            # The result is the same whether or not `loaded_requests` already includes this batch.
            latest_df = get_latest_requests(
                loaded_requests.read_around(requests)
            ).intersect(requests)
            series_keys = Lookup(latest_df.select("series_id"))
            responses = series_keys.keep(ingest.latest_responses(FRED, decoded_df))
            self.target().replace_keys(series_keys, ingest.raw_rows(FRED, responses))

        run_in_parallel(
            self.spark,
            replace_series,
            lambda: loaded_requests.merge(requests, get_latest_requests),
            lambda: self.quarantine().append(
                ingest.rejected_responses(decoded_df), batch_id
            ),
        )


class NewMacroValues(StreamJob):
    """Publishes each observation and each revision once, deduplicating across reloads.

    Spark's state store tracks what has been published, so the table is append-only. That state
    grows with the data, and is therefore kept in RocksDB rather than on the heap.
    """

    inputs = (FRED.raw_table,)

    def settings(self) -> Mapping[str, str]:
        return {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.shuffle.partitions": str(
                self.buckets or get_parallelism(self.spark)
            ),
        }

    def target(self) -> Table:
        return self.table("new_values", _OBSERVATIONS_SCHEMA)

    def prepare(self, observations: DataFrame) -> DataFrame:
        return observations.select(_OBSERVATIONS_SCHEMA.names).dropna().dropDuplicates()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        target_table = self.target()
        if target_table.version().includes(batch_id):
            # Consume the replayed batch: Spark commits state only after a batch is fully read.
            batch.count()
        else:
            target_table.append(batch, batch_id)
