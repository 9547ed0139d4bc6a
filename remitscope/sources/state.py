"""Bounded storage for small streaming state that persists between triggers."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from remitscope.sources.storage import empty_table, read_file, write_file


class TriggerStateStore:
    """Double-buffered state store backed by two Parquet files. Callers must bound the row count.

    A replay needs the state from before the last trigger, while the next trigger needs the state
    after it. Each trigger therefore overwrites the file it did not read from. At most two versions
    are kept, however often the job is restarted or killed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._files = [f"{folder}/{name}.parquet" for name in "ab"]
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest state, optionally restricted to trigger IDs less than ``before``."""
        _, table = self._newest(before)
        if table is None:
            return empty_table(self._spark, self._schema)
        return self._spark.createDataFrame(table, self._schema).coalesce(1)

    def save(self, state_df: DataFrame, trigger_id: int) -> None:
        """Save ``state_df`` as the state after trigger ``trigger_id``."""
        table = (
            state_df.to(self._schema)
            .toArrow()
            .replace_schema_metadata({"trigger": str(trigger_id)})
        )
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        active_path, _ = self._newest(trigger_id)
        target_path = next(path for path in self._files if path != active_path)
        write_file(self._spark, target_path, buffer.getvalue().to_pybytes())

    def _newest(self, before: int | None) -> tuple[str | None, pa.Table | None]:
        states = {}
        for path in self._files:
            content = read_file(self._spark, path)
            # Skip truncated files, which lack the trailing Parquet magic bytes.
            if content[4:].endswith(b"PAR1"):
                table = pq.ParquetFile(pa.BufferReader(content)).read()
                trigger_id = int(table.schema.metadata[b"trigger"])
                if before is None or trigger_id < before:
                    states[trigger_id] = path, table
        return states[max(states)] if states else (None, None)
