"""Buffer rows by delivery number, regardless of how they are split across files and micro-batches."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railtally.sources import files
from railtally.sources.outputs import OutputFolder, publish
from railtally.sources.railway import empty_table
from railtally.sources.schemas import SCHEMAS

# Delivery number reserved for a table's initial rows. Lower than any ``batch_no``.
MIN_DELIVERY_SENTINEL = -(2**31) - 1


class DeliveryPart(NamedTuple):
    """Identifies the new rows of one delivery received in one micro-batch."""

    delivery: int
    batch: int


class Inbox:
    """Deduplicated rows of a queue table, partitioned by micro-batch and delivery (``batch_no``).

    A delivery is sealed before it is processed. The seal marker records the last part to include.
    """

    def __init__(self, out: OutputFolder, table: str):
        self._spark = out.spark
        self._schema = SCHEMAS[table]
        self._rows = out.below("inbox")
        self._seals = out.below("sealed")
        self._parts: dict[int, set[DeliveryPart]] = defaultdict(set)
        for name in files.list_names(self._spark, self._rows):
            if name.isdigit():
                self._note(int(name))
        markers = [
            name.split("-with-") for name in files.list_names(self._spark, self._seals)
        ]
        self._sealed = dict(
            sorted(tuple(map(int, marker)) for marker in markers if len(marker) == 2)
        )

    def receive(self, df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and store the rows not seen in earlier micro-batches."""

        def write(staging_path: str) -> None:
            deliveries = (
                df.select("batch_no").distinct().collect() if self._parts else []
            )
            existing_df = self.read(
                [part for (n,) in deliveries for part in self._parts.get(n, ())]
            )
            new_df = df.distinct().join(existing_df, self._schema.names[0], "left_anti")
            output_df = new_df.withColumn("delivery", col("batch_no"))
            output_df.write.parquet(staging_path, partitionBy="delivery")

        publish(self._spark, files.join(self._rows, str(batch_id)), write)
        self._note(batch_id)

    def complete(self, with_newest: bool) -> list[int]:
        """Return the complete deliveries in order. A delivery is complete once a later one begins.

        The newest may still be arriving, so it is included only if ``with_newest`` is set or an
        earlier run has already sealed it.
        """
        deliveries = sorted(self._parts)
        return [
            n
            for n in deliveries
            if n < deliveries[-1] or with_newest or n in self._sealed
        ]

    def last_sealed(self) -> int:
        """Return the highest sealed delivery number, or the sentinel if none is sealed."""
        return max(self._sealed, default=MIN_DELIVERY_SENTINEL)

    def sealed_parts(self, delivery: int) -> list[DeliveryPart]:
        """Return the parts received before the delivery was last sealed."""
        return [
            p
            for p in self._parts[delivery]
            if p.batch <= self._sealed.get(delivery, -1)
        ]

    def loose_parts(self, delivery: int) -> list[DeliveryPart]:
        """Return the parts of the delivery that have not been sealed yet."""
        return [
            p for p in self._parts[delivery] if p.batch > self._sealed.get(delivery, -1)
        ]

    def seal(self, delivery: int) -> None:
        """Mark all parts of the delivery received so far as ready for processing."""
        last_batch_id = max(self._parts[delivery]).batch
        path = files.join(self._seals, f"{delivery}-with-{last_batch_id}")
        publish(
            self._spark,
            path,
            lambda staging_path: files.write_text(self._spark, staging_path, ""),
        )
        self._sealed[delivery] = last_batch_id

    def read(self, parts: list[DeliveryPart]) -> DataFrame:
        """Read the rows of the given parts."""
        if not parts:
            return empty_table(self._spark, self._schema)
        paths = [
            files.join(self._rows, str(p.batch), f"delivery={p.delivery}")
            for p in parts
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _note(self, batch_id: int) -> None:
        for name in files.list_names(
            self._spark, files.join(self._rows, str(batch_id))
        ):
            if name.startswith("delivery="):
                delivery = int(name.removeprefix("delivery="))
                self._parts[delivery].add(DeliveryPart(delivery, batch_id))
