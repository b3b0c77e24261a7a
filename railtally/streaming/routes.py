"""Maintain the route register from the stream of route drafts."""

import logging
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railtally.operators.checks import union_all
from railtally.operators.free_numbers import RANGES, free_ranges
from railtally.operators.routes import get_accepted_routes, assign_route_ids
from railtally.sources.growing import AppendTable
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway
from railtally.sources.schemas import SCHEMAS, STRING, extend_schema
from railtally.streaming.inbox import MIN_DELIVERY_SENTINEL, Inbox

LATE = "late"

_log = logging.getLogger(__name__)


class LiveRouteRegister:
    """Assigns ids to new routes, one delivery at a time.

    A delivery's ids are committed before they enter the register and are reused on replay, so no id
    is assigned twice. Ids cannot be revoked either, so a draft that arrives after its own or a later
    delivery was processed is marked ``late`` and written to ``late_drafts`` without being registered.

    The ids available to each delivery are stored in ``free_ranges``. They are derived from the
    previous delivery's ranges, so the ids in use are read only once per run, to pick up new rides.
    """

    def __init__(self, db: Railway, out: OutputFolder):
        self.inbox = Inbox(out, "route_drafts")
        self._db = db
        drafts_schema = extend_schema("route_drafts", status=STRING)
        self._settled = AppendTable(
            db.spark, out.below("settled_drafts"), drafts_schema
        )
        self._late = AppendTable(db.spark, out.below("late_drafts"), drafts_schema)
        routes_schema = SCHEMAS["routes_info"]
        self._register = AppendTable(
            db.spark, out.below("routes_info"), routes_schema, "route_id"
        )
        self._register.add(MIN_DELIVERY_SENTINEL, db.routes_info)
        self._free = AppendTable(db.spark, out.below("free_ranges"), RANGES)
        self._knows_rides = False

    def settle(self, deliveries: list[int]) -> None:
        """Process each delivery against the register produced by the preceding deliveries."""
        registered = set(self._register.batches())
        late_parts = defaultdict(list)
        for delivery in deliveries:
            if delivery > self.inbox.last_sealed():
                self.inbox.seal(delivery)
            if delivery not in registered and self.inbox.sealed_parts(delivery):
                self._apply_delivery(delivery)
            for part in self.inbox.loose_parts(delivery):
                late_parts[part.batch].append(part)
        for batch_id in sorted(late_parts.keys() - set(self._late.batches())):
            self._late.add(
                batch_id,
                self.inbox.read(late_parts[batch_id]).withColumn("status", lit(LATE)),
            )
            _log.warning(
                "some drafts came too late to be registered; see %s", self._late.path
            )

    def _apply_delivery(self, delivery: int) -> None:
        drafts = self.inbox.read(self.inbox.sealed_parts(delivery))

        def assign_ids() -> DataFrame:
            available_ranges = self._free.add(
                delivery, lambda: self._open_to(drafts, delivery)
            )
            conflicts = self._register.matching(drafts, "route_id", before=delivery)
            return assign_route_ids(
                drafts, self._db.replace(routes_info=conflicts), available_ranges
            )

        self._register.add(
            delivery, get_accepted_routes(self._settled.add(delivery, assign_ids))
        )

    def _open_to(self, drafts: DataFrame, delivery: int) -> DataFrame:
        """Return the prior delivery's free ranges, minus ids it registered or ``drafts`` request."""
        previous = self._free.batches(before=delivery)[-1:]
        sources = [
            drafts,
            self._register.read_batches(previous or [MIN_DELIVERY_SENTINEL]),
        ]
        if not self._knows_rides:
            sources.append(self._db.ride_info)
            self._knows_rides = True
        used_ids = union_all(df.select("route_id") for df in sources)
        return free_ranges(
            used_ids, self._free.read_batches(previous) if previous else None
        )

    def read(self) -> DataFrame:
        """Return every draft processed so far with its route id and status."""
        drafts = self._settled.read().unionByName(self._late.read())
        return drafts.select("draft_id", "batch_no", "route_id", "status")
